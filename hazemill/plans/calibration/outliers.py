"""Detection of outliers (Tukey's IQR fences) and stuck values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import hour_start
from hazemill.functions.stats import settled
from hazemill.functions.values import fill_null_key
from hazemill.operators.joins import join_lookup
from hazemill.operators.quantiles import exact_quantiles
from hazemill.plans.hourly import station_hours, station_window
from hazemill.schema import TARGET
from hazemill.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
MIN_STUCK_HOURS = 6

# Prevents floating-point error from flagging a value that lies exactly on a fence.
_TOLERANCE = 1e-9


def with_iqr_bounds(df: DataFrame, value_column: str) -> DataFrame:
    """Add the per-station count, quartiles and IQR fences, and an ``is_outlier`` flag."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = exact_quantiles(df, ["stationid"], value_column, QUARTILES).withColumns(
        {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
    )
    excess = F.greatest(
        F.col("lower_fence") - F.col(value_column),
        F.col(value_column) - F.col("upper_fence"),
    )
    return join_lookup(df, materialize(fences), ["stationid"]).withColumn(
        "is_outlier", excess > _TOLERANCE
    )


def flag_outliers(readings: DataFrame) -> DataFrame:
    """Return non-null PM2.5 readings with their station's fences, outlier flag and clipped value."""
    non_null_readings = readings.filter(F.isnotnull(TARGET)).select(
        "reading_id", fill_null_key("stationid").alias("stationid"), TARGET
    )
    bounded_value = F.least(F.greatest(TARGET, "lower_fence"), "upper_fence")
    clipped = F.when(F.col("is_outlier"), bounded_value).otherwise(F.col(TARGET))
    return with_iqr_bounds(non_null_readings, TARGET).select(
        *non_null_readings.columns,
        "lower_fence",
        "upper_fence",
        "is_outlier",
        clipped.alias("pm2_5_clipped")
    )


def find_stuck_runs(readings: DataFrame, min_hours: int = MIN_STUCK_HOURS) -> DataFrame:
    """Find runs of constant hourly PM2.5 per station; missing hours do not end a run.

    A stuck instrument can pass the IQR check while still biasing its city's median.
    """
    value = F.col(TARGET)
    hour = F.col("hour_no")
    window = station_window()
    value_changed = ~value.eqNullSafe(F.lag(value).over(window))
    return (
        station_hours(readings)
        .withColumn(TARGET, settled(value))
        .withColumn("moved_at", F.when(value_changed, hour))
        .withColumn("first_hour", hour_start(F.max("moved_at").over(window)))
        .groupBy("stationid", "first_hour")
        .agg(
            hour_start(F.max(hour)).alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.max(value).alias(TARGET),
        )
        .filter(F.col("n_hours") >= min_hours)
    )
