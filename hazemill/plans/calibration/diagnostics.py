"""Diagnostics for station errors against the daily city median: spread, box plots and drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.clock import to_calendar_date, month_start_date
from hazemill.functions.stats import settled
from hazemill.functions.values import fill_null_key
from hazemill.operators.groups import find_skewed_groups
from hazemill.operators.joins import join_lookup
from hazemill.operators.series import whole, with_row_number
from hazemill.plans.calibration.bias import (
    CITY_DAY_KEYS,
    MEDIAN_COLUMN,
    city_medians,
    daily_errors,
    with_grouping_keys,
)
from hazemill.plans.calibration.outliers import QUARTILES, with_iqr_bounds
from hazemill.plans.exploration import totals
from hazemill.schema import TARGET
from hazemill.sources.scratch import materialize

# Chart label for a null city. As a grouping key, it is distinct from the bias job's "unknown".
UNKNOWN_CITY = "Unknown"


def compute_errors_and_ranking(
    readings: DataFrame, subtotals: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the ``error`` of each reading with a station ID, and stations ranked by mean error.

    Readings with a null station ID contribute only to the medians. ``subtotals`` must be grouped
    by at least station, city and date.
    """
    if subtotals is None:
        subtotals = materialize(
            totals.compute_subtotals(readings, ["stationid", *CITY_DAY_KEYS], [TARGET])
        )
    city = fill_null_key("city", UNKNOWN_CITY).alias("city")
    has_station = F.isnotnull("stationid")
    df = readings.select(
        "stationid", city, to_calendar_date("timestamp").alias("date"), TARGET
    )
    daily_totals = subtotals.withColumn("city", city)
    medians = materialize(
        city_medians(
            df, find_skewed_groups(daily_totals, CITY_DAY_KEYS, counted="_rows")
        ).drop("n")
    )
    errors = join_lookup(df.filter(has_station), medians, CITY_DAY_KEYS).select(
        "stationid", (F.col(TARGET) - F.col(MEDIAN_COLUMN)).alias("error")
    )
    return errors, _rank_stations(
        join_lookup(daily_totals.filter(has_station), medians, CITY_DAY_KEYS)
    )


def _rank_stations(daily_totals: DataFrame) -> DataFrame:
    """Compute error count, mean and standard deviation per station; rank by ascending mean."""
    n, error = F.col(f"_n_{TARGET}"), F.col("error")
    daily_totals = daily_totals.withColumn(
        "error", F.try_divide(f"_sum_{TARGET}", n) - F.col(MEDIAN_COLUMN)
    )
    means = daily_totals.groupBy("stationid").agg(
        F.try_divide(F.sum(n * error), F.sum(n)).alias("mean")
    )
    sum_of_squares = F.sum(n * (F.col("_variance") + (error - F.col("mean")) ** 2))
    joined = daily_totals.select("stationid", n, error, "_variance").join(
        means, "stationid"
    )
    stats = joined.groupBy("stationid").agg(
        F.sum(n).alias("n"),
        F.max("mean").alias("mean_error"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("std_error"),
    )
    sort_keys = {
        "_unmeasured": F.isnull("mean_error"),
        "_settled": settled("mean_error"),
    }
    ranked = with_row_number(
        materialize(stats.withColumns(sort_keys)),
        [*sort_keys, "stationid"],
        "error_rank",
    )
    return ranked.drop(*sort_keys)


def error_boxes(errors: DataFrame, ranking: DataFrame, stations: int = 5) -> DataFrame:
    """Compute error quartiles, whiskers and outlier counts for the top-ranked stations."""
    rank = F.col("error_rank")
    top_stations = ranking.filter((rank <= stations) & (F.col("n") > 0))
    top_stations = materialize(top_stations.select("stationid", rank.cast("int")))
    flagged = with_iqr_bounds(
        materialize(join_lookup(errors, top_stations, ["stationid"], "inner")), "error"
    )
    inlier = F.when(~F.col("is_outlier"), F.col("error"))
    return flagged.groupBy("stationid", "error_rank", "n", *QUARTILES).agg(
        F.least(F.min(inlier), "q1").alias("whisker_low"),
        F.greatest(F.max(inlier), "q3").alias("whisker_high"),
        F.count_if("is_outlier").alias("outliers"),
    )


def monthly_drift(readings: DataFrame) -> DataFrame:
    """Compute each station's monthly bias, overall bias and change from its previous month."""
    daily = daily_errors(with_grouping_keys(readings.filter(F.isnotnull(TARGET))))
    monthly = daily.groupBy(
        "stationid", month_start_date("date").alias("month_start")
    ).agg(F.sum("n").alias("n"), F.sum("error_sum").alias("error_sum"))
    window = Window.partitionBy("stationid").orderBy("month_start")
    bias = F.col("error_sum") / F.col("n")
    overall_bias = F.sum("error_sum").over(whole(window)) / F.sum("n").over(
        whole(window)
    )
    return monthly.select(
        "stationid",
        "month_start",
        "n",
        bias.alias("month_bias"),
        overall_bias.alias("overall_bias"),
        (bias - F.lag(bias).over(window)).alias("drift"),
    )
