"""Station bias: the mean difference between a station's PM2.5 and its city's daily median."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.clock import to_calendar_date
from hazemill.functions.values import fill_null_key
from hazemill.operators.groups import SkewedGroups, find_skewed_groups
from hazemill.operators.joins import join_lookup
from hazemill.operators.quantiles import exact_quantiles
from hazemill.schema import CORRECTED_TARGET, TARGET
from hazemill.sources import files
from hazemill.sources.scratch import job_scratch, materialize, spool
from hazemill.sources.sinks import CSV_DIALECT, write_csv, write_table
from hazemill.sources.tables import read_readings

STATION_KEYS = ["stationid"]
CITY_DAY_KEYS = ["city", "date"]
MEDIAN_COLUMN = "city_median_pm25"
BIAS_COLUMN = "mean_bias_pm25"


def with_grouping_keys(readings: DataFrame) -> DataFrame:
    """Add a ``date`` column and fill null station and city keys with ``unknown``."""
    key_exprs = {name: fill_null_key(name) for name in ("stationid", "city")}
    return readings.withColumns(key_exprs | {"date": to_calendar_date("timestamp")})


def city_medians(
    keyed_readings: DataFrame, skewed_groups: SkewedGroups | None = None
) -> DataFrame:
    """Compute the count and exact median of PM2.5 per city and date."""
    return exact_quantiles(
        keyed_readings, CITY_DAY_KEYS, TARGET, {MEDIAN_COLUMN: 0.5}, skewed_groups
    )


def daily_errors(
    keyed_readings: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Compute the city median, error count ``n`` and ``error_sum`` per station, city and date.

    Readings are pre-aggregated, so the join to the medians handles one row per station and day.
    """
    totals = keyed_readings.groupBy("stationid", *CITY_DAY_KEYS).agg(
        F.count(TARGET).alias("n"), F.sum(TARGET).alias("total")
    )
    totals = materialize(totals)
    if medians is None:
        medians = city_medians(
            keyed_readings, find_skewed_groups(totals, CITY_DAY_KEYS, counted="n")
        )
    error_sum = F.col("total") - F.col("n") * F.col(MEDIAN_COLUMN)
    joined = join_lookup(
        totals,
        materialize(medians.select(*CITY_DAY_KEYS, MEDIAN_COLUMN)),
        CITY_DAY_KEYS,
    )
    return joined.select(
        "stationid", *CITY_DAY_KEYS, "n", MEDIAN_COLUMN, error_sum.alias("error_sum")
    )


def aggregate_daily_errors(errors: DataFrame) -> DataFrame:
    """Aggregate daily errors into the bias table; bias is null for stations with no values."""
    return errors.groupBy("stationid").agg(
        F.sum("n").alias("n"),
        F.try_divide(F.sum("error_sum"), F.sum("n")).alias(BIAS_COLUMN),
    )


def station_bias(readings: DataFrame) -> DataFrame:
    """Compute each station's non-null count and mean offset from the daily city median."""
    return aggregate_daily_errors(daily_errors(with_grouping_keys(readings)))


def approximate_station_bias(
    readings: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Compute ``station_bias`` with approximate medians to avoid sorting each city's values."""
    df = with_grouping_keys(readings)
    median = F.percentile_approx(TARGET, 0.5, round(1 / relative_error))
    return aggregate_daily_errors(
        daily_errors(df, df.groupBy(CITY_DAY_KEYS).agg(median.alias(MEDIAN_COLUMN)))
    )


def station_bias_with_registry(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Fill null cities from the registry, then return ``station_bias`` and the filled row count."""
    registry = stations.select("stationid", F.col("city").alias("listed_city"))
    joined = join_lookup(
        readings.select("stationid", "city", "timestamp", TARGET),
        registry,
        STATION_KEYS,
    )
    fill_counts = joined.groupBy(fill_null_key("stationid").alias("stationid")).agg(
        F.count_if(F.isnull("city") & F.isnotnull("listed_city")).alias("cities_filled")
    )
    bias = station_bias(joined.withColumn("city", F.coalesce("city", "listed_city")))
    return bias.join(fill_counts, "stationid").select(
        "stationid", "n", "cities_filled", BIAS_COLUMN
    )


def median_polish_offsets(readings: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Return robust station offsets from the first and last iterations of median polish.

    Each iteration estimates city levels from offset-corrected values, then re-estimates the
    offsets from those levels, so a biased station does not distort its own baseline.
    """
    non_null_readings = with_grouping_keys(readings.filter(F.isnotnull(TARGET)))
    keyed_readings = spool(
        non_null_readings.select("stationid", *CITY_DAY_KEYS, TARGET)
    )
    skewed_days, skewed_stations = (
        find_skewed_groups(keyed_readings, keys)
        for keys in (CITY_DAY_KEYS, STATION_KEYS)
    )

    def subtract_effects(effects: DataFrame, join_keys: list[str]) -> DataFrame:
        joined = join_lookup(keyed_readings, effects.drop("n"), join_keys)
        return joined.withColumn(TARGET, F.col(TARGET) - F.col("effect"))

    def estimate_offsets(df: DataFrame) -> DataFrame:
        city_levels = materialize(
            exact_quantiles(df, CITY_DAY_KEYS, TARGET, {"effect": 0.5}, skewed_days)
        )
        residuals = subtract_effects(city_levels, CITY_DAY_KEYS)
        return spool(
            exact_quantiles(
                residuals, STATION_KEYS, TARGET, {"effect": 0.5}, skewed_stations
            )
        )

    first_offsets = offsets = estimate_offsets(keyed_readings)
    for _ in range(num_iterations - 1):
        offsets = estimate_offsets(subtract_effects(offsets, STATION_KEYS))
    final_offsets = offsets.select("stationid", F.col("effect").alias("final_offset"))
    return first_offsets.withColumnRenamed("effect", "first_offset").join(
        final_offsets, STATION_KEYS
    )


def subtract_bias(df: DataFrame) -> DataFrame:
    """Add corrected PM2.5 by subtracting the station bias column, filling null bias with 0."""
    return df.fillna(0.0, [BIAS_COLUMN]).withColumn(
        CORRECTED_TARGET, F.col(TARGET) - F.col(BIAS_COLUMN)
    )


def corrected(readings: DataFrame, bias: DataFrame | None = None) -> DataFrame:
    """Add grouping keys, bias and corrected PM2.5; estimate bias from ``readings`` if omitted."""
    if bias is None:
        bias = materialize(station_bias(readings))
    keyed_readings = with_grouping_keys(readings).drop(BIAS_COLUMN, CORRECTED_TARGET)
    joined = join_lookup(
        keyed_readings, bias.select("stationid", BIAS_COLUMN), STATION_KEYS
    )
    return subtract_bias(joined)


@job_scratch()
def correct_table(
    spark: SparkSession, combined_path: str, corrected_path: str, bias_path: str
) -> DataFrame:
    """Run the calibration job: write the bias table as CSV and corrected readings as Parquet."""
    if combined_path.rstrip("/") in (corrected_path.rstrip("/"), bias_path.rstrip("/")):
        raise ValueError(
            "The outputs cannot replace the table that they are computed from"
        )
    readings = read_readings(spark, combined_path)
    bias = materialize(station_bias(readings))
    write_csv(bias, bias_path)
    return write_table(corrected(readings, bias), corrected_path)


def read_bias(spark: SparkSession, bias_path: str) -> DataFrame:
    """Read the bias table written by the calibration job."""
    files.require_exists(spark, bias_path, "bias table")
    schema = f"stationid string, n bigint, {BIAS_COLUMN} double"
    bias = spark.read.options(**CSV_DIALECT).csv(
        bias_path, schema, header=True, multiLine=True
    )
    return bias.fillna("", STATION_KEYS)
