"""Calibration queries over a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.plans.calibration import (
    bias,
    colocation,
    diagnostics,
    incremental,
    outliers,
    sensor_dataset,
    strategies,
)
from hazemill.plans.hourly import with_hour_start
from hazemill.schema import CORRECTED_TARGET, LIVE_FROM, TARGET
from hazemill.sources.scratch import new_scratch_path, materialize
from hazemill.sources.sinks import write_csv, write_table
from hazemill.sources.tables import read_table, read_tables, table_path


def apply_bias_corrections(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the station bias table and the bias-corrected readings."""
    output = output or new_scratch_path(spark, "calibration")
    corrected_readings = bias.correct_table(
        spark,
        table_path(folder, "readings"),
        f"{output}/corrected",
        f"{output}/station_bias",
    )
    return corrected_readings.select(
        "reading_id",
        "timestamp",
        "date",
        "stationid",
        "city",
        TARGET,
        bias.BIAS_COLUMN,
        CORRECTED_TARGET,
    )


def city_day_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact daily median PM2.5 per city, the baseline for station bias."""
    return bias.city_medians(
        bias.with_grouping_keys(read_table(spark, folder, "readings"))
    )


def station_bias_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each station's mean offset from its city's daily median as CSV."""
    station_bias = materialize(bias.station_bias(read_table(spark, folder, "readings")))
    write_csv(station_bias, output or new_scratch_path(spark, "station-bias"))
    return station_bias


def station_bias_by_registry_city(spark: SparkSession, folder: str) -> DataFrame:
    """Compute station bias after filling null cities from the station registry."""
    return bias.station_bias_with_registry(
        *read_tables(spark, folder, "readings", "stations")
    )


def approx_station_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compute station bias with approximate medians, which is cheaper for very large cities."""
    return bias.approximate_station_bias(read_table(spark, folder, "readings"))


def iterated_station_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate robust station offsets with five iterations of median polish."""
    return bias.median_polish_offsets(read_table(spark, folder, "readings"))


def refresh_bias_after_load(
    spark: SparkSession, folder: str, output: str | None = None, since: date = LIVE_FROM
) -> DataFrame:
    """Publish bias as of ``since``, apply later loads incrementally and compare the versions."""
    output = output or new_scratch_path(spark, "bias-refresh")
    readings = read_table(spark, folder, "readings")
    is_new = F.col("loaded_on") >= since
    history = readings.filter(~is_new)
    new_readings = readings.filter(is_new)
    before = incremental.publish_bias(history, output)
    load_id = incremental.identify_load(history, new_readings)
    after = incremental.refresh_bias(readings, new_readings, output, load_id)
    return incremental.compare_bias_versions(before, after, new_readings)


def calibration_error_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stations by mean error against the city median, with count and standard deviation."""
    _, ranking = diagnostics.compute_errors_and_ranking(
        read_table(spark, folder, "readings")
    )
    return ranking


def calibration_error_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error box plot statistics for the five stations with the lowest signed mean error."""
    errors, ranking = diagnostics.compute_errors_and_ranking(
        read_table(spark, folder, "readings")
    )
    return diagnostics.error_boxes(errors, ranking)


def monthly_bias_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly bias per station to show whether a fixed offset is sufficient."""
    return diagnostics.monthly_drift(read_table(spark, folder, "readings"))


def flag_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and clip PM2.5 values outside their station's IQR fences."""
    return outliers.flag_outliers(read_table(spark, folder, "readings"))


def stuck_value_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of six or more reported hours in which a station's PM2.5 was constant."""
    return outliers.find_stuck_runs(read_table(spark, folder, "readings"))


def compare_bias_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare test-period errors for no correction, mean offset, median offset and gain."""
    return strategies.compare_strategies(read_table(spark, folder, "readings"))


def align_sensors_with_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Join each co-located sensor's hourly PM2.5 to that of its reference station."""
    return with_hour_start(_read_paired_hours(spark, folder))


def colocation_linear_calibration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a calibration slope and intercept for each sensor with at least 24 paired hours."""
    calibrations = colocation.fit_linear_calibrations(_read_paired_hours(spark, folder))
    return write_table(calibrations, output or new_scratch_path(spark, "sensor-lines"))


def prepare_sensor_dataset(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish both device feeds as one calibrated hourly PM2.5 table with the city's weather."""
    feeds = read_tables(
        spark, folder, "sensor_feed", "mqtt_messages", "sensors", "unit_factors"
    )
    lookups = read_tables(spark, folder, "sensors", "readings", "weather_obs")
    hourly = sensor_dataset.merge_hourly_feeds(*feeds)
    output = output or new_scratch_path(spark, "sensor-hours")
    return sensor_dataset.publish_dataset(hourly, *lookups, output)


def _read_paired_hours(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, "sensor_feed", "sensors", "readings")
    return colocation.join_colocated_hours(*tables)
