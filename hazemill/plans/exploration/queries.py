"""Exploration queries over a folder of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazemill.plans.exploration import profile, report, sketches, totals, trends
from hazemill.schema import TEXT_COLUMNS
from hazemill.sources import files
from hazemill.sources.scratch import new_scratch_path, materialize
from hazemill.sources.sinks import write_report, write_table
from hazemill.sources.tables import read_table, table_path


def explore_readings_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the twelve tables used by the exploration charts and return their row counts."""
    registry_path = table_path(folder, "stations")
    return report.publish_reports(
        spark,
        data_path=table_path(folder, "readings"),
        report_folder=output or new_scratch_path(spark, "exploration"),
        registry_path=registry_path if files.exists(spark, registry_path) else None,
    )


def summary_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute exact counts, moments and quartiles of the measures and timestamp; write as CSV."""
    summary = materialize(profile.summarize(read_table(spark, folder, "readings")))
    write_report(
        profile.format_summary(summary), output or new_scratch_path(spark, "summary")
    )
    return summary


def lag_rolling_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distribution of each candidate PM2.5 lag and 24-hour rolling feature."""
    return profile.summarize_features(read_table(spark, folder, "readings"))


def text_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of each text column."""
    return profile.profile_text(_read_subtotals(spark, folder, TEXT_COLUMNS))


def pollutant_missing_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of missing values for each main pollutant."""
    return profile.missing_ratios(_read_subtotals(spark, folder, []))


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's time range and row count, ranked by descending row count."""
    return profile.source_spans(_read_subtotals(spark, folder, ["source"]))


def station_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's hourly PM2.5 completeness and longest gap."""
    return profile.compute_hourly_coverage(read_table(spark, folder, "readings"))


def top_source_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily pollutant means for the largest source, including dates with no readings."""
    return trends.top_source_trend(
        materialize(_read_subtotals(spark, folder, ["source", "date"]))
    )


def seasonal_pm25_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean PM2.5 by month of year and by hour of day."""
    return trends.seasonal_profile(_read_subtotals(spark, folder, ["date", "hour"]))


def daily_pollutant_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of nine pollutants from their network-wide daily means."""
    return trends.pollutant_correlations(_read_subtotals(spark, folder, ["date"]))


def pm25_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-station PM2.5 autocorrelation at lags of 1 to 168 hours, for lag selection."""
    return trends.compute_autocorrelations(read_table(spark, folder, "readings"))


def weekly_station_vs_network(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly mean PM2.5 at the station with the most readings to the network median."""
    return trends.top_station_vs_network(read_table(spark, folder, "readings"))


def station_history_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each station's daily, weekly and monthly PM2.5 aggregates for the dashboard."""
    history = trends.roll_up_history(read_table(spark, folder, "readings"))
    return write_table(history, output or new_scratch_path(spark, "station-history"))


def approx_summary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of every measure per source in one pass."""
    return sketches.estimate_measure_quantiles(read_table(spark, folder, "readings"))


def approx_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of reporting stations and station-hours, per month and overall."""
    return sketches.estimate_active_stations(read_table(spark, folder, "readings"))


def ingest_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the sensor feed's daily delivery delay against the 50 ms target."""
    return sketches.summarize_delivery_delays(read_table(spark, folder, "sensor_feed"))


def _read_subtotals(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    return totals.compute_subtotals(read_table(spark, folder, "readings"), keys)
