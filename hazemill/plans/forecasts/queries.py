"""Forecast queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from hazemill.plans.forecasts import seasonal, served
from hazemill.plans.hourly import station_hours, with_hour_start
from hazemill.sources.scratch import new_scratch_path
from hazemill.sources.sinks import write_report, write_table
from hazemill.sources.tables import read_table, read_tables


def seasonal_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each station's hourly PM2.5 using its values one day and one week earlier."""
    return with_hour_start(
        seasonal.build_naive_forecasts(_read_station_hours(spark, folder))
    )


def seasonal_naive_metrics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write naive forecast error metrics per split to CSV as a baseline for trained models."""
    metrics = seasonal.naive_metrics(_read_station_hours(spark, folder))
    return write_report(metrics, output or new_scratch_path(spark, "naive-metrics"))


def seasonal_quantile_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast seven PM2.5 quantiles per test hour from past values at the same hour of week."""
    return with_hour_start(
        seasonal.build_quantile_forecasts(_read_station_hours(spark, folder))
    )


def forecast_bands_with_fallback(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one forecast band per station and hour, falling back to the baseline if missing."""
    bands = served.select_dashboard_bands(
        *read_tables(spark, folder, "served_forecasts", "readings")
    )
    return write_table(bands, output or new_scratch_path(spark, "forecast-bands"))


def _read_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    return station_hours(read_table(spark, folder, "readings"))


def _read_forecasts_with_actuals(spark: SparkSession, folder: str) -> DataFrame:
    forecasts, readings = read_tables(spark, folder, "served_forecasts", "readings")
    return served.with_actuals(served.get_latest_runs(forecasts), readings)
