"""Entry points for running the streaming jobs on a folder of tables.

Each job streams its source table until all available data is processed. Called again with the same
``output``, it resumes from its checkpoint and processes only newly added files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.clock import hours, timestamp_literal
from hazemill.plans.alerts.rules import Thresholds
from hazemill.schema import LIVE_FROM
from hazemill.sources import files
from hazemill.sources.scratch import new_scratch_path
from hazemill.sources.tables import read_table, read_tables, stream_table, table_path
from hazemill.streaming import (
    alerts,
    closed_hours,
    correction,
    dashboard,
    forecasts,
    gateway,
    weather,
)
from hazemill.streaming.runner import Run


def stream_ingest_gateway(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse, validate, deduplicate and standardize raw device messages; quarantine invalid ones."""
    lookups = read_tables(spark, folder, "sensors", "unit_factors")
    input_path = table_path(folder, "mqtt_messages")
    return gateway.ingest_messages(
        input_path, *lookups, *_resolve_output_and_config(spark, output)
    )


def stream_hourly_means(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute hourly pollutant means per low-cost sensor, storing late messages separately."""
    feed = stream_table(spark, folder, "sensor_feed")
    return dashboard.maintain_hourly_means(
        feed, *_resolve_output_and_config(spark, output)
    )


def stream_smoothed_pm25(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Smooth each sensor's PM2.5 over a three-hour window that slides hourly."""
    feed = stream_table(spark, folder, "sensor_feed")
    return dashboard.maintain_rolling_stats(
        feed, *_resolve_output_and_config(spark, output)
    )


def stream_latest_sensor_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest state per sensor; late messages never overwrite newer ones."""
    feed = stream_table(spark, folder, "sensor_feed")
    sensors = read_table(spark, folder, "sensors")
    return dashboard.maintain_latest_state(
        feed, sensors, *_resolve_output_and_config(spark, output)
    )


def stream_threshold_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when a sensor's hourly PM2.5 reaches a higher level, once per cooldown."""
    feed = stream_table(spark, folder, "sensor_feed")
    thresholds = Thresholds.of(read_table(spark, folder, "alert_thresholds"))
    return alerts.maintain_alerts(
        feed, thresholds, *_resolve_output_and_config(spark, output)
    )


def stream_closed_hours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append each sensor's final hourly mean PM2.5 once the watermark has passed the hour."""
    feed_path = table_path(folder, "sensor_feed")
    return closed_hours.finalize_hours(
        spark, feed_path, *_resolve_output_and_config(spark, output)
    )


def stream_alert_outbox(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write alerts for closed hours to an append-only outbox, so they are never retracted."""
    feed_path = table_path(folder, "sensor_feed")
    thresholds = Thresholds.of(read_table(spark, folder, "alert_thresholds"))
    return closed_hours.emit_final_alerts(
        spark, feed_path, thresholds, *_resolve_output_and_config(spark, output)
    )


def stream_weather_enrichment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Enrich each on-time sensor message with its city's latest weather, streaming both feeds."""
    feeds = (
        stream_table(spark, folder, name) for name in ("sensor_feed", "weather_obs")
    )
    sensors = read_table(spark, folder, "sensors")
    return weather.maintain_enriched_messages(
        *feeds, sensors, *_resolve_output_and_config(spark, output)
    )


def stream_bias_correction(
    spark: SparkSession, folder: str, output: str | None = None, since: date = LIVE_FROM
) -> DataFrame:
    """Correct readings loaded on or after ``since`` using the bias estimated from earlier loads."""
    is_live = F.col("loaded_on") >= since
    history = read_table(spark, folder, "readings").filter(~is_live)
    feed = stream_table(spark, folder, "readings").filter(is_live)
    return correction.correct_stream(
        history, feed, *_resolve_output_and_config(spark, output)
    )


def _resolve_output_and_config(
    spark: SparkSession, output: str | None
) -> tuple[str, Run]:
    output = output or new_scratch_path(spark, "stream")
    return output, Run(f"{output}/restart")
