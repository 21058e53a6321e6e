"""Alert queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.plans.alerts import history
from hazemill.plans.alerts.rules import Thresholds
from hazemill.sources.scratch import new_scratch_path
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import read_tables


def threshold_alert_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the alert rules over all historical readings and write the resulting alerts."""
    readings, rules = read_tables(spark, folder, "readings", "alert_thresholds")
    alerts = history.replay_alerts(readings, Thresholds.of(rules))
    return write_table(alerts, output or new_scratch_path(spark, "alert-history"))


def exceedance_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's continuous periods of PM2.5 at or above an alert threshold."""
    readings, rules = read_tables(spark, folder, "readings", "alert_thresholds")
    return history.find_exceedance_episodes(readings, Thresholds.of(rules))


def forecast_threshold_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a warning for each issued forecast that reaches a PM2.5 alert level."""
    forecasts, rules = read_tables(
        spark, folder, "served_forecasts", "alert_thresholds"
    )
    return history.build_forecast_warnings(forecasts, Thresholds.of(rules))


def verify_threshold_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Count warning hits, misses and false alarms per deployed model and alert level."""
    *tables, rules = read_tables(
        spark, folder, "served_forecasts", "readings", "alert_thresholds"
    )
    return history.score_warnings(*tables, Thresholds.of(rules))
