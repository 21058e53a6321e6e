"""Deduplicate served forecasts, join them to actuals and select bands for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour, hour_start
from hazemill.functions.stats import settled
from hazemill.operators.groups import first_per_key
from hazemill.plans.hourly import station_hours
from hazemill.schema import TARGET

BASELINE_MODEL = "baseline"
PRIMARY_MODEL = "sequence"

# Together with the model name, these columns identify a forecast across reruns.
FORECAST_KEY = ["stationid", "issued_at", "horizon"]


def get_latest_runs(forecasts: DataFrame) -> DataFrame:
    """Deduplicate forecasts, keeping the latest run, and add the target hour as ``hour_no``."""
    latest = first_per_key(forecasts, ["model", *FORECAST_KEY], [F.desc("forecast_id")])
    return latest.withColumn("hour_no", epoch_hour("issued_at") + F.col("horizon"))


def with_actuals(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``y``, the station's mean PM2.5 in the target hour, or null if none was measured."""
    actuals = station_hours(readings).select(
        "stationid", "hour_no", settled(TARGET).alias("y")
    )
    return forecasts.join(actuals, ["stationid", "hour_no"], "left")


def select_dashboard_bands(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Select the latest band per station and hour, preferring the primary model to the baseline."""
    band_columns = ["q10", "q50", "q90"]
    candidates = get_latest_runs(
        forecasts.filter(F.col("model").isin(PRIMARY_MODEL, BASELINE_MODEL))
    )
    candidates = candidates.dropna(subset=band_columns).withColumn(
        "is_fallback", F.col("model") != PRIMARY_MODEL
    )
    order_by = ["is_fallback", F.desc("issued_at"), F.desc("forecast_id")]
    selected = first_per_key(candidates, ["stationid", "hour_no"], order_by)
    return with_actuals(selected, readings).select(
        "stationid",
        hour_start().alias("target_hour"),
        "forecast_id",
        "issued_at",
        "is_fallback",
        *band_columns,
        "y",
    )
