"""Alerts, exceedance episodes and warnings from historical readings and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import hour_start
from hazemill.functions.stats import settled
from hazemill.plans.alerts.rules import Thresholds, apply_cooldown, with_previous_level
from hazemill.plans.forecasts.served import get_latest_runs, with_actuals
from hazemill.plans.hourly import (
    group_by_station_hour,
    station_hours,
    station_window,
    with_hour_start,
)
from hazemill.schema import SENSOR_POLLUTANTS, TARGET

_LEVELS_SCHEMA = "array<struct<level: int, min_value: double>>"


def replay_alerts(readings: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return an alert for each hourly level increase per station and pollutant, with cooldown."""
    keys = ["stationid", "pollutant"]
    pollutant = F.col("pollutant")
    mean = F.col("hourly_mean")
    hourly = (
        group_by_station_hour(readings)
        .agg(*(F.avg(name).alias(name) for name in SENSOR_POLLUTANTS))
        .unpivot(
            ["stationid", "hour_no"],
            list(SENSOR_POLLUTANTS),
            "pollutant",
            "hourly_mean",
        )
        .filter(mean.isNotNull())
        .select(*keys, "hour_no", settled(mean).alias("hourly_mean"))
        .withColumn("level", F.coalesce(thresholds.level(pollutant, mean), F.lit(0)))
    )
    escalations = with_previous_level(hourly, keys, opening=F.lit(0)).filter(
        "level > previous_level"
    )
    alerts = apply_cooldown(escalations, keys).withColumn(
        "label", thresholds.label(pollutant, mean)
    )
    return with_hour_start(alerts)


def find_exceedance_episodes(readings: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Find each station's runs of consecutive hours at a PM2.5 alert level, with their peaks."""
    value, hour = F.col(TARGET), F.col("hour_no")
    return (
        station_hours(readings)
        .withColumn(TARGET, settled(value))
        .filter(thresholds.level(F.lit(TARGET), value).isNotNull())
        # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
        .withColumn("run", hour - F.row_number().over(station_window()))
        .groupBy("stationid", "run")
        .agg(
            hour_start(F.min(hour)).alias("first_hour"),
            hour_start(F.max(hour)).alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.avg(value).alias("mean_pm25"),
            F.max(value).alias("peak_pm25"),
            hour_start(F.max_by(hour, F.struct(value, -hour))).alias("peak_hour"),
        )
        .withColumn("peak_level", thresholds.level(F.lit(TARGET), F.col("peak_pm25")))
        .drop("run")
    )


def build_forecast_warnings(forecasts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return onset, duration and peak for each forecast whose median hits a PM2.5 alert level."""
    median, horizon = F.col("q50"), F.col("horizon")
    return (
        get_latest_runs(forecasts)
        .filter(thresholds.level(F.lit(TARGET), median).isNotNull())
        .groupBy("model", "stationid", "issued_at")
        .agg(
            F.min(horizon).alias("first_horizon"),
            F.count("*").cast("int").alias("hours_exceeding"),
            F.max(median).alias("peak_q50"),
            F.max_by(horizon, F.struct(median, -horizon)).alias("peak_horizon"),
        )
        .withColumn("peak_level", thresholds.level(F.lit(TARGET), F.col("peak_q50")))
    )


def score_warnings(
    forecasts: DataFrame, readings: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compute the confusion matrix and rates of warnings vs. actuals per model and PM2.5 level."""
    peaks = (
        with_actuals(get_latest_runs(forecasts), readings)
        .dropna(subset=["q50", "y"])
        .groupBy("model", "stationid", "issued_at")
        .agg(F.max("q50").alias("forecast"), F.max("y").alias("measured"))
    )
    levels = [
        F.struct(F.lit(rule.level), F.lit(rule.min_value))
        for rule in thresholds.rules
        if rule.pollutant == TARGET
    ]
    predicted, observed = (
        F.col(name) >= F.col("min_value") for name in ("forecast", "measured")
    )
    hits = F.count_if(predicted & observed)
    false_alarms = F.count_if(predicted & ~observed)
    return (
        peaks.select("*", F.inline(F.array(*levels).cast(_LEVELS_SCHEMA)))
        .groupBy("model", "level")
        .agg(
            hits.alias("hits"),
            F.count_if(~predicted & observed).alias("misses"),
            false_alarms.alias("false_alarms"),
            F.count_if(~predicted & ~observed).alias("quiet"),
            F.try_divide(hits, F.count_if(observed)).alias("detection_rate"),
            F.try_divide(false_alarms, F.count_if(predicted)).alias(
                "false_alarm_ratio"
            ),
        )
    )
