"""Next-hour PM2.5 forecasts on the live station feed, with a seasonal fallback."""

import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour, expand_hours
from hazemill.models.hourly import (
    LOOKBACK_HOURS,
    fit_forecaster,
    forecast_inputs,
    with_forecast,
)
from hazemill.models.regression import Model
from hazemill.plans.hourly import group_by_station_hour, station_hours, with_hour_start
from hazemill.schema import TARGET
from hazemill.sources.scratch import materialize, spool
from hazemill.sources.versioned import LoadId, VersionedTable
from hazemill.streaming.runner import Run

LEAD_HOURS = 1

_log = logging.getLogger(__name__)


def train_next_hour_model(history: DataFrame, model_path: str) -> None:
    """Fit the next-hour model on historical readings and save it."""
    features = spool(forecast_inputs(station_hours(history), LEAD_HOURS))
    fit_forecaster(features, LEAD_HOURS).save(history.sparkSession, model_path)


def maintain_forecasts(
    feed: DataFrame, recent: DataFrame, model_path: str, output: str, run: Run
) -> DataFrame:
    """Maintain ``forecasts``, one row per station and streamed hour; return it when the stream ends.

    ``recent`` holds the readings from the day before the feed begins. A late reading changes its own
    hour and the next 24 hours of features, so a batch rescores those hours for its station. If the
    model cannot be loaded, the value from 24 hours before the forecast hour is served instead.
    """
    spark = feed.sparkSession
    initial_load_id = LoadId("recent")
    key = ["stationid", "hour_no"]
    issue_hour = epoch_hour("hour_start")
    sums_table = VersionedTable(spark, f"{output}/hourly_sums", key, F.col("hour_no"))
    forecasts_table = VersionedTable(
        spark, f"{output}/forecasts", ["stationid", "hour_start"], issue_hour
    )
    if not sums_table.has(initial_load_id):
        sums_table.merge(
            initial_load_id,
            materialize(_compute_hourly_sums(recent)),
            _merge_hourly_sums,
        )
    model = _try_load_model(spark, model_path)

    def process_batch(readings: DataFrame, load_id: LoadId) -> None:
        batch_sums = materialize(_compute_hourly_sums(readings))
        affected_hours = expand_hours(
            sums_table.periods_of(batch_sums), after=LOOKBACK_HOURS
        )
        exploded_hours = F.explode(
            F.sequence("hour_no", F.col("hour_no") + LOOKBACK_HOURS)
        )
        stored_forecasts = forecasts_table.before(
            load_id, affected_hours, "stationid string, hour_start timestamp_ntz"
        )
        stale_keys = stored_forecasts.select(
            "stationid", issue_hour.alias("hour_no")
        ).join(batch_sums.withColumn("hour_no", exploded_hours), key, "semi")
        stored_sums = sums_table.before(
            load_id,
            expand_hours(affected_hours, before=LOOKBACK_HOURS),
            batch_sums.schema,
        )
        merged_sums = materialize(
            _merge_hourly_sums(
                batch_sums.union(stored_sums.join(batch_sums, "stationid", "semi"))
            )
        )

        hourly_means = merged_sums.withColumn(TARGET, F.col("total") / F.col("n"))
        keys_to_score = batch_sums.select(key).union(stale_keys)
        features = forecast_inputs(hourly_means, LEAD_HOURS).join(
            keys_to_score, key, "semi"
        )
        forecasts_table.upsert(
            load_id, with_hour_start(_predict_with_fallback(features, model))
        )
        sums_table.upsert(load_id, merged_sums.join(batch_sums, key, "semi"))

    run.each_load(feed.select("stationid", "timestamp", TARGET), process_batch)
    return forecasts_table.read()


def _predict_with_fallback(features: DataFrame, model: Model | None) -> DataFrame:
    fallback = F.coalesce("seasonal_pm25", "current_pm25")
    scored = (
        with_forecast(model, features)
        if model
        else features.withColumn("predicted", fallback)
    )
    return scored.select(
        "stationid",
        "hour_no",
        "current_pm25",
        fallback.alias("fallback_pm25"),
        "predicted",
    )


def _try_load_model(spark: SparkSession, model_path: str) -> Model | None:
    try:
        return Model.load(spark, model_path)
    except (FileNotFoundError, ValueError, PySparkException, Py4JError) as error:
        _log.warning(
            "Serving the seasonal fallback, as the model cannot be loaded: %s", error
        )
        return None


def _compute_hourly_sums(readings: DataFrame) -> DataFrame:
    grouped = group_by_station_hour(readings.filter(F.isnotnull(TARGET)))
    return grouped.agg(F.sum(TARGET).alias("total"), F.count("*").alias("n"))


def _merge_hourly_sums(sums: DataFrame) -> DataFrame:
    grouped = sums.groupBy("stationid", "hour_no")
    return grouped.agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
