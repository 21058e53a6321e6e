"""Enrich streaming sensor messages with the latest weather observation for their city.

A stream-stream join matches a message with every observation in range and cannot retract a match
when a better observation arrives late. Instead, both feeds are unioned into one stream. Each
micro-batch enriches its own messages and reprocesses the stored messages in the cities and hours
affected by its observations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour, expand_hours
from hazemill.operators.joins import join_lookup
from hazemill.plans.features.weather import MAX_AGE_HOURS, with_latest_weather
from hazemill.schema import WEATHER_COVARIATES
from hazemill.sources.scratch import materialize
from hazemill.sources.versioned import LoadId, VersionedTable
from hazemill.streaming.dashboard import is_on_time
from hazemill.streaming.runner import Run

_MESSAGE_COLUMNS = ("message_id", "sensor_id", "measured_at")
_OBSERVATION_COLUMNS = ("obs_id", "city", "observed_at", *WEATHER_COVARIATES)


def maintain_enriched_messages(
    message_stream: DataFrame,
    weather_stream: DataFrame,
    sensors: DataFrame,
    output_dir: str,
    run_config: Run,
) -> DataFrame:
    """Upsert one row per on-time message into the ``enriched`` table and return its final state."""
    spark = message_stream.sparkSession
    measured_hour = epoch_hour("measured_at")
    observed_hour = epoch_hour("observed_at")
    enriched_table = VersionedTable(
        spark, f"{output_dir}/enriched", ["message_id"], measured_hour
    )
    weather_table = VersionedTable(spark, f"{output_dir}/weather", period=observed_hour)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        messages = batch_df.filter(F.isnotnull("message_id")).select(*_MESSAGE_COLUMNS)
        observations = batch_df.filter(F.isnotnull("obs_id")).select(
            *_OBSERVATION_COLUMNS
        )
        stale_hours = expand_hours(
            weather_table.periods_of(observations), after=MAX_AGE_HOURS
        )
        hours_to_update = enriched_table.periods_of(messages) | stale_hours

        new_messages = join_lookup(
            messages, sensors.select("sensor_id", "city"), ["sensor_id"]
        )
        affected_hour = F.explode(
            F.sequence(observed_hour, observed_hour + MAX_AGE_HOURS)
        ).alias("hour_no")
        stored_messages = enriched_table.before(
            load_id, stale_hours, new_messages.schema
        ).withColumn("hour_no", measured_hour)
        affected_messages = stored_messages.join(
            observations.select("city", affected_hour).distinct(),
            ["city", "hour_no"],
            "semi",
        )
        messages_to_enrich = materialize(
            new_messages.union(
                affected_messages.select(new_messages.columns)
            ).dropDuplicates(["message_id"])
        )
        stored_observations = weather_table.before(
            load_id,
            expand_hours(hours_to_update, before=MAX_AGE_HOURS),
            observations.schema,
        )
        enriched_messages = with_latest_weather(
            messages_to_enrich,
            observations.union(stored_observations),
            ("measured_at", "message_id"),
            WEATHER_COVARIATES,
        )
        enriched_table.upsert(load_id, enriched_messages.drop("observed_at"))
        weather_table.upsert(load_id, observations)

    valid_observations = weather_stream.dropna(subset=["city", "observed_at"]).select(
        *_OBSERVATION_COLUMNS
    )
    on_time_messages = message_stream.filter(is_on_time()).select(*_MESSAGE_COLUMNS)
    run_config.each_load(
        on_time_messages.unionByName(valid_observations, allowMissingColumns=True),
        process_batch,
    )
    return enriched_table.read()
