"""Streaming ingestion of raw device messages into accepted and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.plans.ingest.payloads import STATUS_OK, build_unit_factor_map, validated
from hazemill.schema import SENSOR_POLLUTANTS
from hazemill.sources.scratch import materialize
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import stream_with_schema
from hazemill.sources.versioned import LoadId
from hazemill.streaming.runner import Run, load_partition_path, with_deduplication


def ingest_messages(
    input_path: str, sensors: DataFrame, unit_factors: DataFrame, output: str, run: Run
) -> DataFrame:
    """Append valid messages to ``accepted`` and invalid ones, with their payload, to ``quarantine``.

    Returns the union of both tables once the stream has ended.
    """
    spark = sensors.sparkSession
    factors = build_unit_factor_map(unit_factors)
    accepted_path = f"{output}/accepted"
    quarantine_path = f"{output}/quarantine"
    is_accepted = F.col("status") == STATUS_OK

    def process_batch(messages: DataFrame, load_id: LoadId) -> None:
        validated_df = validated(messages, sensors, factors)
        validated_df = materialize(
            validated_df.withColumn("payload", F.when(~is_accepted, F.col("payload")))
        )
        write_table(
            validated_df.filter(is_accepted).drop("payload"),
            load_partition_path(accepted_path, load_id),
        )
        rejected_df = validated_df.filter(~is_accepted).select(
            *messages.columns, "status"
        )
        write_table(rejected_df, load_partition_path(quarantine_path, load_id))

    feed = stream_with_schema(spark, input_path, "mqtt_messages")
    run.each_load(feed, with_deduplication(f"{output}/ledger", process_batch))
    all_messages = spark.read.parquet(accepted_path).unionByName(
        spark.read.parquet(quarantine_path), allowMissingColumns=True
    )
    return all_messages.select(
        "message_id", "sensor_id", "status", "measured_at", *SENSOR_POLLUTANTS
    )
