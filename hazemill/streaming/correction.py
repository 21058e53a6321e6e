"""Streaming bias correction of station readings, using biases estimated from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators.joins import join_lookup
from hazemill.plans.calibration.bias import (
    BIAS_COLUMN,
    with_grouping_keys,
    station_bias,
    subtract_bias,
)
from hazemill.schema import CORRECTED_TARGET, TARGET
from hazemill.sources.sinks import write_table
from hazemill.sources.versioned import LoadId, VersionedTable
from hazemill.streaming.runner import Run, load_partition_path


def correct_stream(
    history: DataFrame, feed: DataFrame, output: str, run: Run
) -> DataFrame:
    """Write ``station_bias``, append corrected readings to ``corrected`` and return that table.

    The bias is estimated only on the first run, so a restart applies the same corrections.
    """
    spark = feed.sparkSession
    history_load_id = LoadId("history")
    bias_table = VersionedTable(spark, f"{output}/station_bias")
    if not bias_table.has(history_load_id):
        bias_table.overwrite(history_load_id, station_bias(history))
    bias = bias_table.read().select("stationid", BIAS_COLUMN)

    def process_batch(readings: DataFrame, load_id: LoadId) -> None:
        joined = join_lookup(with_grouping_keys(readings), bias, ["stationid"])
        corrected = subtract_bias(
            joined.withColumn("has_bias", F.isnotnull(BIAS_COLUMN))
        ).select(
            "reading_id",
            "timestamp",
            "stationid",
            "has_bias",
            TARGET,
            BIAS_COLUMN,
            CORRECTED_TARGET,
        )
        write_table(corrected, load_partition_path(f"{output}/corrected", load_id))

    run.each_load(
        feed.select("reading_id", "timestamp", "stationid", "city", TARGET),
        process_batch,
    )
    return spark.read.parquet(f"{output}/corrected").drop("load")
