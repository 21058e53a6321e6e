"""Streaming ingestion of raw CSV files from a landing folder."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.plans.calibration.bias import with_grouping_keys
from hazemill.plans.ingest import combine
from hazemill.plans.ingest.metadata import write_metadata
from hazemill.schema import SENSOR_POLLUTANTS
from hazemill.sources.raw_csv import DEFAULT_FORMAT, RawFormat, index_lines
from hazemill.sources.raw_lines import copy_hidden, stream_lines
from hazemill.sources.sinks import write_table
from hazemill.sources.versioned import LoadId
from hazemill.streaming.runner import Run, load_partition_path


def ingest_files(
    spark: SparkSession,
    landing_path: str,
    output: str,
    run: Run,
    raw_format: RawFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Append each new file to ``combined`` or ``metadata``, and its aggregates to ``daily_means``.

    Duplicates and days never span files, so batches are independent. A file must appear atomically,
    for example through a rename. Returns the daily means.
    """

    def process_batch(lines: DataFrame, load_id: LoadId) -> None:
        raw = index_lines(lines, raw_format)
        extra_columns = combine.get_extra_columns(raw)
        column_types = _build_column_types(
            spark, combine.infer_numeric_columns(raw, extra_columns)
        )
        write_table(
            column_types, load_partition_path(f"{output}/column_types", load_id)
        )
        readings = combine.combine_readings(raw, combine.SITE_DEDUP_KEY, extra_columns)
        readings = write_table(
            readings, load_partition_path(f"{output}/combined", load_id)
        )
        grouped = with_grouping_keys(readings).groupBy(
            "source", "stationid", "city", "date"
        )
        means = (F.avg(name).alias(name) for name in SENSOR_POLLUTANTS)
        daily_means = grouped.agg(F.count("*").alias("row_count"), *means)
        write_table(daily_means, load_partition_path(f"{output}/daily_means", load_id))
        write_metadata(raw, load_partition_path(f"{output}/metadata", load_id))

    folders = landing_path, f"{run.restart_folder}/hidden-files"
    run.each_load(
        stream_lines(spark, *folders),
        process_batch,
        partial(copy_hidden, spark, *folders),
    )
    return spark.read.parquet(f"{output}/daily_means").drop("load")


def read_combined(spark: SparkSession, output: str) -> DataFrame:
    """Read ``combined``, matching the batch job's output for the files ingested so far.

    Extra columns are stored as strings, since a later file may have text in a column that was
    numeric. Each batch records which columns it inferred as numeric in ``column_types``.
    """
    readings = spark.read.parquet(
        f"{output}/combined/load=*/*.parquet", mergeSchema=True
    )
    column_types = spark.read.parquet(f"{output}/column_types")
    numeric_flags = column_types.groupBy("name").agg(F.bool_and("is_numeric"))
    return combine.cast_numeric_columns(readings, dict(numeric_flags.collect()))


def _build_column_types(
    spark: SparkSession, numeric_flags: dict[str, bool]
) -> DataFrame:
    names = pa.array(list(numeric_flags), pa.string())
    flags = pa.array(numeric_flags.values(), pa.bool_())
    return spark.createDataFrame(
        pa.table({"name": names, "is_numeric": flags})
    ).coalesce(1)
