"""Parquet and CSV writers. They overwrite previous output at a path, but never unrelated files."""

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.values import quoted
from hazemill.sources import files
from hazemill.sources.scratch import materialize

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back so that downstream steps do not recompute it."""
    files.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers; reading them in name order preserves row order."""
    timestamp_casts = {
        name: F.col(quoted(name)).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    files.require_replaceable(df.sparkSession, path)
    df.withColumns(timestamp_casts).write.mode("overwrite").options(**CSV_DIALECT).csv(
        path, header=True
    )


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small table, such as metrics, as a single CSV part file and return it."""
    report = materialize(df)
    write_csv(report.coalesce(1), path)
    return report


def write_records(
    spark: SparkSession, records: list[dict[str, Any]], path: str
) -> None:
    """Write driver-side records, such as a job's trials, as a single CSV part file."""
    write_csv(spark.createDataFrame(pa.Table.from_pylist(records)).coalesce(1), path)
