"""Audit tables for the raw files and the lines dropped during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators.joins import join_lookup
from hazemill.plans.ingest.combine import SITE_COLUMNS
from hazemill.schema import TARGET
from hazemill.sources.raw_csv import RawFiles
from hazemill.sources.scratch import job_scratch, materialize, spool
from hazemill.sources.sinks import write_table


def write_catalog(raw: RawFiles, path: str) -> DataFrame:
    """Write one row per file with its columns, timestamp layout, line counts and time range."""
    line_counts = raw.lines.groupBy("file_name").agg(
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines")
    )
    timestamp_stats = (
        raw.records({})
        .groupBy("file_name")
        .agg(
            F.count("timestamp").alias("timed_lines"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    catalog = (
        raw.headers.drop("width")
        .join(line_counts, "file_name")
        .join(timestamp_stats, "file_name", "left")
        .fillna(0, ["timed_lines"])
        .withColumn("has_pm25", F.array_contains("column_names", TARGET))
    )
    return write_table(catalog, path)


@job_scratch()
def quarantine_dropped_lines(raw: RawFiles, path: str) -> DataFrame:
    """Write every line dropped when deduplicating by file and timestamp, with the reason.

    ``other_site`` marks lines from a different station or city, which are not true duplicates.
    """
    dedup_key = ["file_name", "timestamp"]
    site = F.struct(*SITE_COLUMNS)
    lines = spool(raw.records({name: name for name in SITE_COLUMNS}))
    duplicate_groups = (
        lines.filter(F.isnotnull("timestamp"))
        .groupBy(dedup_key)
        .agg(
            F.min("line_no").alias("kept_line_no"),
            F.min_by(site, "line_no").alias("kept_site"),
            F.count("*").alias("rivals"),
        )
        .filter("rivals > 1")
    )
    reason = (
        F.when(F.col("line") == "", "blank")
        .when(F.isnull("timestamp"), "bad_time")
        .when(site == F.col("kept_site"), "repeat")
        .otherwise("other_site")
    )
    dropped = (
        join_lookup(lines, materialize(duplicate_groups), dedup_key)
        .filter(F.isnull("timestamp") | (F.col("line_no") > F.col("kept_line_no")))
        .select("file_name", "line_no", reason.alias("reason"), "kept_line_no", "line")
    )
    return write_table(dropped, path)
