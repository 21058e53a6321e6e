"""The ingest job: a folder of differently shaped CSV files becomes one reading table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.values import evaluate_once, parse_number, quoted
from hazemill.plans.exploration.profile import summarize, format_summary
from hazemill.plans.features.tabular import feature_columns
from hazemill.plans.ingest.metadata import write_metadata
from hazemill.schema import MEASURES
from hazemill.session import run_concurrently
from hazemill.sources import files
from hazemill.sources.raw_csv import (
    DEFAULT_FORMAT,
    TIME_PARTS,
    RawFiles,
    RawFormat,
    read_raw_files,
    stem,
)
from hazemill.sources.scratch import job_scratch
from hazemill.sources.sinks import write_csv, write_report, write_table

SITE_COLUMNS = ("stationid", "city")
FIELDS = (*SITE_COLUMNS, *MEASURES, "aqi_bucket")

# Deduplication keys. The timestamp key keeps only one site per file and timestamp.
TIMESTAMP_DEDUP_KEY = ("source", "timestamp")
SITE_DEDUP_KEY = (*TIMESTAMP_DEDUP_KEY, *SITE_COLUMNS)

_RESERVED_COLUMNS = {
    *TIMESTAMP_DEDUP_KEY,
    "reading_id",
    "file_name",
    "line",
    "line_no",
    "copies",
    "_numbers",
}

# More distinct header names than this indicates that some files have data in their header row.
_MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class IngestOptions:
    """Parsing and deduplication options for raw files.

    By default each file yields one row per timestamp. Set ``keep_sites`` for multi-site files to
    keep one row per timestamp, station and city.
    """

    keep_sites: bool = False
    form: RawFormat = DEFAULT_FORMAT


DEFAULT_OPTIONS = IngestOptions()


def combine_readings(
    raw: RawFiles, key: Sequence[str], extra_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse readings and keep the first with a valid timestamp per key, with a ``copies`` count."""
    columns = {name: name for name in FIELDS} | dict(extra_cols or {})
    names = ["source", "line_no", "timestamp", *columns]
    value_cols = [quoted(name) for name in names if name not in key]
    # Parse in a loop: inlining thirteen parsers generates a method too large to compile on the JVM.
    parsed_measures = F.transform(F.array(*MEASURES), parse_number)
    return (
        raw.records(columns)
        .filter(F.isnotnull("timestamp"))
        .withColumn("_numbers", evaluate_once(parsed_measures))
        .withColumns({name: F.col("_numbers")[i] for i, name in enumerate(MEASURES)})
        .withColumn("source", stem())
        .groupBy(*key)
        .agg(
            F.min_by(F.struct(*value_cols), "line_no").alias("kept"),
            F.count("*").alias("copies"),
        )
        .select(*key, "kept.*", "copies")
        .select(*map(quoted, names), "copies")
    )


def get_extra_columns(raw: RawFiles) -> dict[str, str]:
    """Map output names to header names for columns outside ``FIELDS`` in timestamped files.

    Blank or reserved names are prefixed with ``raw_`` until they no longer conflict.
    """
    names_df = raw.timed_headers().select(F.explode("column_names")).distinct()
    name_rows = names_df.take(_MAX_COLUMNS + 1)
    if len(name_rows) > _MAX_COLUMNS:
        raise ValueError(
            f"The files' headers name over {_MAX_COLUMNS} different columns"
        )
    extra_headers = {name for (name,) in name_rows} - set(FIELDS)
    columns = {}
    for header_name in sorted(extra_headers):
        name = header_name
        while (
            not name
            or name in _RESERVED_COLUMNS
            or name in extra_headers - {header_name}
        ):
            name = f"raw_{name}"
        columns[name] = header_name
    return columns


def infer_numeric_columns(
    raw: RawFiles, extra_cols: Mapping[str, str]
) -> dict[str, bool]:
    """Return whether each extra column's non-empty values are all numeric.

    Time columns are never treated as numeric.
    """
    candidates = {
        name: header for name, header in extra_cols.items() if header not in TIME_PARTS
    }
    is_numeric = dict.fromkeys(extra_cols, False)
    if candidates:
        fields = (F.col(quoted(name)) for name in candidates)
        numeric_checks = (
            F.count(field) == F.count(parse_number(field)) for field in fields
        )
        # Skip timestamp parsing, since inference uses records with or without a valid timestamp.
        records = replace(raw, time_patterns=()).records(candidates)
        is_numeric |= zip(candidates, records.agg(*numeric_checks).first())
    return is_numeric


def cast_numeric_columns(df: DataFrame, is_numeric: Mapping[str, bool]) -> DataFrame:
    """Cast the extra columns flagged by ``infer_numeric_columns`` to double."""
    names = [name for name in df.columns if is_numeric.get(name)]
    return df.withColumns({name: parse_number(F.col(quoted(name))) for name in names})


def write_timeline(readings: DataFrame, id_cols: Sequence[str], path: str) -> None:
    """Write all timestamps as CSV part files that are globally sorted in file name order.

    Adding ``id_cols`` to the sort key spreads a skewed timestamp across several tasks.
    """
    write_csv(readings.orderBy("timestamp", *id_cols).select("timestamp"), path)


def write_combined(raw: RawFiles, path: str, key: Sequence[str]) -> DataFrame:
    """Write the combined table, including every file's extra columns as doubles or strings."""
    extra_cols = get_extra_columns(raw)
    return write_table(
        cast_numeric_columns(
            combine_readings(raw, key, extra_cols),
            infer_numeric_columns(raw, extra_cols),
        ),
        path,
    )


def combined_path(processed_folder: str) -> str:
    """Return the output path of the combined table."""
    return f"{processed_folder}/combined.parquet"


@job_scratch()
def prepare(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    interim_folder: str,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the combined table, and its summary, timeline, feature list and metadata files."""
    raw = read_raw_files(spark, raw_folder, options.form)
    if raw.timed_headers().isEmpty():
        raise ValueError(
            "No CSV file in the raw folder has a date, datetime or timestamp column"
        )
    key = SITE_DEDUP_KEY if options.keep_sites else TIMESTAMP_DEDUP_KEY
    combined = write_combined(raw, combined_path(processed_folder), key)
    writers = {
        "summary_stats.csv": lambda path: write_report(
            format_summary(summarize(combined)), path
        ),
        "timeline.csv": lambda path: write_timeline(
            combined, ["line_no", "source"], path
        ),
        "features.json": lambda path: files.write_json(
            spark, path, feature_columns(combined)
        ),
        "metadata": lambda path: write_metadata(raw, path),
    }
    run_concurrently(
        spark, lambda name: writers[name](f"{interim_folder}/{name}"), writers
    )
    return combined
