"""Readers for the input tables.

NaN and infinity are converted to null on read, so null is the only missing value downstream.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazemill.functions.clock import from_epoch_micros
from hazemill.functions.values import canonical_name, quoted
from hazemill.schema import MEASURES, TABLE_SCHEMAS, TARGET, TEXT_COLUMNS
from hazemill.session import allow_nanosecond_timestamps, max_files_per_batch
from hazemill.sources import files
from hazemill.sources.sinks import CSV_DIALECT

# By default a file stream skips files that are a week older than the newest one it has seen.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

RAW_TIME = "raw_time"

_log = logging.getLogger(__name__)

_READING_TYPES = {
    "timestamp": "timestamp_ntz",
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **dict.fromkeys(MEASURES, "double"),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a named table in a folder."""
    return f"{folder}/{name}.parquet"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"
                if dtype in ("double", "float")
                else name
            )
            for name, dtype in ((quoted(name), dtype) for name, dtype in df.dtypes)
        )
    )


def read_with_schema(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read a Parquet file or folder with a schema from ``TABLE_SCHEMAS``."""
    files.require_exists(spark, path, f"{schema_name} table")
    return nullify_non_finite(
        spark.read.schema(TABLE_SCHEMAS[schema_name]).parquet(path)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named table from a folder of tables."""
    return read_with_schema(spark, table_path(folder, name), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several named tables from a folder of tables."""
    return [read_table(spark, folder, name) for name in names]


def stream_with_schema(
    spark: SparkSession, path: str, schema_name: str, whole_backlog: bool = False
) -> DataFrame:
    """Stream a Parquet folder, or replay a single file, with a schema from ``TABLE_SCHEMAS``.

    With ``whole_backlog``, each micro-batch reads all available files, ignoring the session's limit.
    """
    files.require_exists(spark, path, f"{schema_name} feed")
    reader = spark.readStream.schema(TABLE_SCHEMAS[schema_name]).options(
        **ANY_FILE_AGE_OPTIONS
    )
    if not whole_backlog and (limit := max_files_per_batch(spark)):
        reader = reader.option("maxFilesPerTrigger", limit)
    # The file source accepts a single file only if its path is a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return nullify_non_finite(reader.parquet(f"{parent}{slash}{{{name}}}"))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a named table from a folder of tables."""
    return stream_with_schema(spark, table_path(folder, name), name)


def read_readings(spark: SparkSession, path: str, target: str = TARGET) -> DataFrame:
    """Read a table like ``read_external_readings``, without ``raw_time`` or null-timestamp rows.

    If timestamps need casting, e.g. from strings, log a warning with the number of invalid rows.
    """
    raw_df = _read_stored_readings(spark, path, target)
    df = _coerce_types(raw_df, _READING_TYPES)
    is_converted = dict(raw_df.dtypes)["timestamp"] != _READING_TYPES["timestamp"]
    if is_converted and (invalid_count := df.filter(F.isnull("timestamp")).count()):
        _log.warning(
            "Leaving out %d rows of %s whose time cannot be read", invalid_count, path
        )
    return df.filter(F.isnotnull("timestamp"))


def read_external_readings(
    spark: SparkSession, path: str, target: str = TARGET
) -> DataFrame:
    """Read a combined reading table, whichever tool wrote it, with its time also as ``raw_time``.

    Names are made canonical, so ``pm2.5`` is accepted for ``pm2_5``. Known columns are coerced to
    their types and added as null if absent; further columns are kept. Times with a zone are turned
    to UTC, and nanoseconds are rounded down.
    """
    raw_df = _read_stored_readings(spark, path, target)
    return _coerce_types(
        raw_df.withColumn(RAW_TIME, F.col("timestamp").cast("string")), _READING_TYPES
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the station registry from Parquet, or from CSV if the path ends in ``.csv``."""
    files.require_exists(spark, path, "station registry")
    if path.rstrip("/").lower().endswith(".csv"):
        df = spark.read.options(**CSV_DIALECT).csv(path, header=True, multiLine=True)
    else:
        df = spark.read.parquet(path)
    df = _with_canonical_names(df)
    if "stationid" not in df.columns:
        raise ValueError(f"The registry at {path} has no stationid column")
    if "stationname" not in df.columns:
        df = df.withColumnRenamed("station_name", "stationname")
    expected_types = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(TABLE_SCHEMAS["stations"])
    }
    return _coerce_types(df, expected_types).select(*expected_types)


def _read_stored_readings(spark: SparkSession, path: str, target: str) -> DataFrame:
    files.require_exists(spark, path, "reading table")
    allow_nanosecond_timestamps(spark)
    df = _with_canonical_names(_with_ntz_timestamps(spark.read.parquet(path)))
    for name in ("timestamp", target):
        if name not in df.columns:
            raise ValueError(f"The table at {path} has no {name} column")
    if "reading_id" not in df.columns:
        df = df.withColumn("reading_id", _source_row_id(df))
    return df


def _with_ntz_timestamps(df: DataFrame) -> DataFrame:
    micros = {
        n: F.unix_micros(quoted(n)) for n, dtype in df.dtypes if dtype == "timestamp"
    }
    for uri in df.inputFiles()[:1]:
        for name in files.find_nanosecond_columns(df.sparkSession, uri):
            micros[name] = F.expr(
                f"({quoted(name)} - pmod({quoted(name)}, 1000)) DIV 1000"
            )
    return df.withColumns(
        {name: from_epoch_micros(value) for name, value in micros.items()}
    )


def _with_canonical_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, keeping the first column when names collide."""
    source_names = {}
    for name in df.columns:
        source_names.setdefault(canonical_name(name), name)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in source_names.items())
    )


def _coerce_types(df: DataFrame, expected_types: dict[str, str]) -> DataFrame:
    actual_types = dict(df.dtypes)
    casts = {
        name: (F.col(name) if name in actual_types else F.lit(None)).try_cast(dtype)
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    }
    return nullify_non_finite(df.withColumns(casts))


def _source_row_id(df: DataFrame) -> Column:
    """Build a unique, sortable ID from source and line number, or else file path and row index."""
    if {"source", "line_no"} <= set(df.columns):
        return F.format_string("%s:%012d", "source", "line_no")
    return F.format_string("%s:%012d", "_metadata.file_path", "_metadata.row_index")
