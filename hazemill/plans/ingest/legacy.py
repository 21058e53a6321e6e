"""The migration job: Parquet reading tables of single-machine tools become one combined table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.values import quoted
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import RAW_TIME, read_external_readings

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def import_tables(
    spark: SparkSession, paths: Sequence[str], combined_path: str, quarantine_path: str
) -> DataFrame:
    """Combine rows with a parseable timestamp and quarantine the rest with their raw timestamp.

    Returns the rows of both tables, with a ``status`` of ``ok`` or ``bad_time``.
    """
    output_paths = combined_path.rstrip("/"), quarantine_path.rstrip("/")
    if any(path.rstrip("/") in output_paths for path in paths):
        raise ValueError(
            "The outputs cannot replace a table that they are computed from"
        )
    readings = _union_tables([read_external_readings(spark, path) for path in paths])
    valid = write_table(
        readings.filter(F.isnotnull("timestamp")).drop(RAW_TIME), combined_path
    )
    quarantined = write_table(readings.filter(F.isnull("timestamp")), quarantine_path)
    status = F.when(F.isnull("timestamp"), "bad_time").otherwise("ok")
    return valid.unionByName(quarantined.drop(RAW_TIME)).withColumn("status", status)


def _union_tables(dfs: list[DataFrame]) -> DataFrame:
    """Union by name, casting columns with conflicting types to string unless all are numeric."""
    dtypes: dict[str, set[str]] = {}
    for name, dtype in (column for df in dfs for column in df.dtypes):
        dtypes.setdefault(name, set()).add(dtype)
    conflicts = {
        c
        for c, types in dtypes.items()
        if len(types) > 1 and not types <= _NUMERIC_TYPES
    }
    aligned = (
        df.withColumns(
            {c: F.col(quoted(c)).cast("string") for c in conflicts & set(df.columns)}
        )
        for df in dfs
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)
