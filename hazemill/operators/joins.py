"""Lookup joins that broadcast after a size check and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hazemill.functions.values import quoted
from hazemill.session import max_broadcast_bytes, max_group_rows
from hazemill.sources.scratch import materialize

_BYTES_PER_FIELD = 16
_MAX_CONFIG_ROWS = 1000
_VARIABLE_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_SALT_TYPES = (NumericType, StringType, DateType, TimestampNTZType, TimestampType)

# A key is salted only if it holds over 1/10,000 of the rows, which caps the number of salted keys.
_MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast limit."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_TYPES):
            field_bytes = F.octet_length(F.col(quoted(field.name)).cast("string"))
            row_bytes += F.coalesce(field_bytes, F.lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= max_broadcast_bytes(df.sparkSession)


def collect_config_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect a small config table, such as alert rules, to compile it into an expression."""
    rows = df.take(_MAX_CONFIG_ROWS + 1)
    if len(rows) > _MAX_CONFIG_ROWS:
        raise ValueError(f"Expected at most {_MAX_CONFIG_ROWS} {description}")
    return rows


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table using a left, inner, semi or anti join.

    The lookup is broadcast if it fits. Otherwise a shuffle join is used, with each hot key of
    ``facts`` salted in proportion to its row count. The lookup is scanned twice, so materialize it
    if it is expensive. The column order of ``facts`` is preserved.
    """
    if fits_broadcast(lookup):
        joined = facts.join(F.broadcast(lookup), list(on), how)
    else:
        joined = _salted_join(facts, lookup, list(on), how)
    return joined.select(*map(quoted, dict.fromkeys([*facts.columns, *joined.columns])))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    # Struct fields compare null-safely, so null keys are salted like any other key.
    join_key = F.struct(*on)
    key_counts = materialize(facts.groupBy(join_key.alias("_hot_key")).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    skew_threshold = max(
        max_group_rows(facts.sparkSession), total_rows // _MAX_HOT_KEYS
    )
    hot_keys = key_counts.filter(F.col("count") > skew_threshold).select(
        "_hot_key", F.ceil(F.col("count") / skew_threshold).cast("int").alias("_ways")
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), join_key == F.col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_ways")

    # Unlike a random salt, this hash is stable across task retries. The column values split a key
    # concentrated in one partition, and the partition ID splits identical rows.
    salt_cols = (
        quoted(f.name) for f in facts.schema if isinstance(f.dataType, _SALT_TYPES)
    )
    salted_facts = add_salt(
        facts, F.pmod(F.hash(F.spark_partition_id(), *salt_cols), num_salts)
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
