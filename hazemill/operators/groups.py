"""Skew detection, top-N per key, deduplication, semi joins and repartitioning."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.values import isin_integers, quoted
from hazemill.operators.joins import join_lookup, fits_broadcast
from hazemill.session import max_group_rows
from hazemill.sources.scratch import materialize

IS_SKEWED = "_large"

_MAX_LISTED_GROUPS = 10_000


class SkewedGroups(NamedTuple):
    """Key hashes of the groups that are too large for one task.

    If ``table`` is small, its hashes are also collected into ``listed``. Hash collisions are
    harmless: they only cause a small group to be processed as a skewed one.
    """

    digest: str
    table: DataFrame
    listed: list[int] | None

    def exist(self) -> bool:
        """Return whether any group is skewed."""
        return self.listed != []

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add an ``IS_SKEWED`` column that flags the rows in skewed groups."""
        if self.listed is not None:
            return rows.withColumn(IS_SKEWED, isin_integers(self.digest, self.listed))
        hashed = rows.withColumn("_digest", F.expr(self.digest))
        joined = join_lookup(
            hashed,
            self.table.distinct().withColumn(IS_SKEWED, F.lit(True)),
            ["_digest"],
        )
        return joined.withColumn(IS_SKEWED, F.isnotnull(IS_SKEWED)).drop("_digest")


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], counted: str | None = None
) -> SkewedGroups:
    """Find the groups that exceed the per-task row limit.

    For pre-aggregated input, ``counted`` names the column that holds the row counts.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    size = (F.sum(counted) if counted else F.count("*")).alias("_size")
    skewed = (
        rows.groupBy(*keys)
        .agg(size)
        .filter(F.col("_size") > max_group_rows(rows.sparkSession))
    )
    hashes_df = skewed.selectExpr(f"{hash_expr} AS _digest")
    collected = hashes_df.take(_MAX_LISTED_GROUPS + 1)
    if len(collected) > _MAX_LISTED_GROUPS:
        return SkewedGroups(hash_expr, materialize(hashes_df), None)
    return SkewedGroups(hash_expr, hashes_df, [row[0] for row in collected])


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order.

    Spark applies this limit on both sides of the shuffle, so a hot key shuffles only ``count`` rows
    from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def resolve_repeats(
    rows: DataFrame, keys: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Resolve duplicate keys with ``resolve``, avoiding a full shuffle where possible.

    ``resolve`` must process each key independently and leave rows with a unique key unchanged.
    For a large table with few duplicates, key hashes are shuffled to find them and all other rows
    skip the shuffle. The input is scanned several times; materialize it if it is expensive.
    """
    if rows.count() <= max_group_rows(rows.sparkSession):
        return resolve(rows)
    key_hash = F.xxhash64(*map(quoted, keys))
    counts = rows.groupBy(key_hash.alias("_digest")).count()
    duplicate_hashes = materialize(counts.filter("count > 1").select("_digest"))
    if not fits_broadcast(duplicate_hashes):
        return resolve(rows)
    unique, duplicates = (
        _broadcast_join_on_digest(rows, key_hash, duplicate_hashes, how)
        for how in ("anti", "semi")
    )
    return resolve(duplicates).unionByName(unique)


def semi_join_on_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, using a null-safe semi join.

    Key types must match. For a large table with few matching keys, key hashes are shuffled instead
    of full rows to find the matches. Both inputs are scanned several times.
    """

    def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        join_key = F.struct(*map(quoted, keys))
        distinct_keys = keys_df.select(join_key.alias("_wanted")).distinct()
        return rows.join(distinct_keys, join_key == F.col("_wanted"), "semi")

    if rows.count() <= max_group_rows(rows.sparkSession):
        return semi_join(rows, keys_df)
    key_hash = F.xxhash64(*map(quoted, keys))
    left_hashes, right_hashes = (
        df.select(key_hash.alias("_digest")) for df in (rows, keys_df)
    )
    shared_hashes = materialize(
        left_hashes.join(right_hashes, "_digest", "semi").distinct()
    )
    if not fits_broadcast(shared_hashes):
        return semi_join(rows, keys_df)
    return materialize(
        semi_join(
            *(
                _broadcast_join_on_digest(df, key_hash, shared_hashes, "semi")
                for df in (rows, keys_df)
            )
        )
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that explodes rows or is expensive per row.

    Adaptive query execution would otherwise coalesce the partitions based on their small size.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism), *keys
    )


def _broadcast_join_on_digest(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame, how: str
) -> DataFrame:
    return rows.join(F.broadcast(hashes_df), key_hash == F.col("_digest"), how)
