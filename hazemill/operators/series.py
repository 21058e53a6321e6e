"""Row numbers, lags and gap filling over series too large for one task.

A window over a whole table, or over a station that holds a third of it, would sort those rows in
a single task. This module range-partitions the rows into blocks of similar size. Sampling only
determines the block boundaries, which can fall anywhere, even within one station or timestamp.
Windows run within each block, and state needed across a boundary is either copied into the next
block or joined from a small summary table. A group that fits in one task can use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazemill.functions.values import array_literal, quoted
from hazemill.operators import cuts
from hazemill.operators.cuts import BLOCK, NEAR_END
from hazemill.operators.groups import IS_SKEWED, find_skewed_groups
from hazemill.operators.joins import fits_broadcast
from hazemill.session import max_group_rows
from hazemill.sources.scratch import materialize


@dataclass(frozen=True)
class Series:
    """Rows that are totally ordered within each group and range-partitioned into blocks."""

    rows: DataFrame
    groups: tuple[str, ...]
    order: tuple[str, ...]
    blocks: int

    def result(self) -> DataFrame:
        """Return the rows without the internal block columns."""
        return self.rows.drop(BLOCK, NEAR_END)

    def regrouped(self, name: str, group_key: Column) -> "Series":
        """Regroup by a new low-cardinality column, preserving the order and blocks."""
        return replace(
            self,
            rows=self.rows.withColumn(name, group_key),
            groups=(name,),
            order=(*self.groups, *self.order),
        )

    def within(self, backwards: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by block and group."""
        order = [F.desc(name) if backwards else F.asc(name) for name in self.order]
        return Window.partitionBy(BLOCK, *self.groups).orderBy(*order)

    def so_far(self, backwards: bool = False) -> WindowSpec:
        """Return the ``within`` window with a cumulative frame ending at the current row."""
        return self.within(backwards).rowsBetween(Window.unboundedPreceding, 0)

    def pieces(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate the split groups by block, producing at most a few rows per block."""
        is_split = (F.col(BLOCK) >= 0) & (self.blocks > 1)
        return self.rows.filter(is_split).groupBy(BLOCK, *self.groups).agg(*agg_exprs)

    def earlier_pieces(self, backwards: bool = False) -> WindowSpec:
        """Return a window over each group's preceding blocks, for use on ``pieces`` output."""
        order = F.desc(BLOCK) if backwards else F.asc(BLOCK)
        by_group = Window.partitionBy(*self.groups).orderBy(order)
        return by_group.rowsBetween(Window.unboundedPreceding, -1)

    def carrying(
        self,
        local_cols: dict[str, Column],
        summaries: DataFrame,
        cross_block_cols: dict[str, Column],
    ) -> DataFrame:
        """Add block-local window columns and cross-block columns computed on ``summaries``.

        Cross-block columns are joined after the shuffle and are null for unsplit groups.
        """
        key = F.struct(BLOCK, *self.groups)
        state = summaries.select(
            key.alias("_piece"), *(c.alias(n) for n, c in cross_block_cols.items())
        )
        if self.blocks > 1:
            state = _broadcast_if_small(state)
        windowed = self.rows.withColumns(local_cols)
        return windowed.join(state, key == F.col("_piece"), "left").drop("_piece")


def partition_series(
    rows: DataFrame, order: Sequence[str], groups: Sequence[str] = (), reach: int = 0
) -> Series:
    """Range-partition all rows into blocks by ``groups`` and then ``order``.

    Together these columns must uniquely identify each row. ``reach`` is the maximum number of
    preceding rows that ``with_lookback_features`` will need.
    """
    return _partition_skewed_rows(
        rows.withColumn(IS_SKEWED, F.lit(True)), order, groups, reach
    )


def group_series(
    rows: DataFrame, order: Sequence[str], groups: Sequence[str], reach: int = 0
) -> Series:
    """Like ``partition_series``, but split only skewed groups. Use for per-group operations."""
    skewed_groups = find_skewed_groups(rows, groups)
    if skewed_groups.exist():
        return _partition_skewed_rows(skewed_groups.marked(rows), order, groups, reach)
    single_block = rows.withColumns({BLOCK: F.lit(0), NEAR_END: F.lit(False)})
    return Series(single_block, tuple(groups), tuple(order), blocks=1)


def number_rows(series: Series, name: str) -> tuple[Series, int]:
    """Add a global 1-based row number to ``partition_series`` output; also return the row count."""
    row_num = F.row_number().over(
        Window.partitionBy(BLOCK).orderBy(*series.groups, *series.order)
    )
    block_sizes = series.rows.groupBy(F.col(BLOCK).alias("_counted")).count()
    if series.blocks <= cuts.PAGE_CUTS:
        size_by_block = dict(block_sizes.collect())
        offsets = [
            0,
            *accumulate(size_by_block.get(block, 0) for block in range(series.blocks)),
        ]
        offset = F.get(array_literal(offsets, "array<bigint>"), F.col(BLOCK))
        return (
            replace(series, rows=series.rows.withColumn(name, offset + row_num)),
            offsets[-1],
        )

    block_sizes = materialize(block_sizes)
    totals = running_sum(
        partition_series(block_sizes, ["_counted"]), "_end", F.col("count")
    ).rows
    offsets = _broadcast_if_small(
        totals.selectExpr("_counted", "_end - count AS _start")
    )
    rows = series.rows.withColumn(name, row_num).join(
        offsets, F.col(BLOCK) == F.col("_counted")
    )
    rows = rows.withColumn(name, F.col("_start") + F.col(name)).drop(
        "_counted", "_start"
    )
    return replace(series, rows=rows), block_sizes.agg(F.sum("count")).first()[0] or 0


def running_sum(series: Series, name: str, value: Column) -> Series:
    """Add the cumulative sum of ``value`` within each group. ``value`` must be non-null."""
    return _running_aggregate(
        series, name, value, F.sum, lambda local, prior: local + F.nvl(prior, F.lit(0))
    )


def running_max(series: Series, name: str, value: Column) -> Series:
    """Add the cumulative maximum of ``value`` within each group."""
    return _running_aggregate(series, name, value, F.max, F.greatest)


def with_row_number(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number in the given order."""
    numbered, _ = number_rows(partition_series(rows, order), name)
    return numbered.result()


def with_lookback_features(
    series: Series, features_fn: Callable[[WindowSpec], dict[str, Column]]
) -> Series:
    """Add window columns that look back at most ``reach`` rows, as set when partitioning.

    The last rows of each block are copied into the next, so this takes one scan and one shuffle.
    """
    shifts = F.when(F.col(NEAR_END), F.lit([0, 1])).otherwise(F.lit([0]))
    rows = (
        series.rows.withColumn("_shift", F.explode(shifts))
        .withColumn(BLOCK, F.col(BLOCK) + F.col("_shift"))
        .withColumns(features_fn(series.within()))
    )
    return replace(series, rows=rows.filter("_shift = 0").drop("_shift"))


def fill_gaps(
    series: Series,
    columns: Sequence[str],
    unshuffled: Series | None = None,
    default: float = 0.0,
) -> Series:
    """Fill nulls within each group by forward fill, then backward fill, then ``default``.

    Values that cross block boundaries need a separate scan. If a window has already been applied
    to the series, pass its earlier state as ``unshuffled`` so that scan doesn't repeat the shuffle.
    """
    if not columns:
        return series
    preceding_blocks = series.earlier_pieces()
    running_window = series.so_far()
    boundary_aggs = []
    local_cols = {}
    cross_block_cols = {}
    filled_cols = {}
    for i, name in enumerate(columns):
        value = F.col(quoted(name))
        first = f"_first_{i}"
        last = f"_last_{i}"
        seed = f"_seed_{i}"
        sort_key = F.when(value.isNotNull(), F.struct(*series.order))
        boundary_aggs += [
            F.min_by(value, sort_key).alias(first),
            F.max_by(value, sort_key).alias(last),
        ]
        local_cols[last] = F.last(value, ignorenulls=True).over(running_window)
        # Only leading nulls need a backward fill, and their next value is the group's first.
        local_cols[first] = first_non_null(value, running_window)
        cross_block_cols[seed] = F.coalesce(
            F.last(last, ignorenulls=True).over(preceding_blocks),
            first_non_null(first, preceding_blocks),
        )
        filled_cols[name] = F.coalesce(last, seed, first, F.lit(default))
    rows = series.carrying(
        local_cols, (unshuffled or series).pieces(*boundary_aggs), cross_block_cols
    )
    return replace(
        series, rows=rows.withColumns(filled_cols).drop(*local_cols, *cross_block_cols)
    )


def whole(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the entire partition, reusing the original window's sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def first_non_null(value: Column | str, window: WindowSpec) -> Column:
    """Return the first non-null value in the window's entire partition."""
    return F.first(value, ignorenulls=True).over(whole(window))


def _running_aggregate(
    series: Series,
    name: str,
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> Series:
    rows = series.carrying(
        {name: aggregate(value).over(series.so_far())},
        series.pieces(aggregate(value).alias(name)),
        {"_before": aggregate(name).over(series.earlier_pieces())},
    )
    total = combine(F.col(name), F.col("_before"))
    return replace(series, rows=rows.withColumn(name, total).drop("_before"))


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a table keyed by block if it fits. A shuffle join is also safe: no key is hot."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def _partition_skewed_rows(
    rows: DataFrame,
    order: Sequence[str],
    groups: Sequence[str],
    reach: int,
    limit: int = 0,
) -> Series:
    """Assign blocks to rows flagged ``IS_SKEWED``. ``limit`` defaults to the session's limit."""
    # Cast to the exact type of the block boundaries to avoid a cast in every comparison.
    sort_key = F.struct(*groups, *order).cast(
        rows.select(*groups, *order).schema.toNullable()
    )
    keyed = rows.withColumn(cuts.KEY, F.when(F.col(IS_SKEWED), sort_key)).drop(
        IS_SKEWED
    )
    limit = limit or max_group_rows(rows.sparkSession)
    labelled, num_blocks = cuts.assign_blocks(keyed, reach, limit, _number_sample)
    return Series(labelled, tuple(groups), tuple(order), num_blocks)


def _number_sample(sample: DataFrame, limit: int) -> DataFrame:
    series = _partition_skewed_rows(
        sample.withColumn(IS_SKEWED, F.lit(True)), sample.columns, (), 0, limit
    )
    return number_rows(series, "place")[0].result()
