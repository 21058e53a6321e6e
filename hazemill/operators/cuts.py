"""Choosing where to cut an order into blocks, and finding each row's block.

The cuts are evenly spaced keys of a stored sample, so a row's block is the same in every scan and
every retry. A page of cuts is searched as a literal. Any more are kept in a table of pages, and the
last cut of each page is searched first, in the same way; so there is no limit to their number.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hazemill.functions.values import evaluate_once
from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import materialize, spool

KEY = "_key"
BLOCK = "_block"
NEAR_END = "_near_end"

PAGE_CUTS = 1024

_MIN_BLOCK_ROWS = 8192
_SAMPLES_PER_BLOCK = 32
_SAMPLE_SEED = 1


def assign_blocks(
    rows: DataFrame,
    reach: int,
    limit: int,
    number: Callable[[DataFrame, int], DataFrame],
) -> tuple[DataFrame, int]:
    """Replace ``KEY`` by the row's ``BLOCK``, -1 for a null key; also return the number of blocks.

    ``NEAR_END`` marks at least the last ``reach`` rows of each block but the last: sample keys are
    real rows, and the mark begins ``reach`` of them before a cut. Blocks hold about ``limit`` rows
    at most. ``number`` adds each row's ``place`` to a sample that is too large for one task.
    """
    least_rows = min(_MIN_BLOCK_ROWS, limit)
    spacing = max(
        min(max(_SAMPLES_PER_BLOCK, 8 * reach), least_rows * 4 // 5), reach + 1
    )
    fraction = min(1.0, spacing / max(least_rows, 2))
    sample = materialize(
        rows.select(KEY).filter(F.isnotnull(KEY)).sample(fraction, _SAMPLE_SEED)
    )
    sampled = sample.count()
    # Blocks grow with the root of the table, up to the limit.
    spacing = max(
        spacing, int(fraction * min(8 * math.sqrt(sampled / fraction), limit))
    )
    count = max(sampled - 1, 0) // spacing

    if count == 0:
        return rows.drop(KEY).withColumns({BLOCK: F.lit(0), NEAR_END: F.lit(False)}), 1
    if count <= PAGE_CUTS:
        lists = _boundary_literals(sample, spacing, spacing, spacing - reach)
        searched = _binary_search(rows, *lists, count)
    else:
        # Blocks of this size make the sample's own sample an eighth of it at most.
        numbered = number(sample.toDF("sampled"), max(limit, 8 * _SAMPLES_PER_BLOCK))
        placed = spool(
            numbered.select(F.col("sampled").alias(KEY), F.expr("place - 1 AS place"))
        )
        cuts, lead_ins = (
            _select_boundaries(placed, spacing, first)
            for first in (spacing, spacing - reach)
        )
        searched = _paged_binary_search(rows, cuts, lead_ins, count)
    block = F.when(F.isnotnull(KEY), F.col(BLOCK)).otherwise(-1)
    return searched.withColumn(BLOCK, evaluate_once(block)).drop(KEY), count + 1


def _boundary_literals(keys: DataFrame, spacing: int, *firsts: int) -> list[Column]:
    """For each first place, a literal of the key there and at every ``spacing``-th place after."""
    exact_times = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

    def picked(first: int) -> Column:
        kept = F.filter(
            "keys", lambda _, at: (at >= first) & ((at - first) % spacing == 0)
        )
        return F.to_json(kept, exact_times)

    ordered = keys.agg(F.sort_array(F.collect_list(KEY)).alias("keys"))
    key_list = ArrayType(keys.schema[KEY].dataType)
    lists = ordered.select(*map(picked, firsts)).first()
    return [F.from_json(F.lit(listed), key_list, exact_times) for listed in lists]


def _select_boundaries(placed: DataFrame, spacing: int, first: int) -> DataFrame:
    """``_listed`` for a table of keys with their ``place``; places are counted anew."""
    past = F.col("place") - first
    picked = placed.filter((past >= 0) & (past % spacing == 0))
    return picked.withColumn("place", F.floor(past / spacing))


def _binary_search(
    rows: DataFrame, cuts: Column, lead_ins: Column, count: int
) -> DataFrame:
    """A binary search for the number of cuts at or before each key.

    It takes one projection per bit, because a loop in a lambda would not be compiled.
    """
    key, block = F.col(KEY), F.col(BLOCK)
    rows = rows.withColumn(BLOCK, F.lit(0))
    for bit in reversed(range(count.bit_length())):
        is_past = key >= F.get(cuts, block.bitwiseOR(2**bit - 1))
        rows = rows.withColumn(
            BLOCK, block.bitwiseOR(F.when(is_past, 2**bit).otherwise(0))
        )
    return rows.withColumn(NEAR_END, key >= F.get(lead_ins, block))


def _paged_binary_search(
    rows: DataFrame, cuts: DataFrame, lead_ins: DataFrame, count: int
) -> DataFrame:
    """``_search`` in the page that a search among the pages' last cuts leads to."""
    fences = _select_boundaries(cuts, PAGE_CUTS, PAGE_CUTS - 1)
    fence_count = count // PAGE_CUTS
    if fence_count <= PAGE_CUTS:
        rows = _binary_search(rows, *_boundary_literals(fences, 1, 0, 0), fence_count)
    else:
        rows = _paged_binary_search(rows, fences, fences, fence_count)

    def paged(keys: DataFrame, name: str) -> DataFrame:
        pages = keys.groupBy(F.floor(F.col("place") / PAGE_CUTS).alias("_page"))
        return pages.agg(F.sort_array(F.collect_list(KEY)).alias(name))

    pages = materialize(
        paged(cuts, "_cuts").join(paged(lead_ins, "_lead_ins"), "_page")
    )
    rows = rows.withColumn("_page", evaluate_once(F.col(BLOCK).cast("bigint")))
    rows = join_lookup(rows.drop(BLOCK, NEAR_END), pages, ["_page"])
    rows = _binary_search(rows, F.col("_cuts"), F.col("_lead_ins"), PAGE_CUTS - 1)
    block = F.col("_page") * PAGE_CUTS + F.col(BLOCK)
    return rows.withColumn(BLOCK, block).drop("_page", "_cuts", "_lead_ins")
