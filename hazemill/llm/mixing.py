"""Mix data sources to target weights using only built-in DataFrame functions.

Each source is treated as a stream of documents in seeded random order, repeated as needed to reach
its target. The stream is split into blocks of equal word count, ``shard_tree`` assigns the blocks
to output shards, and documents are shuffled within each shard. Documents are never split; each
belongs to the block it starts in. Planning uses only word counts, so document text is not shuffled
until ``apply_mix_plan``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.llm.columns import row_key, words
from hazemill.llm.shard_tree import assign_blocks_to_shards
from hazemill.operators.groups import first_per_key
from hazemill.operators.joins import join_lookup
from hazemill.operators.series import with_row_number
from hazemill.sources.scratch import spool

# Number of documents per chunk when packing a source's final, partial epoch up to its target.
_STRETCH = 128
# Documents above this fraction of the target are packed first in a chunk, so small ones fill the gap.
_BULKY_SHARE = 0.02


@dataclass(frozen=True)
class MixConfig:
    """Settings for mix size relative to the corpus, document repeat limit and output layout."""

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 4096
    shard_words: int = 2**21
    seed: int = 0


class MixPlan(NamedTuple):
    """Sampling and sharding plan. ``stream`` and ``rank`` identify an input row in both tables."""

    documents: DataFrame  # one row per input row: size, source_size and target
    placements: DataFrame  # one row per document occurrence: shard and lot (sort key within the shard)

    def usage(self) -> DataFrame:
        """Return ``documents`` with each row's sampled word count (``taken``) and its ``shards``."""
        doc_shards_df = self.placements.groupBy("stream", "rank").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array().cast("array<bigint>"))
        return self.documents.join(
            doc_shards_df, ["stream", "rank"], "left"
        ).withColumns({"shards": shards, "taken": F.col("size") * F.size(shards)})


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute each document's word count as ``size``, counting null text as zero words.

    Expects ``doc_id``, ``text`` and ``source`` columns.
    """
    word_count = F.size(words("text")).cast("long")
    return spool(
        docs.select(
            "doc_id", row_key().alias("row_key"), "source", word_count.alias("size")
        )
    )


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = spool(
        sizes_df.select(F.isnull("source").alias("unnamed"), "source").distinct()
    )
    numbered_df = with_row_number(sources_df, ["unnamed", "source"], "number")
    weight_idx = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_idx).alias("weight")
    )


def plan_mix(
    sizes_df: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Sample and shard the output of ``compute_document_sizes``, given a ``weight`` per ``source``.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words are not sampled. Duplicate rows and rows with null ids count as separate documents. A
    source never exceeds its rounded target, and any shortfall is smaller than the shortest document
    omitted from its final epoch. The plan is deterministic for a given seed and input, regardless
    of row order or partitioning. Empty input produces an empty plan.
    """
    # Wrap the source in a struct to get a null-safe join key.
    stream = F.struct("source").alias("stream")
    sizes_df = sizes_df.select(stream, "doc_id", "row_key", "size")
    budgets_df = _allocate_source_budgets(
        sizes_df, weights.select(stream, "weight"), config
    )
    ranked_df = spool(
        _rank_within_source(join_lookup(sizes_df, budgets_df, ["stream"]), config.seed)
    )

    block = F.floor(F.col("start") / config.block_words)
    occurrences_df = spool(_plan_occurrences(ranked_df).withColumn("block", block))
    quotas_df = spool(
        occurrences_df.groupBy("stream").agg((F.max("block") + 1).alias("quota"))
    )
    num_blocks = quotas_df.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(1, math.ceil(num_blocks * config.block_words / config.shard_words))

    placements_df = occurrences_df.join(
        assign_blocks_to_shards(quotas_df, num_shards, config.seed), ["stream", "block"]
    )
    sort_key = F.xxhash64(F.lit(config.seed), "stream", "start").alias("lot")
    return MixPlan(
        ranked_df.drop("lane"),
        placements_df.select("stream", "rank", "row_key", "shard", sort_key),
    )


def apply_mix_plan(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the ``shard`` and full input ``row`` of each occurrence, shuffled within shards.

    Rows with the same id, text and source are duplicates. If their other columns differ, every
    occurrence uses the row whose JSON representation sorts first, regardless of input order.
    """
    keyed_df = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    deduplicated_df = first_per_key(
        keyed_df, ["row_key"], [F.to_json(F.col("row").dropFields("text"))]
    )
    mixed_df = deduplicated_df.join(
        plan.placements.select("row_key", "shard", "lot"), "row_key"
    )
    return (
        mixed_df.repartition("shard")
        .sortWithinPartitions("shard", "lot")
        .select("shard", "row")
    )


def _allocate_source_budgets(
    sizes_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    totals_df = sizes_df.groupBy("stream").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    weights = weights.groupBy("stream").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * config.max_repeats
    sources_df = spool(totals_df.join(weights, "stream", "left"))

    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (config.share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped
    return sources_df.withColumn(
        "target", F.least(cap, weight * words_per_weight)
    ).drop("weight")


def _rank_within_source(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``rank`` and word offset (``start``) within its source, in seeded order.

    A source of n rows is hashed into sqrt(n) buckets (``lane``) for the cumulative sums, so each
    window partition holds roughly sqrt(n) rows.
    """
    row_hash = F.xxhash64(F.lit(seed), "row_key")
    df = df.withColumn("lane", F.pmod(row_hash, F.ceil(F.sqrt("source_rows"))))
    return _add_running_offsets(df, row_hash, "row_key").select(
        *("stream", "doc_id", "row_key", "size", "source_size", "target", "lane"),
        F.col("place").alias("rank"),
        "start",
    )


def _add_running_offsets(df: DataFrame, *bucket_order_by: Column | str) -> DataFrame:
    """Add each row's zero-based row offset (``place``) and word offset (``start``) in its stream."""

    def exclusive_cumsum(
        value: Column, partition_by: list[str], *order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    agg_exprs = F.count("*").alias("n"), F.sum("size").alias("words")
    bucket_totals_df = df.groupBy("stream", "lane").agg(*agg_exprs)
    bucket_offsets_df = bucket_totals_df.select(
        "stream",
        "lane",
        exclusive_cumsum(F.col("n"), ["stream"], "lane").alias("lane_rank"),
        exclusive_cumsum(F.col("words"), ["stream"], "lane").alias("lane_start"),
    )
    window_args = (["stream", "lane"], *bucket_order_by)
    return df.join(bucket_offsets_df, ["stream", "lane"]).select(
        *df.columns,
        (F.col("lane_rank") + exclusive_cumsum(F.lit(1), *window_args)).alias("place"),
        (F.col("lane_start") + exclusive_cumsum(F.col("size"), *window_args)).alias(
            "start"
        ),
    )


def _plan_occurrences(ranked_df: DataFrame) -> DataFrame:
    """Return each occurrence with its ``start`` offset, over full epochs and a final partial one."""
    target_words = F.round("target").cast("long")
    non_empty_df = ranked_df.filter("size > 0").withColumns(
        {"passes": F.floor(target_words / F.col("source_size")), "goal": target_words}
    )
    full_epoch_words = F.col("passes") * F.col("source_size")
    starts = F.sequence("start", full_epoch_words - 1, "source_size")
    full_epochs_df = non_empty_df.select(
        "stream",
        "rank",
        "row_key",
        F.explode(F.when(full_epoch_words > 0, starts)).alias("start"),
    )
    candidates_df = non_empty_df.select(
        *("stream", "rank", "row_key", "size", "lane", "goal", "start"),
        F.col("rank").alias("place"),
        full_epoch_words.alias("spent"),
    )
    return reduce(
        DataFrame.unionByName, _fill_remaining_budget(candidates_df), full_epochs_df
    )


def _fill_remaining_budget(candidates_df: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of occurrences that fill each stream's word budget from ``spent`` to ``goal``.

    Skipping an oversized document can leave budget unused. Unselected documents that still fit get
    new offsets and are retried until none remain. Each iteration selects at least one of them, so
    the loop terminates.
    """
    while True:
        selected_df = spool(_sweep(candidates_df))
        yield selected_df.drop("size")
        end_offsets_df = selected_df.groupBy("stream").agg(
            F.max(F.col("start") + F.col("size")).alias("end")
        )
        remaining_df = spool(
            join_lookup(candidates_df, end_offsets_df, ["stream"])
            .withColumn("spent", F.coalesce("end", "spent"))
            .filter("spent + size <= goal")
            .drop("end", "place", "start")
            .join(selected_df.select("stream", "rank"), ["stream", "rank"], "anti")
        )
        if remaining_df.isEmpty():
            return
        candidates_df = _add_running_offsets(remaining_df, "rank")


def _sweep(candidates_df: DataFrame) -> DataFrame:
    """Select all chunks that fit within ``goal`` and greedily pack the chunk that crosses it."""
    is_small = F.col("size") <= _BULKY_SHARE * F.col("goal")
    entry = F.struct(is_small.alias("small"), "rank", "row_key", "size")
    chunks_df = candidates_df.groupBy(
        "stream", "goal", F.floor(F.col("place") / _STRETCH)
    ).agg(
        F.min(F.col("spent") + F.col("start")).alias("start"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )

    def pack_document(acc: Column, size: Column) -> Column:
        fits = acc["end"] + size <= F.col("goal")
        return F.struct(
            (acc["end"] + F.when(fits, size).otherwise(0)).alias("end"),
            F.array_append(acc["starts"], F.when(fits, acc["end"])).alias("starts"),
        )

    initial = F.struct(
        F.col("start").alias("end"), F.array().cast("array<bigint>").alias("starts")
    )
    start_offsets = F.aggregate("entries.size", initial, pack_document)["starts"].alias(
        "fitted"
    )
    return (
        chunks_df.filter("start < goal")
        .select("stream", F.inline(F.arrays_zip("entries", start_offsets)))
        .filter("fitted IS NOT NULL")
        .selectExpr(
            "stream",
            "entries.rank",
            "entries.row_key",
            "entries.size",
            "fitted AS start",
        )
    )
