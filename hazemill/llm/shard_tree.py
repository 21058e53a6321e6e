"""Assign blocks to shards as a global random shuffle would, without performing that shuffle.

If all blocks were shuffled and split in two, the per-source counts in the first half would follow a
multivariate hypergeometric distribution. Sampling only those counts, recursively for each half,
gives every shard its allocation from every source. The allocations sum to the quotas exactly. All
randomness comes from hashes of the seed, so reruns and task retries are deterministic.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.columns import bind_once
from hazemill.operators.groups import repartition_across_cores

# A node stores all its sources in one row. Above this limit, sources are split across several trees.
_SOURCES_PER_TREE = 4096
_LEVELS_PER_SHUFFLE = 8
_PERMUTATION_ROUNDS = 48


def assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Assign a ``shard`` to each ``block``, from 0 to ``quota`` - 1, of each ``stream``.

    Shard sizes differ by at most one block per tree, and up to 4,096 streams share one tree.
    """
    num_trees = max(1, math.ceil(quotas.count() / _SOURCES_PER_TREE))
    zero = F.lit(0).cast("long")
    share = F.struct(
        "stream", "quota", zero.alias("first"), F.col("quota").alias("blocks")
    )
    nodes = (
        quotas.filter("quota > 0")
        .groupBy(F.pmod(F.xxhash64("stream"), F.lit(num_trees)).alias("tree"))
        .agg(F.sort_array(F.collect_list(share)).alias("shares"))
        .select(
            zero.alias("low"), F.lit(num_shards).cast("long").alias("high"), "shares"
        )
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(_split_node(seed)))
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = repartition_across_cores(nodes, "low")

    leaves = nodes.select(F.col("low").alias("shard"), F.inline("shares"))
    slots = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    assignments = repartition_across_cores(leaves, "shard", "stream").withColumn(
        "slot", F.explode(slots)
    )
    block = permute_index(
        F.col("slot"), F.col("quota"), F.xxhash64(F.lit(seed), "stream")
    )
    return assignments.select("stream", block.alias("block"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses the Gumbel-max trick. Outcomes more than ``5 * sqrt(min(draws, successes))`` from the mean
    are skipped; their total probability is below 1e-21.
    """
    max_outcome = F.least(draws, successes)
    mean = draws.cast("double") * successes / population
    low = F.greatest(
        F.lit(0),
        draws + successes - population,
        F.floor(mean - 5 * F.sqrt(max_outcome)),
    )
    high = F.least(max_outcome, F.ceil(mean + 5 * F.sqrt(max_outcome)))

    def update_best(state: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = _scored_outcome(state["log_odds"] - F.log(-F.log(uniform)), outcome)
        pmf_ratio = (successes - outcome) / (outcome + 1) * (draws - outcome)
        pmf_ratio /= population - successes - draws + outcome + 1
        return F.struct(
            (state["log_odds"] + F.log(pmf_ratio)).alias("log_odds"),
            F.greatest(state["best"], candidate).alias("best"),
        )

    initial = F.struct(
        F.lit(0.0).alias("log_odds"),
        _scored_outcome(F.lit(-math.inf), low).alias("best"),
    )
    return F.aggregate(F.sequence(low, high), initial, update_best)["best"]["outcome"]


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Permute 0 to ``size`` - 1 with the seeded swap-or-not shuffle of Hoang et al. (2012)."""

    def swap_or_not(pos: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_num), size) - pos, size)
        should_swap = F.xxhash64(seed, round_num, F.greatest(pos, partner)) < 0
        return F.when(should_swap, partner).otherwise(pos)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), index, swap_or_not
    )


def _scored_outcome(score: Column, outcome: Column) -> Column:
    return F.struct(score.alias("score"), outcome.alias("outcome"))


def _split_node(seed: int) -> Column:
    """Split the node for shards ``low`` to ``high`` - 1 into two children; a leaf is unchanged."""
    low = F.col("low")
    high = F.col("high")
    shares = F.col("shares")
    width, zero = high - low, F.lit(0).cast("long")
    half = F.shiftright(width, 1)
    total_blocks = F.aggregate(shares["blocks"], zero, lambda acc, x: acc + x)
    left_blocks = F.floor(total_blocks / width) * half + F.least(
        total_blocks % width, half
    )

    def sample_share(state: Column, share: Column) -> Column:
        stream_seed = F.xxhash64(F.lit(seed), low, high, share["stream"])
        return bind_once(
            sample_hypergeometric(
                state["left"], share["blocks"], state["wanted"], stream_seed
            ),
            lambda count: F.struct(
                (state["left"] - share["blocks"]).alias("left"),
                (state["wanted"] - count).alias("wanted"),
                F.array_append(state["drawn"], count).alias("drawn"),
            ),
        )

    def build_node(start: Column, end: Column, node_shares: Column) -> Column:
        nonempty_shares = F.filter(node_shares, lambda share: share["blocks"] > 0)
        return F.struct(
            start.alias("low"), end.alias("high"), nonempty_shares.alias("shares")
        )

    def get_remainder(share: Column, count: Column) -> Column:
        shifted = share.withField("first", share["first"] + count)
        return shifted.withField("blocks", share["blocks"] - count)

    def build_children(left_counts: Column) -> Column:
        left_shares = F.zip_with(
            shares, left_counts, lambda share, count: share.withField("blocks", count)
        )
        right_shares = F.zip_with(shares, left_counts, get_remainder)
        return F.array(
            build_node(low, low + half, left_shares),
            build_node(low + half, high, right_shares),
        )

    empty = F.array().cast("array<bigint>")
    initial = F.struct(
        total_blocks.alias("left"), left_blocks.alias("wanted"), empty.alias("drawn")
    )
    children = bind_once(
        F.aggregate(shares, initial, sample_share)["drawn"], build_children
    )
    return F.when(width > 1, children).otherwise(F.array(build_node(low, high, shares)))
