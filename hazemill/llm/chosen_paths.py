"""Recursive bucketing for a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples two MinHash positions and partitions
its sets by their value at each one, so similar sets tend to share a bucket. Splitting stops when a
bucket is small, or so homogeneous that splitting would add more pairs than it removes. Enough runs
are executed in parallel to reach the target recall.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.shingles import SIGNATURE_SIZE
from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import spool

_BRANCHES = 2
_BLOCK_SHINGLES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings, including the minimum recall for pairs at the threshold."""

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_sets: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0.6 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie from 0.6 to 1, and the recall below 1"
            )

    def max_disagreements(self) -> int:
        """Return the maximum sketch mismatches allowed, using 2% of the false negative budget."""
        tail_probs = 1 - np.cumsum(self._disagreement_odds())
        return int(np.argmax(tail_probs <= (1 - self.recall) / 50))

    def runs(self) -> int:
        """Return the minimum number of runs that meets the target recall at the threshold.

        A pair that matches in a fraction p of the positions follows each branch with probability p.
        At any tree depth, the probability that a run misses it is at most ((1 - p) / p) ** 2.
        """
        probs = self._disagreement_odds()[: self.max_disagreements() + 1]
        mismatches = np.arange(len(probs))
        miss_probs = (
            np.minimum(mismatches / (SIGNATURE_SIZE - mismatches), 1) ** _BRANCHES
        )
        for runs in range(1, SIGNATURE_SIZE):
            if probs @ (1 - miss_probs**runs) >= self.recall:
                return runs
        raise ValueError(
            f"A recall of {self.recall} is out of reach at {self.threshold}"
        )

    def _disagreement_odds(self) -> np.ndarray:
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * (1 - p) ** k * p ** (n - k) for k in range(n + 1)]
        )


class LeafBuckets(NamedTuple):
    """One row per set and leaf: ``node``, ``shingles``, ``bucket``, ``sets`` and ``blocks``."""

    whole: DataFrame  # single-block leaves
    cut: DataFrame  # multi-block leaves


def find_leaves(items: DataFrame, config: SimilarityConfig) -> LeafBuckets:
    """Recursively bucket the items and return the leaves that hold more than one.

    ``items`` must have ``node``, ``shingles``, ``signature`` and ``sketch`` columns. Only sets that
    need another split are passed to the next level, each with one copy of its signature.
    Signatures are shuffled only if the list of those sets is too large to broadcast.
    """
    roots = F.sequence(F.lit(1), F.lit(config.runs()))
    bits = F.col("sketch")[0].alias("bits")
    active_sets = items.select(
        "node", "shingles", bits, "signature", roots.alias("buckets")
    )
    leaves = []
    while True:
        sketches = spool(_split(active_sets, config.seed))
        rows = sketches.drop("bits")
        sizes = rows.groupBy("bucket").agg(
            F.count("*").alias("sets"), F.sum("shingles").alias("weight")
        )
        sizes = spool(sizes.filter("sets > 1"))
        oversized = sizes.filter(F.col("sets") > config.leaf_sets).select("bucket")
        if oversized.isEmpty():
            leaves.append((rows, sizes))
            break
        sketches = join_lookup(sketches, oversized, ["bucket"], "semi")
        splittable = spool(
            _mean_similarity(sketches).filter(F.col("similarity") < 1 / _BRANCHES)
        )
        leaves.append((rows, join_lookup(sizes, splittable, ["bucket"], "anti")))
        pending = join_lookup(rows, splittable, ["bucket"], "semi").groupBy("node")
        paths = spool(pending.agg(F.collect_list("bucket").alias("buckets")))
        active_sets = spool(
            join_lookup(active_sets.drop("buckets"), paths, ["node"], "inner")
        )
    rows, sizes = (reduce(DataFrame.union, dfs) for dfs in zip(*leaves))
    blocks = block_count(F.col("sets"), F.col("weight"), config)
    sizes = sizes.select("bucket", "sets", blocks.alias("blocks"))
    # Only multi-block leaves can be hot keys.
    multi_block = sizes.filter("blocks > 1")
    single_block_rows = join_lookup(rows, multi_block, ["bucket"], "anti").join(
        sizes, "bucket"
    )
    return LeafBuckets(
        single_block_rows, join_lookup(rows, multi_block, ["bucket"], "inner")
    )


def block_count(
    sets: Column, shingle_count: Column, config: SimilarityConfig
) -> Column:
    """Return the number of blocks to split the sets into so that any two blocks fit in a task."""
    load = F.greatest(sets / config.leaf_sets, shingle_count / _BLOCK_SHINGLES)
    return F.least(F.ceil(load), sets).cast("int")


def _split(crowd: DataFrame, seed: int) -> DataFrame:
    """Assign sets to child buckets by the MinHash values that their parent ``buckets`` sample."""
    children = []
    for branch in range(_BRANCHES):
        path_hash = F.xxhash64(F.lit(seed), "bucket", F.lit(branch))
        position = F.pmod(path_hash, F.lit(SIGNATURE_SIZE)).cast("int")
        children.append(F.xxhash64(path_hash, F.get("signature", position)))
    parents = crowd.withColumn("bucket", F.explode("buckets"))
    return parents.select(
        "node", "shingles", "bits", F.explode(F.array(*children)).alias("bucket")
    )


def _mean_similarity(sketches: DataFrame) -> DataFrame:
    """Estimate the mean pairwise similarity of each bucket.

    Maps the sketch bits to +1/-1, takes the mean of each bit and averages the squared means.
    """
    sum_of_squares = " + ".join(
        f"pow(2 * avg(getbit(bits, {bit})) - 1, 2)" for bit in range(64)
    )
    return sketches.groupBy("bucket").agg(
        F.expr(f"({sum_of_squares}) / 64").alias("similarity")
    )
