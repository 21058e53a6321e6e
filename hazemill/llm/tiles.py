"""Brute-force pairwise comparison of the sets in each leaf, in tiles of bounded size.

Each leaf is split into blocks, and a tile compares two blocks: first by sketch, then exactly. A
placement assigns a set to a ``block`` in a leaf, which is compared with the blocks numbered below
``partners``. A pair that occurs in several leaves is handled only by the first, the one with the
most ``sets``, so links are counted once without materializing an edge list.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm import batches, classes, shingles
from hazemill.llm.chosen_paths import SimilarityConfig, block_count
from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import spool

_TILE = ("bucket", "low_block", "high_block")
_MORE_THAN_ANY_LEAF = 2**62


def place_within_blocks(leaves: DataFrame) -> DataFrame:
    """Build placements that treat each block as a separate leaf."""
    block_leaves = leaves.withColumn(
        "bucket", F.xxhash64("bucket", _assign_block("blocks"))
    )
    return _build_placements(block_leaves, block=F.lit(0), partners=F.lit(1))


def place_non_core_pairs(
    leaves: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build placements that compare every pair of sets in a leaf, unless both are in its core.

    ``components`` maps some nodes to a ``component``, and a leaf's core is its largest component.
    The non-core sets fill the first blocks.
    """
    members = leaves.join(components.select("node", "component"), "node", "left")
    members = spool(members.withColumn("component", F.coalesce("component", "node")))
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("sets"), F.sum("shingles").alias("weight")
    )
    core = F.max(F.struct("sets", "weight", "component"))
    non_core_totals = F.sum("sets") - core["sets"], F.sum("weight") - core["weight"]
    layouts = component_sizes.groupBy("bucket").agg(
        core["component"].alias("core"),
        block_count(core["sets"], core["weight"], config).alias("core_blocks"),
        block_count(*non_core_totals, config).alias("stray_blocks"),
    )
    mixed_leaves = join_lookup(
        members, spool(layouts.filter("stray_blocks > 0")), ["bucket"], "inner"
    )

    in_core = F.col("component") == F.col("core")
    first_core_block = F.col("stray_blocks")
    core_block = F.when(in_core, first_core_block + _assign_block("core_blocks"))
    partners = first_core_block + F.when(in_core, 0).otherwise(F.col("core_blocks"))
    return _build_placements(
        mixed_leaves, core_block.otherwise(_assign_block("stray_blocks")), partners
    )


def place_excluded_pairs(components: DataFrame) -> DataFrame:
    """Build placements that exclude pairs within the same ``component`` from all tiles."""
    leaves = components.withColumns(
        {"bucket": F.col("component"), "sets": F.lit(_MORE_THAN_ANY_LEAF)}
    )
    return _build_placements(leaves, block=F.lit(0), partners=F.lit(0))


def compare(
    placements: DataFrame, items: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return link summaries for the placed items, joining texts only for those with a close sketch."""
    members = _tile_members(placements, items)
    candidates = _repartition_by_tile(members).mapInArrow(
        lambda it: _find_candidates(it, config), members.drop("sketch").schema
    )
    tiles = _repartition_by_tile(classes.join_content(candidates, items, texts))
    return spool(
        tiles.mapInArrow(
            lambda it: _verify_links(it, config), classes.LINK_SUMMARY_SCHEMA
        )
    )


def _assign_block(blocks: str) -> Column:
    """Hash a set to a block, independently for each leaf; ``blocks`` names the block count column."""
    return F.pmod(F.hash("node", "bucket"), blocks)


def _build_placements(leaves: DataFrame, block: Column, partners: Column) -> DataFrame:
    return leaves.select(
        "node", "sets", "bucket", block.alias("block"), partners.alias("partners")
    )


def _tile_members(placements: DataFrame, items: DataFrame) -> DataFrame:
    """Explode placements to one row per set and tile, with the set's preceding leaves in ``earlier``."""
    leaves = F.sort_array(
        F.collect_list(F.struct("sets", "bucket", "block", "partners")), False
    )
    leaves_by_node = placements.groupBy("node").agg(leaves.alias("leaves"))
    exploded = leaves_by_node.join(items.select("node", "sketch"), "node").select(
        "node", "sketch", "leaves", F.posexplode("leaves").alias("place", "leaf")
    )
    block = F.col("leaf.block")
    partners = F.col("leaf.partners")
    partner_blocks = F.when(partners > 0, F.sequence(F.lit(0), partners - 1))
    return exploded.withColumn("other", F.explode(partner_blocks)).select(
        "leaf.bucket",
        F.least(block, "other").alias("low_block"),
        F.greatest(block, "other").alias("high_block"),
        block.alias("block"),
        "node",
        F.slice("leaves.bucket", 1, F.col("place")).alias("earlier"),
        "sketch",
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    """Range-partition by tile to balance row counts; hash partitioning could colocate large tiles."""
    return members.repartitionByRange(*_TILE).sortWithinPartitions(*_TILE, "block")


class _TileBatch:
    """A batch of complete tiles that tracks which pairs each tile should compare."""

    def __init__(self, batch: pa.RecordBatch):
        self._is_low = batch["block"].to_numpy() == batch["low_block"].to_numpy()
        self._is_high = batch["block"].to_numpy() == batch["high_block"].to_numpy()
        self._earlier, self._bounds = batches.unpack_lists(batch["earlier"])

    def own_pairs(self, start: int, end: int, pair_mask: np.ndarray) -> np.ndarray:
        """Filter a pair mask to the pairs that span the tile's blocks and share no earlier leaf."""
        pairs = np.triu(
            pair_mask & self._is_low[start:end, None] & self._is_high[None, start:end],
            1,
        )
        offsets = self._bounds[start : end + 1]
        if offsets[0] < offsets[-1] and pairs.any():
            earlier_leaves = self._earlier[offsets[0] : offsets[-1]]
            pairs &= (
                shingles.pairwise_intersection_sizes(
                    earlier_leaves, offsets - offsets[0]
                )
                == 0
            )
        return pairs


def _find_candidates(
    batch_iter: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the tile members whose sketch is within the Hamming distance limit of a paired member."""
    max_distance = config.max_disagreements()
    for batch, offsets in batches.rebatch_by_group(batch_iter, _TILE):
        sketches = batches.unpack_lists(batch["sketch"])[0].reshape(len(batch), -1)
        tiles = _TileBatch(batch)
        is_candidate = np.zeros(len(batch), bool)
        for start, end in pairwise(offsets.tolist()):
            is_close = (
                shingles.pairwise_hamming_distances(sketches[start:end]) <= max_distance
            )
            if np.count_nonzero(is_close) > end - start:
                pairs = tiles.own_pairs(start, end, is_close)
                is_candidate[start:end] = pairs.any(axis=0) | pairs.any(axis=1)
        yield batch.drop_columns("sketch").filter(is_candidate)


def _verify_links(
    batch_iter: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidates by exact Jaccard similarity and yield link summaries."""
    for batch, offsets in batches.rebatch_by_group(batch_iter, _TILE):
        tiles, summaries = _TileBatch(batch), []
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        for start, end in pairwise(offsets.tolist()):
            tile_rows = slice(start, end)
            shingle_sets = shingles.shingle_hashes(
                batch["text"][tile_rows], config.width
            )
            is_similar = shingles.similar_pairs(*shingle_sets, config.threshold)
            left, right = np.nonzero(tiles.own_pairs(start, end, is_similar))
            summaries.append(
                classes.summarize_links(
                    nodes[tile_rows], copies[tile_rows], left, right
                )
            )
        yield pa.concat_batches(summaries)
