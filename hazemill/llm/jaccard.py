"""Jaccard self-join on word shingles: ``chosen_paths`` buckets the sets, ``tiles`` compares them.

Large groups of near duplicates end up in leaves that cannot be split, where an all-pairs comparison
would not scale. The join instead finds the texts within half the maximum distance of a pivot.
Jaccard distance obeys the triangle inequality, so these can all be linked without comparing them.
Deduplication does not need link counts, so it skips pairs that are already connected.
"""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm import batches, classes, shingles, tiles
from hazemill.llm.chosen_paths import SimilarityConfig, find_leaves
from hazemill.llm.columns import WORD_PATTERN, content_digest, build_output_schema
from hazemill.llm.tasks import prepare_python_tasks
from hazemill.operators.groups import first_per_key
from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import spool


def find_similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by ``text`` and return ``doc_id``, ``class_id`` and ``n_links`` per row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold;
    there are no false positives. ``class_id`` is the smallest reachable id, and is null only if all
    ids in the class are null. Words are matched exactly and texts are never truncated. A text
    shorter than the shingle width forms a single shingle. Null texts and texts without words have
    no links. Exact duplicates, including repeated rows, are linked to each other and preserved.
    Other columns are ignored, and empty input gives empty output.
    """
    sets = _Sets.of(docs, config)
    leaves = find_leaves(sets.items, config)
    placements = tiles.place_within_blocks(leaves.whole)
    if leaves.cut.isEmpty():
        summaries = sets.compare(placements, config)
    else:
        cliques = _find_cliques(sets, leaves.cut, config)
        remaining = tiles.place_non_core_pairs(leaves.cut, cliques, config).union(
            tiles.place_excluded_pairs(cliques)
        )
        summaries = sets.compare(placements.union(remaining), config).union(
            _summarize_clique_links(cliques)
        )
    classified = classes.assign_duplicate_classes(sets.rows, sets.items, summaries)
    return classified.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def deduplicate_by_similarity(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep all unlinked rows and the row with the smallest id per class, preserving all columns.

    Links are defined as in ``find_similarity_classes``, so null texts and texts without words are
    always kept.
    """
    sets = _Sets.of(docs, config)
    leaves = find_leaves(sets.items, config)
    summaries = sets.compare(
        tiles.place_within_blocks(leaves.whole.unionByName(leaves.cut)), config
    )
    if not leaves.cut.isEmpty():
        remaining = tiles.place_non_core_pairs(
            leaves.cut, classes.find_components(summaries), config
        )
        summaries = summaries.union(sets.compare(remaining, config))

    groups = spool(
        classes.get_linked_items(sets.items, summaries).select("digest", "group")
    )
    rows = docs.select(_digest().alias("digest"), F.struct("*").alias("row"))
    canonical = first_per_key(
        join_lookup(rows, groups, ["digest"], "inner"),
        ["group"],
        [F.asc_nulls_last("row.doc_id"), "digest"],
    )
    return (
        join_lookup(rows, groups, ["digest"], "anti")
        .select("row.*")
        .union(canonical.select("row.*"))
    )


class _Sets(NamedTuple):
    """The shingle sets of a corpus."""

    rows: DataFrame  # id and digest of each input row
    items: DataFrame  # one row per distinct text, with its signature and sketch
    texts: DataFrame  # digest and text of each input row

    @classmethod
    def of(cls, docs: DataFrame, config: SimilarityConfig) -> "_Sets":
        prepare_python_tasks(docs.sparkSession)
        texts = docs.select(
            F.col("doc_id").alias("id"), _digest().alias("digest"), "text"
        )
        signatures = spool(_compute_signatures(texts, config))
        items = classes.deduplicate_by_digest(
            signatures, "shingles", "signature", "sketch"
        )
        return cls(signatures.select("id", "digest"), items, texts.drop("id"))

    def compare(self, placements: DataFrame, config: SimilarityConfig) -> DataFrame:
        return tiles.compare(placements, self.items, self.texts, config)


def _digest() -> Column:
    return F.when(F.col("text").rlike(WORD_PATTERN), content_digest("text"))


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its ``shingles`` count, MinHash ``signature`` and ``sketch``."""

    def minhash_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(batch_iter):
            hashes, offsets = shingles.shingle_hashes(batch["text"], config.width)
            signatures = shingles.minhash_signatures(hashes, offsets, config.seed)
            result = batch.drop_columns("text").append_column(
                "shingles", np.diff(offsets)
            )
            matrices = {
                "signature": signatures.view(np.int32),
                "sketch": shingles.pack_sketches(signatures),
            }
            for name, matrix in matrices.items():
                row_offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
                result = result.append_column(
                    name, batches.pack_lists(matrix.ravel(), row_offsets)
                )
            yield result

    column_types = {
        "shingles": "long",
        "signature": "array<int>",
        "sketch": "array<long>",
    }
    return texts.mapInArrow(
        minhash_batches, build_output_schema(texts, "text", column_types)
    )


def _find_cliques(
    sets: _Sets, leaves: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``copies`` and ``component`` (the pivot) for each set close to its pivot.

    Each leaf's candidate pivot is its most duplicated text. A set picks the top candidate across
    its leaves, so a group converges on one. Pivots pick themselves, which keeps cliques disjoint.
    """
    copies = sets.items.select("node", "copies")
    candidate_pivot = F.max(F.struct("copies", "node")).alias("offer")
    leaf_pivots = spool(
        leaves.join(copies, "node").groupBy("bucket").agg(candidate_pivot)
    )
    best_pivot = F.max_by(
        "offer.node", F.struct(F.col("offer.node") == F.col("node"), "offer")
    )
    assignments = spool(
        join_lookup(leaves, leaf_pivots, ["bucket"], "inner")
        .groupBy("node", "shingles")
        .agg(best_pivot.alias("bucket"), F.max("sets").alias("sets"))
    )
    # Put all non-pivot sets in the bucket's core so that each is compared only with the pivot.
    non_pivots = assignments.filter("node != bucket").withColumn("component", F.lit(-1))
    pivot_config = replace(config, threshold=(1 + config.threshold) / 2)
    matches = sets.compare(
        tiles.place_non_core_pairs(assignments, non_pivots, config), pivot_config
    )
    members = assignments.join(matches, "node", "semi").join(copies, "node")
    return spool(members.select("node", "copies", F.col("bucket").alias("component")))


def _summarize_clique_links(cliques: DataFrame) -> DataFrame:
    """Build link summaries that link each clique member to every other member."""
    totals = cliques.groupBy("component").agg(F.sum("copies").alias("total"))
    members = join_lookup(cliques, totals, ["component"], "inner")
    return members.selectExpr("node", "total - copies AS links", "component AS root")
