"""Shared similarity join helpers for exact deduplication and building duplicate classes.

Links are never materialized as rows. Instead, each task reports two values per linked item: the
number of rows it links to and the smallest item it is connected to. This is enough to compute link
counts and connected components, and grows linearly rather than quadratically for dense groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators.graphs import connected_components
from hazemill.operators.groups import first_per_key
from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import spool

LINK_SUMMARY_SCHEMA = "node long, links long, root long"


def deduplicate_by_digest(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Materialize one row per non-null ``digest``.

    Each row also has ``node``, ``first_id``, ``copies`` and the payload columns.
    """
    items = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in payload_cols),
        )
    )
    return spool(items.withColumn("node", F.monotonically_increasing_id()))


def join_content(
    candidates: DataFrame, items: DataFrame, contents: DataFrame
) -> DataFrame:
    """Look up ``copies`` and ``digest`` by ``node``, then join one ``contents`` row per digest.

    Items hold only sketches, so full content is shuffled just for those needing exact comparison.
    """
    candidates = spool(
        candidates.join(items.select("node", "digest", "copies"), "node")
    )
    matched = join_lookup(
        contents, candidates.select("digest").distinct(), ["digest"], "semi"
    )
    return first_per_key(matched, ["digest"], ["digest"]).join(candidates, "digest")


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarize links between indices ``left`` and ``right`` as a ``LINK_SUMMARY_SCHEMA`` batch."""
    size = len(nodes)
    links = np.bincount(left, copies[right], size) + np.bincount(
        right, copies[left], size
    )
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    linked = np.flatnonzero(links)
    columns = [nodes[linked], links[linked].astype(np.int64), nodes[roots[linked]]]
    return pa.record_batch(columns, ["node", "links", "root"])


def find_components(summaries: DataFrame) -> DataFrame:
    """Map each ``node`` to its smallest reachable node (``component``), omitting self-mappings."""
    edges = summaries.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    return connected_components(edges)


def get_linked_items(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return ``digest``, ``first_id``, ``group`` and ``n_links`` for duplicated or linked items.

    ``group`` identifies a class within one run only, but does not require unique, non-null ids.
    It only needs enough links to connect each class, whereas ``n_links`` needs each exactly once.
    """
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        items.join(degrees, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(find_components(summaries), "node", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("component", "node").alias("group"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )


def assign_duplicate_classes(
    df: DataFrame, items: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``class_id`` (smallest reachable id) to rows with ``id`` and ``digest``.

    ``summaries`` must count each link between items exactly once. Exact duplicates are linked to
    each other, and rows with a null digest have no links.
    """
    linked_items = spool(get_linked_items(items, summaries))
    class_ids = linked_items.groupBy("group").agg(F.min("first_id").alias("class_id"))
    labeled_items = join_lookup(linked_items, class_ids, ["group"]).drop(
        "first_id", "group"
    )
    return join_lookup(df, labeled_items, ["digest"]).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.coalesce("class_id", "id"),
        }
    )
