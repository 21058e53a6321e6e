"""Near-duplicate detection for embeddings using a robust-pruned flat graph.

Graphs are built on overlapping cluster shards, and each vector's adjacency lists are merged across
shards. Each vector then queries every shard that could be the primary shard of a near duplicate,
starting from the medoid, and candidates are verified in double precision. Recall is measured on a
sample against a brute-force scan of all rows; if it is below target, a wider search is run.

Vectors are replicated across shards, so the index quantizes them to one byte per component. The
search radius is widened by the measured quantization error, and full-precision vectors are fetched
only for candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.values import finite_or_null
from hazemill.llm import batches, classes, cluster_shards
from hazemill.llm.cluster_shards import HOME, VISITOR
from hazemill.llm.columns import build_output_schema
from hazemill.llm.flat_graph import FlatGraph, build_pruned_edges
from hazemill.llm.tasks import prepare_python_tasks
from hazemill.llm.vectors import dequantize_unit_vectors, to_unit_vectors, quantize
from hazemill.sources.scratch import spool

_QUERIES_PER_STEP = 256
# The search also traverses vectors within this multiple of the squared link radius.
_DETOUR = 1.5
_SINGLE_PRECISION = 1e-5

# Detecting a 2% recall loss takes at least this many linked vectors, so the sample grows in steps.
_MIN_LINKED = 50
_AUDIT_GROWTH = (1, 4, 16)

# ``partners`` is a bitmap over the task's ``slot`` values that flags candidate near duplicates.
_CANDIDATES = "shard long, task long, node long, slot long, partners binary"


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold, index parameters and target recall for the graph search."""

    threshold: float = 0.98
    shard_rows: int = 1024
    degree: int = 24
    alpha: float = 1.2
    beam: int = 24
    spread: float = 2.5
    recall: float = 0.98
    audit_rows: int = 1000


class NearDuplicateResult(NamedTuple):
    """One row per vector, and the measured recall (the lower of per-vector and per-link recall).

    ``recall`` is None if the sample had too few linked vectors and did not cover the whole dataset.
    """

    vectors: DataFrame
    recall: float | None


def find_near_duplicates(
    embeddings: DataFrame, search: GraphSearchConfig = GraphSearchConfig()
) -> NearDuplicateResult:
    """Link embeddings whose cosine similarity is at least the threshold.

    Reads ``vec_id``, ``embedding`` and ``label``, and ignores other columns. Each row gets
    ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` (whether it has that id).
    Only vectors with the same non-null label and dimension are compared. Null, empty and zero
    vectors, and those with a null or non-finite component, have no links. Exact duplicates,
    including repeated rows, are linked to each other and preserved. Empty input gives empty output.
    """
    prepare_python_tasks(embeddings.sparkSession)
    df = embeddings.select(
        F.col("vec_id").alias("id"),
        _digest().alias("digest"),
        F.xxhash64("label", F.size("embedding")).alias("shard"),
        F.col("embedding").alias("vector"),
    )
    valid_df = df.filter("digest IS NOT NULL")
    items = classes.deduplicate_by_digest(
        _quantize_vectors(valid_df), "shard", "code", "error"
    )
    points = items.select("shard", "node", F.xxhash64("digest").alias("mark"), "code")
    n_distinct, max_error = items.agg(
        F.count("*"), F.coalesce(F.max("error"), F.lit(0.0))
    ).first()
    radius = math.sqrt(2 - 2 * search.threshold + _SINGLE_PRECISION) + 2 * max_error

    contents = valid_df.select("digest", "vector")
    for sample_size in (search.audit_rows * factor for factor in _AUDIT_GROWTH):
        sample = points.drop("code").orderBy(F.xxhash64("mark")).limit(sample_size)
        ground_truth = _count_exact_links(
            classes.join_content(sample, items, contents), valid_df, search.threshold
        )
        if (
            is_conclusive := sample_size >= n_distinct
            or ground_truth.count() >= _MIN_LINKED
        ):
            break

    attempts = [(search.beam, search.spread), (4 * search.beam, 2 * search.spread)]
    for beam, spread in [*attempts, (search.shard_rows, math.inf)]:
        sharded = cluster_shards.shard_vectors(
            points, search.shard_rows, radius, spread
        )
        candidates = classes.join_content(
            _candidates(sharded, search, radius, beam), items, contents
        )
        summaries = spool(
            candidates.groupBy("shard", "task").applyInArrow(
                lambda group: _verify_candidates(group, search.threshold),
                classes.LINK_SUMMARY_SCHEMA,
            )
        )
        recall = _estimate_recall(ground_truth, summaries)
        if recall >= search.recall:
            break

    vectors = classes.assign_duplicate_classes(
        df.select("id", "digest"), items, summaries
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )
    return NearDuplicateResult(vectors, recall if is_conclusive else None)


def _estimate_recall(ground_truth: DataFrame, summaries: DataFrame) -> float:
    """Return the lower of per-link and mean per-vector recall, or 1 if no sampled link is missed.

    Link counts grow quadratically with group size, so per-link recall alone can hide missed pairs.
    """
    sampled = summaries.join(ground_truth, "node", "semi")
    totals = sampled.groupBy("node").agg(F.sum("links").alias("found"))
    found = F.coalesce("found", F.lit(0))
    recall = F.least(
        F.sum(found) / F.sum("links"), F.avg(found / F.col("links")), F.lit(1.0)
    )
    return ground_truth.join(totals, "node", "left").agg(recall).first()[0]


def _digest() -> Column:
    """Concatenate two independent hashes of the label and vector; null if either is invalid."""
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: finite_or_null(value).isNotNull())
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (F.hex(F.xxhash64(F.lit(seed), "label", "embedding")) for seed in range(2))
    return F.when(
        is_valid, F.unhex(F.concat(*(F.lpad(hex_hash, 16, "0") for hex_hash in hashes)))
    )


def _quantize_vectors(df: DataFrame) -> DataFrame:
    """Replace ``vector`` with its quantized ``code`` and quantization ``error``."""

    def quantize_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            codes, errors = quantize(batch["vector"])
            quantized = batch.drop_columns("vector").append_column("code", codes)
            yield quantized.append_column("error", errors)

    schema = build_output_schema(df, "vector", {"code": "binary", "error": "double"})
    return df.mapInArrow(quantize_batches, schema)


def _candidates(
    sharded: DataFrame, search: GraphSearchConfig, radius: float, beam: int
) -> DataFrame:
    """Build and search the graph to find quantized vectors with a neighbor within ``radius``."""
    df = sharded.drop("slack")
    is_visitor = F.col("role") == VISITOR
    members = df.filter(~is_visitor)
    adjacency = members.groupBy("shard").applyInArrow(
        lambda group: _build_adjacency(group, search),
        "shard long, node long, neighbors array<long>",
    )
    merged = adjacency.groupBy("node").agg(
        F.collect_list("shard").alias("shards"),
        F.array_distinct(F.flatten(F.collect_list("neighbors"))).alias("neighbors"),
    )
    # Union the adjacency lists as separate rows; a join would shuffle the codes again.
    edges = merged.select(F.explode("shards").alias("shard"), "node", "neighbors")
    graph = members.unionByName(edges, allowMissingColumns=True)
    tasks = cluster_shards.cogroup_by_task(
        df.filter(is_visitor), graph, cluster_shards.compute_shard_sizes(df)
    )
    return tasks.applyInArrow(
        lambda key, visitors, subgraph: _search_shard(
            *key, visitors, subgraph, radius, beam
        ),
        _CANDIDATES,
    )


def _build_adjacency(members: pa.Table, search: GraphSearchConfig) -> pa.Table:
    members = members.sort_by("mark")
    nodes = members["node"].to_numpy()
    src, dst = build_pruned_edges(
        dequantize_unit_vectors(members), search.degree, search.alpha
    )
    offsets = batches.sizes_to_offsets(np.bincount(src, minlength=len(nodes)))
    neighbors = batches.pack_lists(nodes[dst], offsets)
    return members.select(["shard", "node"]).append_column("neighbors", neighbors)


def _search_shard(
    shard: pa.Scalar,
    task: pa.Scalar,
    visitors: pa.Table,
    graph: pa.Table,
    radius: float,
    beam: int,
) -> pa.Table:
    """Find candidates for a task's ``VISITOR`` rows; a shard's first task also covers its members.

    A pair is counted only in the primary shard of the vector with the higher ``mark``.
    """
    members = graph.filter(pc.is_valid(graph["code"]))
    columns = ["node", "mark", "code"]
    rows = pa.concat_tables(
        [members.select(columns), visitors.select(columns)], promote_options="default"
    )
    size = len(members)
    hashes = rows["mark"].to_numpy()
    is_candidate = np.zeros((len(rows), size), bool)
    if size:
        unit_vectors = dequantize_unit_vectors(rows)
        is_primary = members["role"].to_numpy() == HOME
        index = FlatGraph(unit_vectors[:size], *_get_shard_edges(members, graph))
        for start in range(size if task.as_py() else 0, len(rows), _QUERIES_PER_STEP):
            chunk = slice(start, start + _QUERIES_PER_STEP)
            distance = index.search(unit_vectors[chunk], _DETOUR * radius**2, beam)
            is_candidate[chunk] = (
                (distance <= radius**2)
                & is_primary
                & (hashes[chunk, None] < hashes[:size])
            )

    has_candidate = is_candidate.any(axis=1)
    has_candidate[:size] |= is_candidate.any(axis=0)
    bitmaps = np.packbits(
        is_candidate[np.ix_(has_candidate, has_candidate[:size])], axis=1
    )
    return pa.table(
        {
            "shard": pa.repeat(shard, len(bitmaps)),
            "task": pa.repeat(task, len(bitmaps)),
            "node": rows["node"].filter(has_candidate),
            "slot": np.arange(len(bitmaps)),
            "partners": pa.array(map(np.ndarray.tobytes, bitmaps), pa.binary()),
        }
    )


def _get_shard_edges(
    members: pa.Table, graph: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged edges with both endpoints in the shard, as indices into ``members``."""
    neighbors, offsets = batches.unpack_lists(graph["neighbors"].combine_chunks())
    src = pc.index_in(graph["node"], members["node"]).to_numpy()[
        batches.parent_indices(offsets)
    ]
    dst = pc.index_in(neighbors, members["node"]).fill_null(-1).to_numpy()
    return src[dst >= 0], dst[dst >= 0]


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Return link summaries for a task's pairs whose exact cosine meets the threshold."""
    candidates = candidates.sort_by("slot")
    bitmaps = batches.unpack_bytes(candidates["partners"].combine_chunks())[0]
    is_candidate = np.unpackbits(bitmaps.reshape(len(candidates), -1), axis=1).view(
        bool
    )[:, : len(candidates)]
    unit_vectors = to_unit_vectors(candidates)
    is_linked = is_candidate & (
        unit_vectors @ unit_vectors[: is_candidate.shape[1]].T >= threshold
    )
    nodes = candidates["node"].to_numpy()
    copies = candidates["copies"].to_numpy()
    return pa.table(classes.summarize_links(nodes, copies, *np.nonzero(is_linked)))


def _count_exact_links(sample: DataFrame, df: DataFrame, threshold: float) -> DataFrame:
    """Count the exact ``links`` of a bounded node sample with a batched scan of all rows."""
    sample_broadcast = df.sparkSession.sparkContext.broadcast(sample.toArrow())

    def count_links(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sample_broadcast.value
        shards, nodes, hashes = (
            queries[name].to_numpy() for name in ("shard", "node", "mark")
        )
        links = np.zeros(len(queries), np.int64)
        for batch in batch_iter:
            for shard in np.intersect1d(shards, batch["shard"].to_numpy()):
                indices = np.flatnonzero(shards == shard)
                targets = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
                target_vectors = to_unit_vectors(targets)
                target_hashes = targets["mark"].to_numpy()
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) / _QUERIES_PER_STEP)
                ):
                    is_linked = (
                        to_unit_vectors(queries.take(chunk)) @ target_vectors.T
                        >= threshold
                    )
                    links[chunk] += (
                        is_linked & (hashes[chunk, None] != target_hashes)
                    ).sum(axis=1)
        yield pa.record_batch({"node": nodes[links > 0], "links": links[links > 0]})

    hashed_df = df.select("shard", F.xxhash64("digest").alias("mark"), "vector")
    partial_counts = hashed_df.mapInArrow(count_links, "node long, links long")
    return spool(partial_counts.groupBy("node").agg(F.sum("links").alias("links")))
