"""Partition vectors into overlapping shards of bounded size using recursive k-means.

A vector has the ``HOME`` role in its primary shard, that of its nearest centroids. It is replicated
as a ``GUEST`` to the second nearest, where it is also indexed in the graph. It is replicated as a
query-only ``VISITOR`` wherever else the boundary is close enough that a near duplicate could lie on
the other side.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from hazemill.llm.vectors import dequantize_unit_vectors, to_matrix
from hazemill.operators.groups import first_per_key
from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import spool

HOME, GUEST, VISITOR = range(3)

_SAMPLE_ROWS = 1000
_CENTROID_COUNT_RANGE = (4, 64)
_KMEANS_ITERATIONS = 5
_ROWS_PER_TASK = 4096
_TIE_TOLERANCE = 1e-12


def shard_vectors(
    df: DataFrame, shard_rows: int, radius: float, spread: float
) -> DataFrame:
    """Recursively split each ``shard`` until it has at most ``shard_rows`` members.

    ``code`` is the quantized vector and ``mark`` is a hash that identifies it. Centroids are fitted
    on a sample of 1,000 vectors per split. A near duplicate lies within ``radius`` in an arbitrary
    direction, so its offset along any one axis is about radius / sqrt(dimension). Query-only
    replication extends up to ``spread`` such deviations, summed in squares over all splits. With an
    infinite spread, no pair within the radius is separated.
    """
    slack = F.lit(spread**2 * radius**2) / F.length("code")
    df = df.withColumns({"role": F.lit(HOME), "slack": slack})
    finished = []
    while True:
        sizes = compute_shard_sizes(df)
        oversized = sizes.where(F.col("members") > shard_rows)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, df)
        finished.append(join_lookup(df, oversized, ["shard"], "anti"))

        members = join_lookup(
            df.where(F.col("role") != VISITOR), oversized, ["shard"], "inner"
        )
        sample = first_per_key(
            members, ["shard"], [F.xxhash64("mark", "shard")], _SAMPLE_ROWS
        )
        centroids = sample.groupBy("shard").applyInArrow(
            lambda group: _fit_centroids(group, shard_rows),
            "shard long, child int, vector array<double>",
        )
        schema = df.withColumn("child", F.lit(0)).schema.toNullable()
        assigned = cogroup_by_task(df, centroids, oversized).applyInArrow(
            lambda group, shared: _assign_child_shards(
                group.drop_columns("task"), shared, radius
            ),
            schema,
        )
        df = spool(
            assigned.withColumn("shard", F.xxhash64("shard", "child")).drop("child")
        )


def compute_shard_sizes(df: DataFrame) -> DataFrame:
    """Count each shard's ``members`` and the ``tasks`` needed to process all of its rows."""
    members = F.count_if(F.col("role") != VISITOR).alias("members")
    tasks = F.ceil(F.count("*") / _ROWS_PER_TASK).alias("tasks")
    return spool(df.groupBy("shard").agg(members, tasks))


def cogroup_by_task(
    df: DataFrame, shared_df: DataFrame, sizes: DataFrame
) -> PandasCogroupedOps:
    """Cogroup bounded chunks of each shard in ``sizes`` with a copy of its ``shared_df`` rows."""

    def group_by_task(side_df: DataFrame, task: Column):
        with_sizes = join_lookup(
            side_df, sizes.select("shard", "tasks"), ["shard"], "inner"
        )
        # Alias the columns to get new expression ids, since both sides may share a source table.
        aliased_cols = (F.col(name).alias(name) for name in side_df.columns)
        return with_sizes.select(*aliased_cols, task.alias("task")).groupBy(
            "shard", "task"
        )

    all_tasks = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
    return group_by_task(df, F.pmod("mark", "tasks")).cogroup(
        group_by_task(shared_df, all_tasks)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def _fit_centroids(sample: pa.Table, shard_rows: int) -> pa.Table:
    """Fit enough centroids to leave child shards about two-thirds full, counting ``GUEST`` rows."""
    points, (min_k, max_k) = (
        dequantize_unit_vectors(sample.sort_by("mark")),
        _CENTROID_COUNT_RANGE,
    )
    target_k = math.ceil(3 * sample["members"][0].as_py() / shard_rows)
    rng = np.random.default_rng(sample["shard"][0].as_py() % 2**64)
    centroids = rng.permutation(points)[: min(max(target_k, min_k), max_k)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            # Normalize the centroids; one near the origin would attract nearly all vectors.
            total = points[labels == cluster].sum(axis=0)
            if norm := np.linalg.norm(total):
                centroids[cluster] = total / norm
    child_ids = np.arange(len(centroids), dtype=np.int32)
    return pa.table(
        {
            "shard": sample["shard"][: len(centroids)],
            "child": child_ids,
            "vector": list(centroids),
        }
    )


def _assign_child_shards(
    rows: pa.Table, centroid_table: pa.Table, radius: float
) -> pa.Table:
    """Replicate each row to every ``child`` shard that it belongs to or needs to query."""
    if not len(rows):
        return rows.append_column("child", pa.array([], pa.int32()))
    centroids = to_matrix(centroid_table.sort_by("child"))
    distance = _squared_distances(dequantize_unit_vectors(rows), centroids)
    # Vectors differing only in magnitude are equally far from all centroids; jitter breaks the tie.
    rng = np.random.default_rng(rows["shard"][0].as_py() % 2**64)
    factors = rng.integers(2**64, size=len(centroids), dtype=np.uint64) | np.uint64(1)
    distance += (
        rows["mark"].to_numpy().view(np.uint64)[:, None]
        * factors
        / 2.0**64
        * _TIE_TOLERANCE
    )

    indices = np.arange(len(rows))
    role = rows["role"].to_numpy()
    slack = rows["slack"].to_numpy()
    primary, secondary = np.argsort(distance, axis=1)[:, :2].T
    centroid_dist = np.sqrt(_squared_distances(centroids, centroids))[primary]
    margin = np.maximum(
        distance - distance[indices, primary][:, None] - 4 * _TIE_TOLERANCE, 0
    )
    boundary_dist = margin / np.maximum(2 * centroid_dist, _TIE_TOLERANCE)

    roles = np.where(
        (boundary_dist <= radius) & (boundary_dist**2 <= slack[:, None]), VISITOR, -1
    )
    roles[indices[role == HOME], secondary[role == HOME]] = GUEST
    roles[indices, primary] = role
    row_idx, child_idx = np.nonzero(roles >= 0)
    updated_cols = {
        "role": roles[row_idx, child_idx].astype(np.int32),
        "slack": slack[row_idx] - boundary_dist[row_idx, child_idx] ** 2,
        "child": child_idx.astype(np.int32),
    }
    replicated = rows.take(row_idx)
    return pa.table(
        dict(zip(replicated.column_names, replicated.columns)) | updated_cols
    )
