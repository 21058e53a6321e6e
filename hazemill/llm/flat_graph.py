"""Build and search a robust-pruned neighbor graph over the unit vectors of one shard.

Based on Subramanya et al., "DiskANN" (2019). Distances are squared Euclidean, i.e. 2 - 2 * cosine.
"""

import numpy as np

from hazemill.llm import batches

_NEAR_CANDIDATES = 64
_FAR_CANDIDATES = 16
_CELLS_PER_STEP = 2**17


def build_pruned_edges(
    unit_vectors: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and destination indices of at most ``degree`` outgoing edges per vector.

    Candidates are the nearest neighbors plus a few vectors from across the shard, selected nearest
    first. A candidate that is ``alpha`` times closer to a selected neighbor than to the source
    vector is pruned, so that the edges point in different directions.
    """
    size = len(unit_vectors)
    # Center the vectors so that distances within a tight cluster are not lost to rounding error.
    centered = unit_vectors - unit_vectors.mean(axis=0)
    squared_norms = np.einsum("ij,ij->i", centered, centered)
    distance = np.maximum(
        squared_norms[:, None] + squared_norms - 2 * centered @ centered.T, 0
    )
    np.fill_diagonal(distance, -1)

    n_near = min(_NEAR_CANDIDATES, size - 1)
    far_ranks = np.linspace(n_near, size - 1, _FAR_CANDIDATES).astype(int)
    ranks = np.union1d(np.arange(1, n_near + 1), far_ranks[far_ranks > 0])
    candidates = np.argsort(distance, axis=1)[:, ranks]
    source_dist = np.take_along_axis(distance, candidates, axis=1)
    is_eligible = np.ones(candidates.shape, bool)
    is_selected = np.zeros(candidates.shape, bool)
    for _ in range(min(degree, len(ranks))):
        rows = np.flatnonzero(is_eligible.any(axis=1))
        nearest = is_eligible[rows].argmax(axis=1)
        is_selected[rows, nearest] = True
        neighbor_dist = distance[candidates[rows, nearest][:, None], candidates[rows]]
        is_eligible[rows] &= alpha**2 * neighbor_dist > source_dist[rows]
    return np.nonzero(is_selected)[0], candidates[is_selected]


class FlatGraph:
    """An undirected neighbor graph over unit vectors."""

    def __init__(self, unit_vectors: np.ndarray, src: np.ndarray, dst: np.ndarray):
        adjacency = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
        adjacency[src, dst] = adjacency[dst, src] = True
        self._adjacent = np.packbits(adjacency, axis=1)
        self._units = unit_vectors.astype(np.float32)
        self._medoid = int(np.argmax(unit_vectors @ unit_vectors.mean(axis=0)))

    def search(self, queries: np.ndarray, radius_sq: float, beam: int) -> np.ndarray:
        """Run a greedy beam search and return query-by-vector distances, with inf where unseen.

        Starting from the medoid, expand the ``beam`` nearest vectors seen so far and every vector
        within ``radius_sq``, so the beam widens to cover that range. If a search runs out of edges
        before its beam is full, it falls back to scanning all unseen vectors.
        """
        size = len(self._units)
        queries = queries.astype(np.float32)
        distance = np.full((len(queries), size), np.inf, np.float32)
        expanded = np.zeros(distance.shape, bool)
        rows = np.arange(len(queries))
        columns = np.full(len(queries), self._medoid)
        kth = min(beam, size) - 1
        while len(rows):
            distance[rows, columns] = 2 - 2 * _paired_dot_products(
                queries, rows, self._units, columns
            )
            active = rows[batches.find_group_offsets(rows)[:-1]]
            active_dist = distance[active]
            unseen = np.isinf(active_dist)
            cutoff = np.partition(active_dist, kth, axis=1)[:, kth]
            frontier = (
                (active_dist <= np.maximum(cutoff, radius_sq)[:, None])
                & ~unseen
                & ~expanded[active]
            )
            expanded[active] |= frontier

            query_idx, node_idx = np.nonzero(frontier)
            starts = batches.find_group_offsets(query_idx)[:-1]
            bitmaps = np.zeros((len(active), self._adjacent.shape[1]), np.uint8)
            bitmaps[query_idx[starts]] = np.bitwise_or.reduceat(
                self._adjacent[node_idx], starts
            )
            to_visit = np.unpackbits(bitmaps, axis=1, count=size).view(bool) & unseen
            exhausted = np.isinf(cutoff) & ~to_visit.any(axis=1)
            to_visit[exhausted] = unseen[exhausted]
            query_idx, columns = np.nonzero(to_visit)
            rows = active[query_idx]
        return distance


def _paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows, in chunks to limit memory use."""
    dots = np.empty(len(left_rows), left.dtype)
    step = max(1, _CELLS_PER_STEP // left.shape[1])
    for start in range(0, len(dots), step):
        chunk = slice(start, start + step)
        left_chunk = left.take(left_rows[chunk], 0)
        right_chunk = right.take(right_rows[chunk], 0)
        dots[chunk] = np.einsum("ij,ij->i", left_chunk, right_chunk)
    return dots
