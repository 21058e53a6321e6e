"""Brute-force node degrees and connected components from a dense adjacency matrix."""

import numpy as np


def degrees_and_components(ids: list[int | None], adjacency: np.ndarray) -> list[tuple]:
    """Return each node's id, degree and component id (the smallest reachable non-null id)."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    degrees = reachable.sum(axis=1) - 1
    while not np.array_equal(
        expanded := reachable.astype(float) @ reachable > 0, reachable
    ):
        reachable = expanded
    components = (
        [ids[i] for i in np.flatnonzero(row) if ids[i] is not None] for row in reachable
    )
    return [
        (node_id, int(degree), min(members, default=None))
        for node_id, degree, members in zip(ids, degrees, components)
    ]
