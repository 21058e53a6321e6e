"""Test pairwise Hamming distances between the sketches in a tile."""

import tracemalloc

import numpy as np

from hazemill.llm import shingles


def test_full_tile_hamming_distances_are_computed_within_memory_limit():
    signatures = np.random.default_rng(0).integers(2, size=(2000, 128), dtype=np.uint32)
    sketches = shingles.pack_sketches(signatures)
    tracemalloc.start()
    distances = shingles.pairwise_hamming_distances(sketches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    for i in (0, 128, 1999):
        assert np.array_equal(distances[i], (signatures != signatures[i]).sum(axis=1))
    assert peak_bytes < 20_000_000
