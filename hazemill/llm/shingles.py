"""Word shingles, MinHash signatures and exact set intersections, computed per batch inside tasks."""

import numpy as np
import pyarrow as pa
import xxhash

from hazemill.llm import batches

SIGNATURE_SIZE = 128
SKETCH_BITS = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 2**23
# Pairwise matrices are computed this many rows at a time to keep temporary arrays small.
_STRIP_SIZE = 128


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per shingle of ``width`` words, and the offsets of each text's hashes.

    A text with fewer words produces one shingle, and a text without words produces none.
    """
    words = batches.split_words(texts)
    encoded = words.values.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    sizes = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(sizes))
    padded = np.zeros(len(encoded) + width * (len(sizes) + 1), np.uint64)
    padded[batches.concat_ranges(starts, sizes)] = word_hashes[
        encoded.indices.to_numpy()
    ]

    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return hashes[batches.concat_ranges(starts, counts)], batches.sizes_to_offsets(
        counts
    )


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Compute each set's minimum hash under many random permutations; an empty set gets zeros.

    Two signatures match in a column with probability equal to the sets' Jaccard similarity.
    """
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=SIGNATURE_SIZE, dtype=np.uint32
        )
        | 1
    )
    tokens = (hashes >> np.uint64(32)).astype(np.uint32)
    nonempty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, SIGNATURE_SIZE), np.uint32)
    permuted = np.empty_like(tokens)
    for column, multiplier in enumerate(multipliers):
        np.multiply(tokens, multiplier, out=permuted)
        signatures[nonempty, column] = np.minimum.reduceat(permuted, offsets[nonempty])
    return signatures


def pack_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress signatures into b-bit MinHash sketches, stored as bit planes of 64-bit words."""
    mixed = signatures.astype(np.uint64) * _HASH_MULTIPLIER
    planes = [
        (mixed >> np.uint64(63 - bit)) & np.uint64(1) for bit in range(SKETCH_BITS)
    ]
    return np.packbits(np.hstack(planes).astype(np.uint8), axis=1).view(np.int64)


def pairwise_hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Count the signature columns that differ between each pair of sketches."""
    num_words = SIGNATURE_SIZE // 64
    planes = (
        np.ascontiguousarray(sketches.T)
        .view(np.uint64)
        .reshape(SKETCH_BITS, num_words, len(sketches))
    )
    distances = np.empty((len(sketches), len(sketches)), np.uint8)
    for start in range(0, len(sketches), _STRIP_SIZE):
        rows = slice(start, start + _STRIP_SIZE)
        diff_mask = np.uint64(0)
        for plane in planes:
            diff_mask |= plane[:, rows, None] ^ plane[:, None, :]
        distances[rows] = np.bitwise_count(diff_mask).sum(axis=0, dtype=np.uint8)
    return distances


def similar_pairs(
    tokens: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the set pairs whose exact Jaccard similarity is at least ``threshold``."""
    overlaps = pairwise_intersection_sizes(tokens, offsets)
    sizes = overlaps.diagonal().astype(np.int64)
    is_similar = np.empty(overlaps.shape, bool)
    for start in range(0, len(sizes), _STRIP_SIZE):
        rows = slice(start, start + _STRIP_SIZE)
        is_similar[rows] = (
            overlaps[rows] / (sizes[rows, None] + sizes - overlaps[rows]) >= threshold
        )
    return is_similar


def pairwise_intersection_sizes(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct tokens each pair of sets shares, exactly; the diagonal holds set sizes."""
    num_sets = len(offsets) - 1
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    set_ids = batches.parent_indices(offsets)[order]
    unique_indices = batches.find_group_offsets(tokens, set_ids)[:-1]
    tokens = tokens[unique_indices]
    set_ids = set_ids[unique_indices]

    token_freqs = np.diff(batches.find_group_offsets(tokens))
    shared_offsets = batches.sizes_to_offsets(token_freqs[token_freqs > 1])
    rows = set_ids[np.repeat(token_freqs > 1, token_freqs)]
    cols = batches.parent_indices(shared_offsets)
    overlaps = np.zeros((num_sets, num_sets), np.int32)
    chunk_size = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, len(shared_offsets) - 1, chunk_size):
        chunk_offsets = shared_offsets[start : start + chunk_size + 1]
        chunk = slice(chunk_offsets[0], chunk_offsets[-1])
        incidence = np.zeros((num_sets, len(chunk_offsets) - 1), np.float32)
        incidence[rows[chunk], cols[chunk] - start] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    np.fill_diagonal(overlaps, np.bincount(set_ids, minlength=num_sets))
    return overlaps
