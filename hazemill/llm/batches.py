"""Executor-side helpers for Arrow batch slicing, word splitting and ragged arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20

_CACHE_MAX_BYTES = 32 * 2**20


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts; text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray  # byte offsets into the concatenated texts


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for all (start, size) pairs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit groups of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of ``unpack_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = filled.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of ``unpack_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_by_size(offsets: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Group consecutive segments into slices that exceed ``limit`` elements by at most one segment."""
    return [
        slice(*pair)
        for pair in pairwise(find_group_offsets(offsets[:-1] // limit).tolist())
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in split_by_size(unpack_bytes(batch["text"])[1], target_bytes):
            yield batch[row_slice]
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (batch, group offsets) with no group split. Input must be sorted by numeric keys."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        if not rows.num_rows:
            continue
        offsets = find_group_offsets(*(rows[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
        pending = [rows[offsets[-2] :]]
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def non_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def letters(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII letters and non-ASCII characters except common punctuation."""
    lowercase = data | 0x20
    mask = (data >= 0x80) | ((lowercase >= ord("a")) & (lowercase <= ord("z")))
    # U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F contain spaces, quotes and dashes.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
        )
    ] = False
    return mask


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ``letters`` or ASCII digits."""
    return letters(data) | ((data >= ord("0")) & (data <= ord("9")))


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = non_blank
) -> WordBatch:
    """Split each text into words, defined as maximal runs of bytes matching ``is_word_byte``."""
    data, offsets = unpack_bytes(texts)
    word_mask = is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    values = pack_bytes(data[word_mask], sizes_to_offsets(ends - starts))
    return WordBatch(values, np.searchsorted(starts, offsets), starts)


class MemoizedFunction:
    """Cache for a vectorized function of byte strings, to avoid recomputing repeated strings.

    The cache stops growing at a fixed size limit; frequent strings tend to be cached early.
    """

    def __init__(self):
        self._keys = pa.array([], pa.large_binary())
        self._values: list[pa.Array] = []

    def apply(
        self, function: Callable[[pa.Array], pa.Array], keys: pa.Array
    ) -> pa.Array:
        """Return the function's result for each key, computing only cache misses."""
        num_cached = len(self._keys)
        encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        values = pa.concat_arrays(
            [*self._values, function(encoded.dictionary[num_cached:])]
        )
        if encoded.dictionary.nbytes + values.nbytes <= _CACHE_MAX_BYTES:
            self._keys, self._values = encoded.dictionary, [values]
        return values.take(encoded.indices[num_cached:])
