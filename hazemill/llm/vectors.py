"""Executor-side helpers for full-precision vectors and the int8 codes used to index them."""

import numpy as np
import pyarrow as pa

from hazemill.llm import batches

_MAX_QUANTIZED_VALUE = 127


def quantize(vectors: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Quantize non-zero vectors to int8 and return the codes and their quantization errors.

    The error is the Euclidean distance between a vector and its code after L2-normalizing both.
    """
    values, offsets = batches.unpack_lists(vectors)
    values = values.astype(np.float64)
    starts = offsets[:-1]
    row_indices = batches.parent_indices(offsets)

    def l2_norms(components: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(components**2, starts))

    scaled = (
        values
        / np.maximum.reduceat(np.abs(values), starts)[row_indices]
        * _MAX_QUANTIZED_VALUE
    )
    rounded = np.rint(scaled)
    errors = l2_norms(
        scaled / l2_norms(scaled)[row_indices]
        - rounded / l2_norms(rounded)[row_indices]
    )
    return (
        batches.pack_bytes(rounded.astype(np.int8), offsets).cast(pa.binary()),
        errors,
    )


def to_matrix(table: pa.Table) -> np.ndarray:
    """Convert equal-length ``vector`` values, transferred in their native type, to float64 rows."""
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def to_unit_vectors(table: pa.Table) -> np.ndarray:
    """Return each row's ``vector``, normalized to unit length."""
    return _units(to_matrix(table))


def dequantize_unit_vectors(table: pa.Table) -> np.ndarray:
    """Decode each row's ``code`` into a unit vector. All codes must have the same length."""
    codes = batches.unpack_bytes(table["code"].combine_chunks())[0].view(np.int8)
    return _units(codes.astype(np.float64).reshape(len(table), -1))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
