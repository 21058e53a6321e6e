"""Marginalize over all segmentations of words into pieces from a fixed vocabulary.

In a unigram model, a segmentation's probability is the product of its piece probabilities, and a
word's probability is the sum over its segmentations. The forward algorithm computes that sum in log
space, vectorized across words. Pieces never span whitespace, so a text's probability is the product
of its word probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hazemill.llm import batches

# End-of-word sentinel. This byte never occurs in UTF-8, so no piece contains it.
_STOP = 0xFF
_LATTICE_BYTES = 2**17
# Below this many sums per step (e.g. one very long word), a Python loop is faster than NumPy calls.
_MIN_STEP_SUMS = 16


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as bytes, with their prior probabilities and a lookup trie.

    The trie is a double-array trie: byte ``b`` transitions from ``node`` to ``base[node] + b`` if
    that slot's ``parent`` is ``node``.
    """

    pieces: list[bytes]
    prior: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from piece weights, with byte fallback so any text can be segmented."""
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(_STOP)} | weights
        root: dict = {}
        for piece_id, piece in enumerate(weights):
            node = root
            for byte in piece:
                node = node.setdefault(byte, {})
            node[None] = piece_id

        slots, next_free, stack = [], 256, [(0, -1, root)]
        while stack:
            slot, parent, node = stack.pop()
            piece_id, base = node.pop(None, -1), 0
            if node:
                base = next_free - min(node)
                next_free = base + max(node) + 1
            slots.append((slot, base, parent, piece_id))
            stack += [(base + byte, slot, child) for byte, child in node.items()]
        table = np.full((3, next_free + 256), -1, np.int32)
        entries = np.array(slots).T
        table[:, entries[0]] = entries[1:]
        prior = np.array(list(weights.values()), float)
        return cls(list(weights), prior / prior.sum(), *table)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from the pieces and scores of a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integers that only rank pieces by
        frequency, so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.all(scores == scores.round()):
            weights = 1.0 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        pieces = (piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids))
        return cls.of(dict(zip(pieces, weights.tolist())))


def log_marginals(
    vocabulary: Vocabulary, log_weights: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return each word's natural log probability under each column of piece weights."""
    log_probs = [np.empty((0, log_weights.shape[1]))]
    for _, lattice in _iter_lattices(vocabulary, words):
        log_probs.append(lattice.forward(log_weights)[lattice.ends])
    return np.concatenate(log_probs)


def expected_counts(
    vocabulary: Vocabulary,
    log_weights: np.ndarray,
    words: pa.Array,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Compute expected piece counts over all segmentations, weighted by word frequency."""
    piece_counts = np.zeros(len(log_weights))
    for chunk, lattice in _iter_lattices(vocabulary, words):
        log_alpha = lattice.forward(log_weights)
        log_beta = lattice.backward(log_weights)
        log_alpha += (np.log(word_counts[chunk]) - log_alpha[lattice.ends])[
            lattice.word_at
        ]
        edge_counts = np.exp(
            log_alpha[lattice.tails]
            + log_weights[lattice.pieces]
            + log_beta[lattice.heads]
        )
        piece_counts += np.bincount(lattice.pieces, edge_counts, len(piece_counts))
    return piece_counts


def _iter_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[slice, "_Lattice"]]:
    for chunk in batches.split_by_size(batches.unpack_bytes(words)[1], _LATTICE_BYTES):
        yield chunk, _Lattice(vocabulary, words[chunk])


class _Lattice:
    """Segmentation lattice for a batch of words, with a tail-to-head edge per piece occurrence.

    Each word is prefixed with a space. Edges with the same length and start offset within their
    words have distinct heads, so they can be processed in one vectorized step.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        delimited = pc.binary_join_element_wise(
            b" ", words.cast(pa.binary()), bytes([_STOP]), b""
        )
        data, bounds = batches.unpack_bytes(delimited)
        self.starts = bounds[:-1]
        self.ends = bounds[1:] - 1
        self.word_at = batches.parent_indices(bounds)
        offsets = np.arange(len(data)) - self.starts[self.word_at]
        offsets = offsets.astype(np.min_scalar_type(offsets.max()))

        tails = np.argsort(offsets, kind="stable")
        nodes, edges = np.zeros(len(tails), np.int32), []
        while len(tails):
            slots = vocabulary.base.take(nodes) + data.take(tails + len(edges))
            active = np.flatnonzero(vocabulary.parent.take(slots) == nodes)
            tails = tails.take(active)
            nodes = slots.take(active)
            pieces = vocabulary.piece_at.take(nodes)
            terminal = np.flatnonzero(pieces >= 0)
            edges.append((tails.take(terminal), pieces.take(terminal)))
        self.tails, self.pieces = map(np.concatenate, zip(*edges))
        lengths = np.repeat(
            np.arange(1, len(edges) + 1), [len(edge_tails) for edge_tails, _ in edges]
        )
        self.heads = self.tails + lengths

        tail_offsets = offsets.take(self.tails)
        step_bounds = batches.find_group_offsets(lengths, tail_offsets)
        order = np.argsort(tail_offsets[step_bounds[:-1]], kind="stable")
        self._steps = np.column_stack((step_bounds[:-1], step_bounds[1:]))[order]

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log marginal probability of the word prefix ending at each position."""
        return self._sweep(
            log_weights, self.starts, self.tails, self.heads, self._steps
        )

    def backward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log marginal probability of the word suffix starting at each position."""
        return self._sweep(
            log_weights, self.ends, self.heads, self.tails, self._steps[::-1]
        )

    def _sweep(
        self,
        log_weights: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        log_sums = np.full((len(self.word_at), *log_weights.shape[1:]), -np.inf)
        log_sums[origins] = 0.0
        if len(sources) * log_weights[0].size < _MIN_STEP_SUMS * len(steps):
            order = batches.concat_ranges(steps[:, 0], steps[:, 1] - steps[:, 0])
            for column, weights in zip(
                np.atleast_2d(log_sums.T), np.atleast_2d(log_weights.T)
            ):
                _accumulate_sequentially(
                    column, sources[order], targets[order], weights[self.pieces[order]]
                )
            return log_sums
        for start, end in steps:
            step_targets = targets[start:end]
            incoming = log_sums.take(sources[start:end], 0)
            incoming += log_weights.take(self.pieces[start:end], 0)
            log_sums[step_targets] = np.logaddexp(
                log_sums.take(step_targets, 0), incoming, out=incoming
            )
        return log_sums


def _accumulate_sequentially(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    view = memoryview(log_sums)
    for source, target, weight in zip(*map(memoryview, (sources, targets, weights))):
        incoming = view[source] + weight
        current = view[target]
        high, low = (incoming, current) if incoming > current else (current, incoming)
        view[target] = high + math.log1p(math.exp(low - high))
