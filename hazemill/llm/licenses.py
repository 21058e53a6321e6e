"""License detection using winnowing to find candidates and local alignment to score them.

Texts are normalized to lowercase letters and digits. Winnowing (Schleimer, Wilkerson and Aiken,
2003) keeps the minimum hash in each window of k-grams, so any 15 consecutive normalized characters
shared with a template yield a shared fingerprint. An inverted index of template fingerprints is
shipped to every task. Where enough of a template's fingerprints fall near one diagonal, its words
are aligned with the document's in a band around that diagonal. No shuffle is required.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from hazemill.llm import batches
from hazemill.llm.columns import build_output_schema
from hazemill.llm.license_templates import TEMPLATES, LicenseTemplate
from hazemill.llm.tasks import prepare_python_tasks

# A k-gram fills one 64-bit word. The window size must be a power of two.
_GRAM, _WINDOW = 8, 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_SIZE = 2**20

# Minimum fraction of a template's fingerprints that a candidate must match before alignment.
_MIN_SUPPORT = 0.25
_MATCH, _MISMATCH, _GAP = 2, -1, -1

# SPDX tags list their licenses explicitly, so they are parsed without a template.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_ID_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
_FIRST_ID = re.compile(rf"(?i:{_SPDX_TAG})[ \t(]*({_SPDX_ID_PATTERN})")
_NEXT_ID = re.compile(
    rf"(?:[ \t]+WITH[ \t]+{_SPDX_ID_PATTERN})?[ \t)]+(?:AND|OR)[ \t(]+({_SPDX_ID_PATTERN})"
)

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id`` and ``matches``, ordered by position.

    Each match has a ``license``, the fraction of template words matched (``coverage``), and
    zero-based character offsets ``start`` and ``end`` (exclusive). Matching ignores case,
    punctuation and line breaks. Overlaps are resolved by most matched words, then highest coverage,
    then template order. Each license in an ``SPDX-License-Identifier`` tag is reported verbatim as
    an additional match.

    Null and empty texts have no matches. Duplicate rows and rows with null ids are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    prepare_python_tasks(docs.sparkSession)
    index = _TemplateIndex(templates, min_coverage)
    texts_df = docs.select("doc_id", "text")
    output_schema = build_output_schema(texts_df, "text", {"matches": _MATCHES_SCHEMA})
    matches_type = to_arrow_type(output_schema["matches"].dataType)

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(record_batches, 2**18):
            matches = pa.array(index.matches(batch["text"]), matches_type)
            yield batch.drop_columns("text").append_column("matches", matches)

    return texts_df.mapInArrow(scan_partition, output_schema)


def winnow(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte array's fingerprints and the offset of the window that first selected each."""
    if len(data) < _GRAM + _WINDOW - 1:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    kgrams = np.ndarray(len(data) - _GRAM + 1, "<u8", data, strides=1)
    min_hashes = (kgrams * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
    width = 1
    while width < _WINDOW:
        min_hashes = np.minimum(min_hashes[:-width], min_hashes[width:])
        width = 2 * width
    offsets = batches.find_group_offsets(min_hashes)[:-1]
    return min_hashes[offsets], offsets


def align(
    template: Sequence, words: Sequence, diagonal: int, band: int
) -> list[tuple[int, int]]:
    """Return the matching index pairs of the best banded local (Smith-Waterman) alignment.

    Template position ``i`` can align with words within ``band`` positions of ``i + diagonal``.
    """
    # Each cell holds a score and a traceback, stored as a linked list of matches.
    empty_cell = best = (0, None)
    prev_row = [empty_cell] * (2 * band + 2)
    for row, template_word in enumerate(template):
        current_row = [empty_cell] * len(prev_row)
        band_start = row + diagonal - band
        for offset in range(
            max(-band_start, 0), min(2 * band + 1, len(words) - band_start)
        ):
            score, path = prev_row[offset]
            if words[band_start + offset] == template_word:
                cell = (score + _MATCH, (row, band_start + offset, path))
            else:
                cell = (score + _MISMATCH, path)
            for score, path in (prev_row[offset + 1], current_row[offset - 1]):
                if score + _GAP > cell[0]:
                    cell = (score + _GAP, path)
            if cell[0] > 0:
                current_row[offset] = cell
                if cell[0] > best[0]:
                    best = cell
        prev_row = current_row
    pairs, path = [], best[1]
    while path:
        row, column, path = path
        pairs.append((row, column))
    return pairs[::-1]


class _Match(NamedTuple):
    words: int
    coverage: float
    template: int
    first_word: int
    last_word: int


class _TemplateIndex:
    """Tokenized templates with an inverted index from fingerprint to template and word position."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._words, self._required, postings = [], [], []
        for template_id, template in enumerate(templates):
            words, required = (
                _split_normalized_words(pa.array([text])).values
                for text in template[1:]
            )
            data, bounds = batches.unpack_bytes(words)
            fingerprints, offsets = winnow(data)
            if not len(fingerprints):
                raise ValueError(
                    f"The template {template.text!r} is too short to fingerprint"
                )
            self._words.append(words.to_pylist())
            self._required.append(set(required.to_pylist()))
            word_indices = np.searchsorted(bounds, offsets + _WINDOW - 1, "right") - 1
            postings.append(
                np.column_stack(
                    (
                        fingerprints,
                        np.full(len(fingerprints), template_id),
                        word_indices,
                    )
                )
            )
        self._min_hits = np.ceil(
            _MIN_SUPPORT * np.array([len(entries) for entries in postings])
        )
        merged = np.concatenate(postings)
        self._prints, self._template, self._word = merged[
            np.argsort(merged[:, 0])
        ].T.copy()
        self._maybe = np.zeros(_FILTER_SIZE, bool)
        self._maybe[self._prints % _FILTER_SIZE] = True

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license matches for each text."""
        words = _split_normalized_words(texts)
        matches_by_text: dict[int, list[_Match]] = {}
        for text_idx, template_id, diagonal in self._candidates(words):
            text_words = words.values[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            if match := self._measure(text_words, template_id, diagonal):
                matches_by_text.setdefault(text_idx, []).append(match)

        data, bounds = batches.unpack_bytes(texts)
        results: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_idx, matches in matches_by_text.items():
            continuation_offsets = np.flatnonzero(
                data[bounds[text_idx] : bounds[text_idx + 1]] & 0xC0 == 0x80
            )
            for match in _remove_overlaps(matches):
                first, last = words.bounds[text_idx] + (
                    match.first_word,
                    match.last_word,
                )
                byte_span = words.starts[[first, last]] - bounds[text_idx]
                byte_span[1] += len(words.values[last].as_py())
                start, end = (
                    byte_span - np.searchsorted(continuation_offsets, byte_span)
                ).tolist()
                spdx_id = self._licenses[match.template]
                result = {
                    "license": spdx_id,
                    "coverage": match.coverage,
                    "start": start,
                    "end": end,
                }
                results[text_idx].append(result)
        has_spdx_tag = pc.match_substring(texts, _SPDX_TAG, ignore_case=True)
        for text_idx in pc.indices_nonzero(has_spdx_tag).to_pylist():
            results[text_idx] += _parse_spdx_tags(texts[text_idx].as_py())
            results[text_idx].sort(key=lambda result: result["start"])
        return results

    def _band(self, template_id: int) -> int:
        return max(1, len(self._words[template_id]) // 4)

    def _candidates(self, words: batches.WordBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, template id, diagonal) for each band with enough fingerprint hits."""
        data, bounds = batches.unpack_bytes(words.values)
        fingerprints, offsets = winnow(data)
        prefiltered = np.flatnonzero(self._maybe[fingerprints % _FILTER_SIZE])
        posting_starts = np.searchsorted(self._prints, fingerprints[prefiltered])
        counts = (
            np.searchsorted(self._prints, fingerprints[prefiltered], "right")
            - posting_starts
        )
        posting_indices = batches.concat_ranges(posting_starts, counts)
        word_indices = (
            np.searchsorted(
                bounds, np.repeat(offsets[prefiltered], counts) + _WINDOW - 1, "right"
            )
            - 1
        )
        text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
        hit_diagonals = (
            word_indices - words.bounds[text_indices] - self._word[posting_indices]
        )
        hits = np.stack((text_indices, self._template[posting_indices], hit_diagonals))
        text_indices, template_ids, hit_diagonals = hits[:, np.lexsort(hits[::-1])]

        for start, end in pairwise(
            batches.find_group_offsets(text_indices, template_ids).tolist()
        ):
            template_id = int(template_ids[start])
            diagonals = hit_diagonals[start:end].tolist()
            left = 0
            while left + self._min_hits[template_id] <= len(diagonals):
                right = bisect_right(
                    diagonals, diagonals[left] + self._band(template_id)
                )
                if right - left < self._min_hits[template_id]:
                    left += 1
                    continue
                yield int(text_indices[start]), template_id, diagonals[
                    (left + right) // 2
                ]
                left = right

    def _measure(
        self, words: pa.Array, template_id: int, diagonal: int
    ) -> _Match | None:
        template_words = self._words[template_id]
        band = self._band(template_id) + 1
        start = max(diagonal - band, 0)
        candidate_words = words[
            start : max(diagonal + len(template_words) + band, 0)
        ].to_pylist()
        if not self._required[template_id].issubset(candidate_words):
            return None
        pairs = align(template_words, candidate_words, diagonal - start, band)
        coverage = len(pairs) / len(template_words)
        matched_words = {template_words[row] for row, _ in pairs}
        if (
            not pairs
            or coverage < self._min_coverage
            or not self._required[template_id] <= matched_words
        ):
            return None
        return _Match(
            len(pairs), coverage, template_id, start + pairs[0][1], start + pairs[-1][1]
        )


def _parse_spdx_tags(text: str) -> Iterator[dict]:
    """Yield one match per license in each SPDX tag. A tag's first match also spans its prefix."""
    for tag in _FIRST_ID.finditer(text):
        yield {
            "license": tag[1],
            "coverage": 1.0,
            "start": tag.start(),
            "end": tag.end(),
        }
        match = tag
        while match := _NEXT_ID.match(text, match.end()):
            yield {
                "license": match[1],
                "coverage": 1.0,
                "start": match.start(1),
                "end": match.end(),
            }


def _split_normalized_words(texts: pa.Array) -> batches.WordBatch:
    return batches.split_words(pc.ascii_lower(texts), batches.letters_and_digits)


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    covered_positions, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (-m.words, -m.coverage, m.template, m.first_word)
    ):
        span = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
