"""Incremental token counts that are updated on edit without re-encoding whole documents.

A document's pre-tokens are grouped into leaves of a few words, and a segment tree sums the leaves'
character and token counts. An edit locates the affected leaves by descending the character sums.
Only those leaves are re-encoded, plus a neighbor if the edit is close enough to move their shared
boundary. The sums of their ancestors are then updated.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm import batches
from hazemill.llm.byte_pairs import BytePairTokenizer, find_chunk_offsets
from hazemill.llm.columns import null_to_empty
from hazemill.llm.tasks import prepare_python_tasks
from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import spool

_LEAF_WORDS = 16
# A leaf boundary depends on the character before it and on the two after it.
_CONTEXT_CHARS = 2

_TREE_COLUMNS = {
    "char_sums": "array<int>",
    "token_sums": "array<int>",
    "n_tokens": "long",
}
_EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"


def count_tokens(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and segment tree, to store and edit.

    Null text is treated as empty and has zero tokens. Long texts are never truncated. Duplicate
    rows and null ids are preserved, other columns are dropped, and empty input gives empty output.
    """
    prepare_python_tasks(docs.sparkSession)

    def build_trees(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(record_batches):
            data, doc_offsets = batches.unpack_bytes(batch["text"])
            chunk_offsets = find_chunk_offsets(data, doc_offsets)
            char_offsets = chunk_offsets - np.searchsorted(
                np.flatnonzero(data & 0xC0 == 0x80), chunk_offsets
            )
            token_offsets = batches.unpack_lists(
                tokenizer.encode_chunks(data, chunk_offsets)
            )[1]
            prefix_sums = np.stack((char_offsets, token_offsets))
            trees = [
                SegmentTree.over(
                    np.diff(prefix_sums[:, [*range(first, end, _LEAF_WORDS), end]])
                )
                for first, end in pairwise(
                    np.searchsorted(chunk_offsets, doc_offsets).tolist()
                )
            ]
            yield _append_tree_columns(batch, trees)

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in _TREE_COLUMNS.items()
    }
    return texts.mapInArrow(build_trees, texts.withColumns(null_columns).schema)


def apply_edits(
    token_counts: DataFrame, edits: Column, tokenizer: BytePairTokenizer
) -> DataFrame:
    """Apply edits to ``count_tokens`` output, adding ``reencoded_chars`` and ``n_tokens_before``.

    ``edits`` is an array of (start, length, replacement) with zero-based character offsets. Edits
    are applied in order, each to the result of the previous one. Ranges are clamped to the text
    bounds. A null length or replacement is treated as empty; a null array, edit or start is a no-op.
    """
    prepare_python_tasks(token_counts.sparkSession)

    def edit_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(record_batches):
            char_sums, offsets = batches.unpack_lists(batch["char_sums"])
            sums = np.stack((char_sums, batches.unpack_lists(batch["token_sums"])[0]))
            buffers = [
                _EditBuffer(text, SegmentTree(sums[:, start:end]))
                for text, (start, end) in zip(
                    batch["text"].to_pylist(), pairwise(offsets)
                )
            ]
            for buffer, doc_edits in zip(buffers, batch["edits"].to_pylist()):
                for edit in doc_edits or ():
                    buffer.replace(tokenizer, **edit)
            texts = pa.array([buffer.text for buffer in buffers], pa.string())
            edited = pa.record_batch({"doc_id": batch["doc_id"], "text": texts})
            reencoded_chars = pa.array(
                [buffer.reencoded_chars for buffer in buffers], pa.int64()
            )
            edited = _append_tree_columns(edited, [buffer.tree for buffer in buffers])
            edited = edited.append_column("n_tokens_before", batch["n_tokens"])
            yield edited.append_column("reencoded_chars", reencoded_chars)

    base_columns = ["doc_id", "text", *_TREE_COLUMNS]
    valid_edits = F.filter(
        edits.cast(_EDITS_SCHEMA), lambda edit: edit["start"].isNotNull()
    )
    added_columns = dict.fromkeys(
        ("n_tokens_before", "reencoded_chars"), F.col("n_tokens")
    )
    schema = token_counts.select(*base_columns).withColumns(added_columns).schema
    return token_counts.select(*base_columns, valid_edits.alias("edits")).mapInArrow(
        edit_batches, schema
    )


def apply_edit_log(
    token_counts: DataFrame, edit_log: DataFrame, tokenizer: BytePairTokenizer
) -> DataFrame:
    """Apply a table of edits (``doc_id``, ``step``, ``start``, ``length``, ``replacement``).

    Edits are grouped by document, sorted by ``step`` and then by their other fields, and passed to
    ``apply_edits``. Log rows are deduplicated, and those with null or unknown ids are ignored.
    """
    edit = F.struct("step", F.struct("start", "length", "replacement").alias("change"))
    sorted_edits = F.sort_array(F.collect_set(edit))["change"].alias("edits")
    edits_by_doc = spool(
        edit_log.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(sorted_edits)
    )
    joined = join_lookup(token_counts.drop("edits"), edits_by_doc, ["doc_id"])
    return apply_edits(joined, F.col("edits"), tokenizer)


class SegmentTree:
    """Segment tree of character (row 0) and token (row 1) counts; node i sums 2i and 2i + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.width = sums.shape[1] // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from the given leaves, zero-padded to a power of two."""
        leaf_count = leaves.shape[1]
        width = 1 << max(leaf_count - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + leaf_count] = leaves
        while width > 1:
            level = sums[:, width : 2 * width]
            sums[:, width // 2 : width] = level[:, ::2] + level[:, 1::2]
            width //= 2
        return cls(sums)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing a character."""
        char_sums, node, start = self.sums[0], 1, 0
        while node < self.width:
            node *= 2
            if start + (size := int(char_sums[node])) <= position:
                start, node = start + size, node + 1
        return node - self.width, start, start + int(char_sums[node])

    def replaced(
        self, first: int, end: int, leaves: list[tuple[int, int]]
    ) -> "SegmentTree":
        """Replace leaves ``[first, end)`` in place if the new ones fit, else build a new tree."""
        if len(leaves) > end - first:
            old_leaves = self.sums[:, self.width :]
            return self.over(
                np.hstack(
                    (old_leaves[:, :first], np.array(leaves).T, old_leaves[:, end:])
                )
            )
        padded = leaves + [(0, 0)] * (end - first - len(leaves))
        for node, leaf in enumerate(padded, self.width + first):
            path = [node >> level for level in range(node.bit_length())]
            self.sums[:, path] += (np.array(leaf, np.int32) - self.sums[:, node])[
                :, None
            ]
        return self


class _EditBuffer:
    """A document's text and segment tree, kept in sync as edits are applied."""

    def __init__(self, text: str, tree: SegmentTree):
        self.text = text
        self.tree = tree
        self.reencoded_chars = 0

    def replace(
        self,
        tokenizer: BytePairTokenizer,
        start: int,
        length: int | None,
        replacement: str | None,
    ) -> None:
        text = self.text
        end = min(max(start + max(length or 0, 0), 0), len(text))
        start = min(max(start, 0), len(text))
        first_leaf, region_start, _ = self.tree.locate(max(start - _CONTEXT_CHARS, 0))
        last_leaf, _, region_end = self.tree.locate(max(min(end, len(text) - 1), 0))

        region = text[region_start:start] + (replacement or "") + text[end:region_end]
        parts = _split_into_leaves(region, last_leaf + 1 - first_leaf)
        leaves = [
            (len(part), len(ids))
            for part, ids in zip(parts, tokenizer.encode_texts(parts))
        ]
        self.tree = self.tree.replaced(first_leaf, last_leaf + 1, leaves)
        self.text = text[:region_start] + region + text[region_end:]
        self.reencoded_chars += len(region)


def _split_into_leaves(region: str, leaf_count: int) -> list[str]:
    """Split a region into up to ``leaf_count`` leaves, or more if they exceed twice normal size."""
    raw = region.encode()
    offsets = find_chunk_offsets(
        np.frombuffer(raw, np.uint8), np.array([0, len(raw)])
    ).tolist()
    step = max(1, -(-(len(offsets) - 1) // leaf_count))
    if step > 2 * _LEAF_WORDS:
        step = _LEAF_WORDS
    return [
        raw[start:end].decode()
        for start, end in pairwise([*offsets[:-1:step], len(raw)])
    ]


def _append_tree_columns(
    batch: pa.RecordBatch, trees: Sequence[SegmentTree]
) -> pa.RecordBatch:
    offsets = batches.sizes_to_offsets([2 * tree.width for tree in trees])
    char_sums, token_sums = np.hstack([tree.sums for tree in trees])
    return (
        batch.append_column("char_sums", batches.pack_lists(char_sums, offsets))
        .append_column("token_sums", batches.pack_lists(token_sums, offsets))
        .append_column("n_tokens", pa.array(token_sums[offsets[:-1] + 1], pa.int64()))
    )
