"""BPE encoding and decoding, with long texts encoded in parallel and combined by a tree merge.

A long text is recursively split at its midpoint until the parts are short, so it does not need to
contain whitespace. The parts are encoded in separate tasks and then merged pairwise. Tokens near a
split point may be wrong, so a window around it is re-encoded. The window doubles in size until the
tokens at both of its ends match the existing ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm import batches
from hazemill.llm.byte_pairs import BytePairTokenizer
from hazemill.llm.columns import content_digest, build_output_schema, null_to_empty
from hazemill.llm.tasks import prepare_python_tasks

# Number of tokens that must match at each end of a window: more than any pre-tokenizer rule or
# special token spans. Within a pre-token, one matching token proves that the merges are correct.
_OVERLAP_TOKENS = 32


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, max_part_chars: int = 2**16
) -> DataFrame:
    """Tokenize the full ``text`` of each row and return ``doc_id`` and the token ``ids``.

    Null and empty texts yield an empty array. Duplicate rows and rows with null or duplicate ids
    are preserved. Other columns are ignored, and empty input gives empty output. Only texts longer
    than ``max_part_chars`` characters are shuffled; this setting does not affect the token ids.
    """
    prepare_python_tasks(docs.sparkSession)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    is_long = F.length("text") > max_part_chars

    depth = F.ceil(F.log2(F.length("text") / max_part_chars))
    parts = F.aggregate(F.sequence(F.lit(1), depth), F.array("text"), _bisect_parts)
    parts_df = texts.filter(is_long).select(
        "doc_id", content_digest("text").alias("digest"), "text"
    )
    parts_df = parts_df.select(
        "doc_id", "digest", F.posexplode(parts).alias("place", "text")
    )
    # The aggregation distributes the parts across the cluster and deduplicates repeated rows.
    encoded = _encode_rows(
        parts_df.groupBy("doc_id", "digest", "place", "text").count(), tokenizer
    )
    collected = encoded.groupBy("doc_id", "digest", "count").agg(
        F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"].alias("parts")
    )

    def merge_parts(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            doc_parts = (
                [part.values.to_numpy() for part in row] for row in batch["parts"]
            )
            ids = pa.array(
                [merge_token_ids(tokenizer, part_ids) for part_ids in doc_parts],
                pa.list_(pa.int32()),
            )
            yield batch.select(["doc_id", "count"]).append_column("ids", ids)

    merged = collected.mapInArrow(
        merge_parts, encoded.select("doc_id", "count", "ids").schema
    )
    repeated = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    return _encode_rows(texts.filter(~is_long), tokenizer).union(
        repeated.select("doc_id", "ids")
    )


def decode(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. An existing ``text`` column is replaced; all other columns are preserved.
    """
    prepare_python_tasks(df.sparkSession)
    df = df.drop("text")

    def decode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for row_slice in batches.split_by_size(
                batch["ids"].offsets.to_numpy(), 2**20
            ):
                chunk = batch[row_slice]
                yield chunk.drop_columns("ids").append_column(
                    "text", tokenizer.decode(chunk["ids"])
                )

    return df.mapInArrow(
        decode_batches, build_output_schema(df, "ids", {"text": "string"})
    )


def merge_token_ids(
    tokenizer: BytePairTokenizer, parts: list[np.ndarray]
) -> np.ndarray:
    """Merge the token ids of consecutive parts into the token ids of the full text."""
    if len(parts) == 1:
        return parts[0]
    mid = len(parts) // 2
    left = merge_token_ids(tokenizer, parts[:mid])
    right = merge_token_ids(tokenizer, parts[mid:])
    ids = np.concatenate((left, right))
    half_window = 2 * _OVERLAP_TOKENS
    while True:
        start = _find_char_boundary(tokenizer, ids, max(len(left) - half_window, 0), -1)
        end = _find_char_boundary(
            tokenizer, ids, min(len(left) + half_window, len(ids)), 1
        )
        old_ids = ids[start:end]
        text = tokenizer.spell(old_ids)[0].tobytes().decode()
        new_ids = np.array(tokenizer.encode_texts([text])[0], np.int32)
        left_matches = start == 0 or np.array_equal(
            new_ids[:_OVERLAP_TOKENS], old_ids[:_OVERLAP_TOKENS]
        )
        right_matches = end == len(ids) or np.array_equal(
            new_ids[-_OVERLAP_TOKENS:], old_ids[-_OVERLAP_TOKENS:]
        )
        if left_matches and right_matches:
            return np.concatenate((ids[:start], new_ids, ids[end:]))
        half_window *= 2


def _bisect_parts(parts: Column, _level: Column) -> Column:
    def split_in_half(part: Column) -> Column:
        mid = F.ceil(F.length(part) / 2).cast("int")
        return F.array(F.left(part, mid), F.substr(part, mid + 1))

    return F.flatten(F.transform(parts, split_in_half))


def _find_char_boundary(
    tokenizer: BytePairTokenizer, ids: np.ndarray, pos: int, step: int
) -> int:
    """Find the nearest token boundary in direction ``step`` that does not split a character."""
    while (
        0 < pos < len(ids) and tokenizer.spell(ids[pos : pos + 1])[0][0] & 0xC0 == 0x80
    ):
        pos += step
    return pos


def _encode_rows(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    def encode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(batch_iter):
            yield batch.drop_columns("text").append_column(
                "ids", tokenizer.encode(batch["text"])
            )

    return df.mapInArrow(
        encode_batches, build_output_schema(df, "text", {"ids": "array<int>"})
    )
