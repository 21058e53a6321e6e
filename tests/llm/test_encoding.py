"""Tests for encoding, decoding and incremental token counts against ``tokenizers`` on full texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazemill.llm import encoding, token_counts
from hazemill.llm.byte_pairs import BytePairTokenizer
from hazemill.llm.tables import get_tokenizer_path
from tests.llm.corpora import documents, sort_rows, edge_case_rows

# Fragments that exercise the boundaries of pre-tokenizer rules and BPE merges.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "0",
        "'",
        "'ll",
        "s",
        "!",
        ".",
        ",",
        "-",
        "=",
        "<|endoftext|>",
        "<|",
    ),
    *(" ", " ", "  ", "\n", "\t", " ", " ", "é", "日", "\U0001f600"),
]
RUNS = st.tuples(
    st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 7, 301])
)
TEXTS = st.lists(RUNS, max_size=60).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)

EDIT_LOG_SCHEMA = "doc_id long, step int, start long, length long, replacement string"


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(text=TEXTS, size=st.integers(20, 700))
def test_chunked_encoding_matches_full_text_encoding(byte_pairs, library, text, size):
    expected = encode_token_ids(library, text)
    assert byte_pairs.encode(pa.array([text, text])).to_pylist() == [expected] * 2
    chunks = [text[start : start + size] for start in range(0, len(text) + 1, size)]
    encoded = [np.array(ids, np.int32) for ids in byte_pairs.encode_texts(chunks)]
    assert encoding.merge_token_ids(byte_pairs, encoded).tolist() == expected


@pytest.mark.parametrize("part_chars", [100, 2**16])
def test_encode_decode_round_trip(spark, byte_pairs, library, part_chars):
    rows = edge_case_rows()
    encoded = encoding.encode(documents(spark, rows), byte_pairs, part_chars)
    assert sort_rows(encoded.collect()) == sort_rows(
        (doc_id, encode_token_ids(library, text)) for doc_id, text in rows
    )
    decoded = encoding.decode(encoded, byte_pairs)
    assert sort_rows(decoded.collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_reference(spark, byte_pairs, library):
    rng = random.Random(0)
    id_lists = [
        list(range(50_300)),
        *(rng.choices(range(400), k=20) for _ in range(200)),
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])]
    decoded = encoding.decode(
        spark.createDataFrame(rows, "key int, ids array<int>"), byte_pairs
    )
    expected = dict(
        enumerate(library.decode_batch(id_lists, skip_special_tokens=False))
    )
    assert dict(decoded.collect()) == expected | {-1: "", -2: "a"}


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_match_reference_after_two_rounds_of_random_edits(
    spark, byte_pairs, library
):
    rng = random.Random(1)

    def make_random_text(n_fragments):
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS + [" a"] * 8, k=n_fragments))

    texts = {doc_id: make_random_text(rng.choice([0, 3, 400])) for doc_id in range(300)}
    counts_df = token_counts.count_tokens(
        documents(spark, list(texts.items())), byte_pairs
    )
    for _ in range(2):
        edit_log = []
        for step, doc_id in enumerate(rng.choices(list(texts), k=4000)):
            start = rng.randint(0, len(texts[doc_id]) + 1)
            length = rng.choice([0, 1, 1, 2, 150])
            replacement = make_random_text(rng.choice([0, 1, 1, 2, 2, 200]))
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
            edit_log.append((doc_id, step, start, length, replacement))
        edit_log = spark.createDataFrame(
            edit_log[::-1] + edit_log[:50], EDIT_LOG_SCHEMA
        )
        counts_df = token_counts.apply_edit_log(counts_df, edit_log, byte_pairs)
    actual = counts_df.select("doc_id", "text", "n_tokens").collect()
    assert sort_rows(actual) == sort_rows(
        (k, t, len(encode_token_ids(library, t))) for k, t in texts.items()
    )


def test_reencodes_only_edited_region_and_handles_edge_case_edits(
    spark, byte_pairs, library
):
    counts_df = token_counts.count_tokens(
        documents(spark, edge_case_rows()), byte_pairs
    )
    edit_log = [
        (900, 1, 5000, 3, "new"),
        (800, 1, 7, None, "hi"),
        (803, 1, -1, 2, None),
    ]
    edit_log += [(804, 1, None, 2, "x"), (None, 1, 0, 9, "x"), (5, None, 0, 0, "x")]
    edited_df = token_counts.apply_edit_log(
        counts_df, spark.createDataFrame(edit_log, EDIT_LOG_SCHEMA), byte_pairs
    )
    rows = edited_df.collect()
    original_counts = [
        (doc_id, len(encode_token_ids(library, text)))
        for doc_id, text in edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.n_tokens_before) for row in rows) == sort_rows(
        original_counts
    )
    assert all(row.n_tokens == len(encode_token_ids(library, row.text)) for row in rows)
    reencoded = {row.doc_id: row for row in rows if row.reencoded_chars}
    assert set(reencoded) == {800, 803, 900}
    assert (reencoded[800].text, reencoded[803].text) == ("hi", "ne")
    assert reencoded[900].reencoded_chars < 300


def test_empty_input_returns_no_rows(spark, byte_pairs):
    docs = documents(spark, [])
    assert (
        encoding.decode(encoding.encode(docs, byte_pairs), byte_pairs).collect() == []
    )
    counts_df = token_counts.count_tokens(docs, byte_pairs)
    assert token_counts.apply_edits(counts_df, F.lit(None), byte_pairs).collect() == []
