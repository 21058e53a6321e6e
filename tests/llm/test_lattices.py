"""Tests for lattice marginals against brute force, and for scoring and language ID on synthetic text."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazemill.llm import language, lattice, scoring
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)

TOY_VOCABULARY = lattice.Vocabulary.of(
    {b" a": 5, b"a": 4, b"ab": 3, b"ba": 2, b"bab": 2, b" abab": 1}
)
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "de": "sch ein ung keit ver ch ü",
    "en": "th ing er ou wh ly ea",
    "ru": "да не ов ст ки",
}


def enumerate_segmentations(data):
    """Yield every segmentation of a byte string as a list of toy vocabulary piece ids."""
    if not data:
        yield []
    for piece_id, piece in enumerate(TOY_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(data[len(piece) :])
            )


def compute_marginal_likelihood(word, weights):
    return sum(
        weights[piece_ids].prod()
        for piece_ids in enumerate_segmentations(b" " + word.encode())
    )


@pytest.mark.parametrize("repeats", [1, 40], ids=["one by one", "vectorized"])
def test_forward_backward_matches_brute_force(repeats):
    words = ["a", "abab", "bababab", "éa"] * repeats
    counts = np.array([3, 1, 2, 5] * repeats)
    word_array = pa.array(words)
    weights = np.log(TOY_VOCABULARY.prior)
    actual = lattice.log_marginals(
        TOY_VOCABULARY, np.column_stack((2 * weights, weights)), word_array
    )[:, 1]
    assert actual == pytest.approx(
        [
            math.log(compute_marginal_likelihood(word, TOY_VOCABULARY.prior))
            for word in words
        ]
    )
    expected = np.zeros(len(weights))
    for word, count in zip(words, counts):
        for piece_ids in enumerate_segmentations(b" " + word.encode()):
            np.add.at(
                expected,
                piece_ids,
                count
                * TOY_VOCABULARY.prior[piece_ids].prod()
                / compute_marginal_likelihood(word, TOY_VOCABULARY.prior),
            )
    assert lattice.expected_counts(
        TOY_VOCABULARY, weights, word_array, counts
    ) == pytest.approx(expected)


def test_document_score_is_log_likelihood_of_words_and_end_token(spark):
    docs = documents(spark, [(1, "ABAB a\nbab"), (2, None)])
    result = scoring.score_documents(
        docs, TOY_VOCABULARY, F.lit(False), passes=0, frequent_words=1
    )
    end_prob = (2 + 1) / (2 + 3 + 2)
    first_doc_prob = end_prob * math.prod(
        compute_marginal_likelihood(word, TOY_VOCABULARY.prior * (1 - end_prob))
        for word in ("abab", "a", "bab")
    )
    expected = {1: math.log10(first_doc_prob), 2: math.log10(end_prob)}
    assert dict(result.select("doc_id", "score").collect()) == pytest.approx(expected)


@pytest.mark.parametrize("frequent_words", [10, 2**18])
def test_word_model_matches_smoothed_unigram_counts(spark, frequent_words):
    rows = [*edge_case_rows(), (1, "ONE one unseen " + generate_text(1, 40))]
    token_lists = [
        [*split_words((text or "").translate(ASCII_LOWERCASE_TABLE)), None]
        for _, text in rows
    ]
    train_counts = Counter(token for tokens in token_lists[:-1] for token in tokens)
    smoothed_total = train_counts.total() + len(train_counts) + 1
    expected = [
        (
            doc_id,
            doc_id == 1,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
        )
        + (
            round(
                sum(
                    math.log10((train_counts[token] + 1) / smoothed_total)
                    for token in tokens
                ),
                4,
            ),
        )
        for (doc_id, _), tokens in zip(rows, token_lists)
    ]
    docs = documents(spark, rows)
    held_out = F.col("doc_id") == 1
    actual = scoring.score_documents(
        docs, TOY_VOCABULARY, held_out, 1, frequent_words
    ).collect()
    assert sort_rows(
        (*row[:5], round(row.base_score, 4)) for row in actual
    ) == sort_rows(expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_training_favors_in_domain_held_out_text(spark, vocabulary):
    in_domain_text = generate_text(99, 200)
    docs = documents(
        spark,
        [(0, in_domain_text), (1, in_domain_text[::-1]), (2, generate_text(2, 5000))],
    )

    def compute_scores(passes):
        result = scoring.score_documents(docs, vocabulary, F.col("doc_id") < 2, passes)
        return dict(result.select("doc_id", "score").collect())

    untrained = compute_scores(0)
    trained = compute_scores(2)
    assert trained[0] > 0.6 * untrained[0]
    assert trained[0] > 0.6 * trained[1]


def test_identifies_language_of_held_out_texts_and_handles_edge_cases(
    spark, vocabulary
):
    def make_labeled_rows(seeds, n_words):
        return [
            (seed, generate_text(seed, n_words, syllables), lang)
            for lang, syllables in SYLLABLES.items()
            for seed in seeds
        ]

    invalid_rows = [
        (7, None, "xx"),
        (7, "12", "yy"),
        (8, generate_text(8, 50), None),
        (9, "text", "und"),
    ]
    train_docs = documents(spark, make_labeled_rows(range(40), 50) + invalid_rows)
    model = language.fit_language_model(train_docs, vocabulary, texts_per_language=20)
    assert model.languages == ["de", "en", "ru"]

    mostly_german = (
        generate_text(1, 3000, SYLLABLES["en"])
        + " "
        + generate_text(1, 9000, SYLLABLES["de"]).upper()
    )
    rows = [*make_labeled_rows(range(100, 120), 6), (1, mostly_german, "de")]
    rows += [(2, None, "und"), (2, "", "und"), (None, "12 ?! \U0001f600", "und")]
    docs = documents(spark, rows)
    for label, (prediction, score) in docs.select(
        "lang", model.predict("text")
    ).collect():
        assert prediction == label
        assert score == 0 if label == "und" else 0.9 < score <= 1
    assert language.filter_by_language(docs, model, wanted=["de"]).count() == 21
    edge_case_scores = (
        documents(spark, edge_case_rows())
        .select(model.predict("text")["score"])
        .collect()
    )
    assert all(0 <= score <= 1 for (score,) in edge_case_scores)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = documents(spark, [(1, "abab", "b"), (2, "abab", "a")])
    model = language.fit_language_model(docs, TOY_VOCABULARY)
    assert tuple(docs.select(model.predict("text")).first()[0]) == ("a", 0.5)
    assert language.filter_by_language(docs, model).count() == 0


def test_handles_empty_training_data(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "abab")])
    assert (
        scoring.score_documents(empty_docs, TOY_VOCABULARY, F.lit(False)).collect()
        == []
    )
    scored = scoring.score_documents(single_doc, TOY_VOCABULARY, F.lit(True)).first()
    assert scored[2:6] == (2, 0, 0, 0.0)
    model = language.fit_language_model(empty_docs, TOY_VOCABULARY)
    assert tuple(single_doc.select(model.predict("text")).first()[0]) == ("und", 0.0)
