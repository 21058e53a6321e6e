"""Test quality rules against pure-Python reference counts and synthetic hosts."""

from collections import Counter

import numpy as np
import pytest

from hazemill.llm import quality
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx\r\n#<&>",
        generate_text(1, 3000, "a b"),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = quality.evaluate_quality(documents(spark, rows)).documents.select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sort_rows(result.collect()) == sort_rows(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )


def test_drops_all_documents_from_bad_hosts_but_exempts_small_hosts(spark):
    def make_host_rows(source, n_good, n_bad):
        return [
            (text, "en", source)
            for text in [generate_text(1, 60)] * n_good + ["junk"] * n_bad
        ]

    rows = [row for i in range(30) for row in make_host_rows(f"site{i}.org", 9, 1)]
    rows += make_host_rows("https://WWW.Spam.example/a?b", 1, 30) + make_host_rows(
        "http://m.spam.example:80", 1, 30
    )
    rows += make_host_rows("tiny.org", 1, 2) + make_host_rows(None, 1, 40)
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    hosts = quality.evaluate_quality(docs).hosts
    assert [row.host for row in hosts.filter("host_rejected").collect()] == [
        "spam.example"
    ]
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    source_counts = Counter(row.source for row in filtered_df.collect())
    assert (source_counts.total(), source_counts["tiny.org"], source_counts[None]) == (
        272,
        1,
        1,
    )


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 60, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts_df = spark.createDataFrame(
        np.column_stack((sizes, failures)), ["documents", "failures"]
    )
    assert quality.fit_beta_prior(counts_df) == pytest.approx((2, 8), rel=0.1)


def test_thresholds_are_inclusive_and_duplicate_ids_are_evaluated_separately(spark):
    half_repeated = " ".join(["a"] * 25 + [f"word{i}" for i in range(25)])
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 49)),
        (None, half_repeated),
        (None, "a " + half_repeated),
        (2, None),
    ]
    filtered_df = quality.filter_by_quality(
        documents(spark, [(*row, "en", None) for row in rows])
    )
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[0], rows[2]]
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).documents.count() == 0
