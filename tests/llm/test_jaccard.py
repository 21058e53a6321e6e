"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from hazemill.llm import chosen_paths, jaccard, tiles
from tests.llm.brute_force import degrees_and_components
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.plans import get_shuffle_columns


def compare_all_pairs(rows):
    word_lists = [split_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in word_lists
    ]
    adjacency = [
        [bool(a) and 5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets]
        for a in shingle_sets
    ]
    return degrees_and_components([doc_id for doc_id, _ in rows], np.array(adjacency))


def mutate_text(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def corpus():
    """Build near-duplicates around the threshold, exact duplicates, a chain and shared boilerplate."""
    texts = [
        mutate_text(generate_text(1, 120), seed % 3 + 1, seed) for seed in range(70)
    ]
    texts += [generate_text(1, 120)] * 30 + [generate_text(1, 120).replace(" ", "\n")]
    chain_words = generate_text(2, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        generate_text(3, 40) + " " + generate_text(seed, 50) for seed in range(100, 200)
    ]
    # 40 of 50 shingles is exactly the threshold, and 39 is below it.
    texts += [
        generate_text(4, 54),
        generate_text(4, 44),
        generate_text(5, 54),
        generate_text(5, 43),
        "a b",
        "a  b",
        "a b c",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(), (950, None), (951, "")]


@pytest.mark.parametrize("leaf_sets", [16, 1024])
def test_links_and_classes_match_brute_force(spark, leaf_sets):
    config = jaccard.SimilarityConfig(leaf_sets=leaf_sets, recall=0.99999)
    result = jaccard.find_similarity_classes(documents(spark, corpus()), config)
    rows = result.select("doc_id", "n_links", "class_id").collect()
    assert sort_rows(rows) == sort_rows(compare_all_pairs(corpus()))


def test_meets_target_recall_for_pairs_at_threshold(spark):
    rows = [
        (2 * i + truncated, generate_text(i, 54 - 10 * truncated))
        for i in range(2000)
        for truncated in (0, 1)
    ]
    result = jaccard.find_similarity_classes(documents(spark, rows))
    assert result.filter("n_links = 1").count() >= 0.999 * len(rows)


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, mutate_text(text, 1, 1)),
        (5, generate_text(2, 9)),
    ]
    rows += [(8, None), (9, None)]
    docs = documents(spark, rows)
    deduplicated = jaccard.deduplicate_by_similarity(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        [rows[0], *rows[4:]]
    )


@pytest.mark.parametrize("leaf_sets", [2, 16])
def test_deduplication_matches_brute_force(spark, leaf_sets):
    rows = list(enumerate(text for _, text in corpus()))
    config = jaccard.SimilarityConfig(leaf_sets=leaf_sets, recall=0.99999)
    deduplicated = (
        jaccard.deduplicate_by_similarity(documents(spark, rows), config)
        .select("doc_id")
        .collect()
    )
    assert sorted(doc_id for doc_id, in deduplicated) == sorted(
        {class_id for _, _, class_id in compare_all_pairs(rows)}
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the total number of sets across all tiles for each comparison step."""
    original_tile_members = tiles._tile_members
    sizes = []

    def tile_members_spy(*tables):
        members = original_tile_members(*tables)
        sizes.append(members.count())
        return members

    monkeypatch.setattr(tiles, "_tile_members", tile_members_spy)
    return sizes


def near_duplicates(spark):
    """Create enough near-duplicates that comparing all pairs would put each in 250 tiles per leaf."""
    return documents(
        spark, [(i, f"{generate_text(1, 200)} copy{i}") for i in range(4000)]
    )


def test_deduplication_scales_linearly_for_near_duplicates(spark, tile_sizes):
    config = jaccard.SimilarityConfig(leaf_sets=16)
    deduplicated = jaccard.deduplicate_by_similarity(near_duplicates(spark), config)
    assert [row.doc_id for row in deduplicated.collect()] == [0]
    assert sum(tile_sizes) <= 2 * config.runs() * 4000


def test_link_counting_scales_linearly_for_near_duplicates(spark, tile_sizes):
    config = jaccard.SimilarityConfig(leaf_sets=16)
    result = jaccard.find_similarity_classes(near_duplicates(spark), config)
    assert sort_rows(result.collect()) == sort_rows((i, 0, 3999) for i in range(4000))
    assert sum(tile_sizes) <= 2 * config.runs() * 4000


def test_deeper_levels_scan_only_sets_that_need_splitting(spark, monkeypatch):
    rows = [
        (i, f"{generate_text(1, 40)} {generate_text(i, 50)}") for i in range(100, 200)
    ]
    rows += [(i, generate_text(i, 50)) for i in range(200, 500)]
    config = jaccard.SimilarityConfig(leaf_sets=8)
    items = jaccard._Sets.of(documents(spark, rows), config).items
    original_split = chosen_paths._split
    scanned_row_counts = []

    def split_spy(df, seed):
        scanned_row_counts.append(spark.read.parquet(*df.inputFiles()).count())
        return original_split(df, seed)

    monkeypatch.setattr(chosen_paths, "_split", split_spy)
    chosen_paths.find_leaves(items, config)
    assert scanned_row_counts[0] == 400 and 0 < max(scanned_row_counts[1:]) <= 100


def test_splitting_oversized_buckets_does_not_shuffle_signatures(
    spark, settings, monkeypatch
):
    original_spool = chosen_paths.spool
    shuffled_columns = set()

    def spool_spy(df):
        shuffled_columns.update(*get_shuffle_columns(df))
        return original_spool(df)

    monkeypatch.setattr(chosen_paths, "spool", spool_spy)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (i, f"{generate_text(1, 40)} {generate_text(i, 50)}") for i in range(100, 200)
    ]
    config = jaccard.SimilarityConfig(leaf_sets=16)
    chosen_paths.find_leaves(
        jaccard._Sets.of(documents(spark, rows), config).items, config
    )
    assert "bucket" in shuffled_columns and not shuffled_columns & {
        "signature",
        "sketch",
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similarity_classes(documents(spark, [])).collect() == []
    assert jaccard.deduplicate_by_similarity(documents(spark, [])).collect() == []
