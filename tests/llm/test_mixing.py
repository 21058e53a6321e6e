"""Test source mixing against hand-computed targets and the shard tree's expected distribution."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemill.llm import mixing, shard_tree
from tests.llm.corpora import documents, sort_rows, edge_case_rows, generate_text

SMALL_SHARDS_RECIPE = mixing.MixConfig(block_words=50, shard_words=2000)


def build_mix_plan(docs, config=SMALL_SHARDS_RECIPE):
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, (1.0, 2.0, 3.0)), config
    )


def test_capped_targets_are_redistributed_and_met_with_whole_documents(spark):
    # Weights: B 1, a 2, c 3, null 1. Capping c pushes the null source above its own cap.
    counts = {"B": 600, "a": 340, "c": 10, None: 50}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(i, 5 + 10 * (i % 2)), "en", name)
        for i, name in enumerate(sources)
    ]
    docs = documents(spark, rows)
    plan = build_mix_plan(docs)
    usage = plan.usage().collect()
    sampled_words = Counter()
    for row in usage:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.stream.source] += row.taken
    targets = {"B": 8200 / 3, "a": 16400 / 3, "c": 300, None: 1500}
    assert {row.stream.source: row.target for row in usage} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=15)

    mixed = mixing.apply_mix_plan(docs, plan).collect()
    assert Counter((row.row.doc_id, row.shard) for row in mixed) == Counter(
        (row.doc_id, shard) for row in usage for shard in row.shards
    )
    assert len({row.shard for row in mixed}) > 4
    reordered_usage = build_mix_plan(
        documents(spark, rows[::-1]).repartition(5)
    ).usage()
    assert sort_rows(reordered_usage.collect()) == sort_rows(usage)


@pytest.mark.parametrize("seed", [0, 1])
def test_short_documents_fill_budget_left_by_oversized_documents(spark, seed):
    sizes_by_source = {
        "one long": [170_000] + [5 + i % 11 for i in range(1000)],
        "mostly long": [20_000] * 1500 + [900] * 12,
        "mostly wordless": [170_000] + [0] * 1500 + [900] * 12,
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    sizes_df = spark.createDataFrame(
        [(i, str(i), *row) for i, row in enumerate(rows)],
        "doc_id long, row_key string, source string, size long",
    )
    weights = sizes_df.select("source", F.lit(1.0).alias("weight")).distinct()
    config = mixing.MixConfig(share=3 * 9000 / sum(size for _, size in rows), seed=seed)
    usage = mixing.plan_mix(sizes_df, weights, config).usage().collect()
    for source in sizes_by_source:
        source_rows = [row for row in usage if row.stream.source == source]
        assert all(row.taken in (0, row.size) for row in source_rows)
        shortfall = 9000 - sum(row.taken for row in source_rows)
        assert (
            0
            <= shortfall
            < min(row.size for row in source_rows if row.taken < row.size)
        )


def test_edge_case_rows_are_planned_and_nonblank_rows_are_mixed_once(spark):
    docs = documents(spark, edge_case_rows())
    plan = build_mix_plan(docs)
    usage = plan.usage().collect()
    assert len(usage) == len(edge_case_rows())
    assert all(row.taken == row.size for row in usage)
    mixed = mixing.apply_mix_plan(docs, plan).select("row.*")
    assert sort_rows(mixed.collect()) == sort_rows(
        docs.where(r"text RLIKE '\\S'").collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    usage = build_mix_plan(documents(spark, rows)).usage()
    assert [(row.target, row.taken) for row in usage.collect()] == [(0.0, 0)] * len(
        rows
    )


def test_duplicates_with_different_metadata_mix_independently_of_input_order(spark):
    rows = [(1, "one two", lang, "web") for lang in ("de", "en")]
    schema = "doc_id long, text string, lang string, source string"
    dfs = [
        spark.createDataFrame(data, schema).coalesce(1) for data in (rows, rows[::-1])
    ]
    plan = build_mix_plan(dfs[0])
    for docs in dfs:
        assert [
            row.row.lang for row in mixing.apply_mix_plan(docs, plan).collect()
        ] == ["de", "de"]


def test_each_block_is_assigned_once_and_counts_are_hypergeometric(spark):
    quotas = {"a": 10_000, "b": 19_990, "c": 10}
    num_shards = 300
    quotas_df = spark.createDataFrame(quotas.items(), "stream string, quota long")
    assignments = shard_tree.assign_blocks_to_shards(quotas_df, num_shards).toPandas()
    for name, quota in quotas.items():
        assert sorted(assignments.block[assignments.stream == name]) == list(
            range(quota)
        )
    assert set(np.bincount(assignments.shard)) == {100}
    stream_a = assignments[assignments.stream == "a"]
    assert np.bincount(stream_a.shard).var() == pytest.approx(
        100 * (1 / 3) * (2 / 3), rel=0.25
    )
    assert abs(np.corrcoef(stream_a.block, stream_a.shard)[0, 1]) < 0.05


def test_hypergeometric_samples_match_exact_probabilities(spark):
    params = (F.lit(value).cast("long") for value in (6, 2, 3))
    counts = (
        spark.range(20_000)
        .groupBy(shard_tree.sample_hypergeometric(*params, F.col("id")))
        .count()
    )
    frequencies = {outcome: count / 20_000 for outcome, count in counts.collect()}
    assert frequencies == pytest.approx({0: 0.2, 1: 0.6, 2: 0.2}, abs=0.01)
