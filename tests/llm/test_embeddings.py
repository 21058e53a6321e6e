"""Tests for graph-based near-duplicate search against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazemill.llm import embeddings
from hazemill.llm.embeddings import GraphSearchConfig, find_near_duplicates
from hazemill.llm.vectors import dequantize_unit_vectors, to_unit_vectors, quantize
from tests.llm.brute_force import degrees_and_components
from tests.llm.corpora import sort_rows, with_conflicting_columns

COLUMNS = ("vec_id", "n_links", "component_id")


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def make_test_vectors():
    """Generate random vectors, near-threshold neighbors, a dense cluster, and scaled and exact copies."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 24))
    neighbors = base_vectors[:300] + 0.19 * rng.normal(size=(300, 24))
    cluster = base_vectors[0] + 0.12 * rng.normal(size=(400, 24))
    scaled = base_vectors[2] * np.arange(1, 321)[:, None]
    vectors = np.vstack(
        (base_vectors, neighbors, cluster, scaled, np.tile(base_vectors[4], (40, 1)))
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ids = rng.permutation(len(vectors)).tolist()
    return list(zip(ids, vectors.tolist(), labels.tolist())), degrees_and_components(
        ids, adjacency
    )


@pytest.mark.parametrize("shard_rows", [128, 1024])
def test_recall_is_high_with_no_false_positives(spark, shard_rows):
    rows, expected = make_test_vectors()
    result = find_near_duplicates(
        table(spark, rows), GraphSearchConfig(shard_rows=shard_rows)
    )
    actual = np.array(sorted(result.vectors.select(*COLUMNS).collect()))
    ground_truth = np.array(sorted(expected))
    assert np.all(actual[:, 1] <= ground_truth[:, 1])
    assert actual[:, 1].sum() >= 0.98 * ground_truth[:, 1].sum()
    assert (
        np.mean((actual[:, 2] == ground_truth[:, 2])[ground_truth[:, 1] == 1]) >= 0.97
    )
    assert result.recall >= 0.98


def test_audit_widens_search_when_recall_is_low(spark):
    rows, expected = make_test_vectors()
    narrow_config = GraphSearchConfig(
        shard_rows=700, degree=1, beam=1, spread=0, recall=1, audit_rows=5000
    )
    result = find_near_duplicates(table(spark, rows), narrow_config)
    assert sort_rows(result.vectors.select(*COLUMNS).collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "scatter, pairs, audit_rows",
    [(0.01, 20, 1000), (100, 1, 20)],
    ids=["group", "rare"],
)
def test_audit_detects_missed_pairs(spark, monkeypatch, scatter, pairs, audit_rows):
    rng = np.random.default_rng(2)
    config = GraphSearchConfig(audit_rows=audit_rows)
    background = 1 + scatter * rng.normal(size=(300, 24))
    paired = rng.normal(size=(pairs, 24)).repeat(2, axis=0)
    vectors = np.vstack((background, paired + 0.01 * rng.normal(size=paired.shape)))
    rows = [(i, vector, int(i >= 300)) for i, vector in enumerate(vectors.tolist())]
    original_candidates = embeddings._candidates

    def drop_pairs_at_initial_beam(sharded, config, radius, beam):
        candidates = original_candidates(sharded, config, radius, beam)
        is_paired = F.col("shard") == F.xxhash64(F.lit(1), F.lit(24))
        return candidates.filter(~is_paired) if beam == config.beam else candidates

    monkeypatch.setattr(embeddings, "_candidates", drop_pairs_at_initial_beam)
    result = find_near_duplicates(table(spark, rows), config)
    assert result.vectors.filter("vec_id >= 300 AND n_links = 1").count() == 2 * pairs
    assert result.recall == 1


def test_recall_is_none_when_sample_has_no_links(spark):
    vectors = np.random.default_rng(3).normal(size=(100, 24)).tolist()
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    assert (
        find_near_duplicates(table(spark, rows), GraphSearchConfig(audit_rows=2)).recall
        is None
    )


def test_quantize_reports_reconstruction_error():
    vectors = pa.array(
        [[3.0, -4.0], [1e300, 1e299, -7e298], [1e-300], [1.0] + [0.003] * 500]
    )
    codes, errors = quantize(vectors)
    for i, error in enumerate(errors):
        row = pa.table({"vector": vectors, "code": codes}).slice(i, 1)
        assert np.linalg.norm(
            to_unit_vectors(row) - dequantize_unit_vectors(row)
        ) == pytest.approx(error)


def test_pairs_within_quantization_error_of_threshold_are_compared_exactly(spark):
    rng = np.random.default_rng(1)
    rows = []
    expected = []
    for pair in range(60):
        basis = np.linalg.qr(rng.normal(size=(32, 2)))[0]
        is_linked, first_id = pair % 2, 2 * pair
        angle = math.acos(0.98 + (1e-9 if is_linked else -1e-9))
        rotated = basis @ [math.cos(angle), math.sin(angle)]
        rows += [
            (first_id, basis[:, 0].tolist(), 0),
            (first_id + 1, rotated.tolist(), 0),
        ]
        expected += [
            (first_id, is_linked, first_id),
            (first_id + 1, is_linked, first_id + 1 - is_linked),
        ]
    result = find_near_duplicates(table(spark, rows))
    assert sort_rows(result.vectors.select(*COLUMNS).collect()) == sort_rows(expected)


def test_links_duplicates_but_not_invalid_or_incomparable_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(31, [1.0, 0.0], 1), (31, [1.0, 0.0], 1), (30, [1e300, 1e299], 1)]
    rows += [(None, [1e-300, 0.0], 1)]
    expected += [(31, 3, 30, False)] * 2 + [(30, 3, 30, True), (None, 3, 30, False)]
    assert sort_rows(
        find_near_duplicates(table(spark, rows)).vectors.collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).vectors.collect() == []
