"""Integration tests for the corpus pipeline on sample, edge-case and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from hazemill.llm import queries
from hazemill.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from hazemill.sources.scratch import spool
from tests.llm.corpora import documents, edge_case_rows, generate_text


def test_each_stage_produces_expected_output(spark, library):
    rows = [
        (i, generate_text(i, 100), "en", "a" if i < 30 else None) for i in range(40)
    ]
    numeric_text = " ".join(map(str, range(1000, 1100)))
    rows += [(50, "too short", "en", "a"), (51, numeric_text, "en", "a")]
    rows += [
        (52, generate_text(1, 100), None, "a"),
        (53, generate_text(2, 99), "en", "a"),
    ]
    docs, id_counts = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert not id_counts or docs.columns == list(DOCUMENT_COLUMNS)
        docs = spool(stage(spark, docs, "unused"))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert [set(counts) - set(range(40)) for counts in id_counts[:3]] == [
        {51, 52, 53},
        {52, 53},
        set(),
    ]
    assert len(id_counts[2]) == 40
    assert [
        sum(id_counts[3][i] for i in ids) for ids in (range(30), range(30, 40))
    ] == [13, 26]
    assert id_counts[4] == id_counts[3]
    assert all(library.decode(row.ids) == rows[row.doc_id][1] for row in docs.collect())


def test_drops_unknown_languages_and_gibberish(spark):
    # The languages and the gibberish are synthetic.
    known = {"de": "sch ein ung keit ver ch ü", "en": "th ing er ou wh ly ea"}
    unknown = ["да не ов ст ки", "ba de ki lo mu na pe ri so tu", "q x z j k w v f g h"]
    rows = [
        (0, generate_text(i, 60, vocab), lang)
        for lang, vocab in known.items()
        for i in range(20)
    ]
    rows += [(0, generate_text(i, 60, known["en"]), "en") for i in range(20, 30)]
    rows += [(1, generate_text(99, 60, vocab), None) for vocab in known.values()]
    rows += [(2, generate_text(99, 60, vocab), None) for vocab in unknown]
    filtered_df = corpus_pipeline.drop_unidentified(
        spark, documents(spark, rows), "unused"
    )
    assert Counter(row.doc_id for row in filtered_df.collect()) == {0: 50, 1: 2}


@pytest.mark.parametrize(
    "rows, kept",
    [([], 0), ([(*row, None, None) for row in edge_case_rows()], 4)],
    ids=["none", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows, kept):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept


def test_quality_rules_agree_with_labels(spark, medium_tables):
    quality_df = queries.host_quality_rules(spark, medium_tables).filter(
        "NOT base_failed"
    )
    labelled = quality_df.join(
        read_corpus_table(spark, medium_tables, "labels"), "doc_id"
    ).collect()
    assert len(labelled) > 100
    assert sum(row.kept != bool(row.quality) for row in labelled) <= 0.02 * len(
        labelled
    )


def test_language_predictions_are_accurate_on_holdout(spark, medium_tables):
    predictions = queries.language_guesses(spark, medium_tables).filter("held_out")
    rows = predictions.join(
        read_corpus_table(spark, medium_tables, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 100
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows)
