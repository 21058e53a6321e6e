"""Test corpus queries with production settings on the sample tables plus edge-case rows."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazemill.llm import queries, sql
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows
from tests.tables import read_arrow_table

REFERENCE_SQL = {
    queries.host_quality_rules: sql.HOST_QUALITY_RULES,
    queries.source_mix: sql.SOURCE_TARGETS,
    queries.lattice_scores: sql.WORD_MODEL_SCORES,
    queries.shingle_classes: sql.SHINGLE_CLASSES,
    queries.embedding_near_copies: sql.VECTOR_COMPONENTS,
}


@pytest.fixture(scope="module")
def folder(medium_tables, tmp_path_factory):
    """Add synthetic rows: edge-case texts with no source, near-duplicates and invalid vectors."""
    root = tmp_path_factory.mktemp("corpus")
    base_row = read_arrow_table(medium_tables, "embeddings").slice(0, 1).to_pylist()[0]
    vector = np.array(base_row["embedding"])
    noise = np.random.default_rng(0).normal(0, 0.14 * vector.std(), (40, len(vector)))
    vectors = [
        *(vector + noise),
        vector,
        None,
        0 * vector,
        np.nan * vector,
        [None, *vector[1:]],
    ]
    extra_rows = {
        "documents": [
            {"doc_id": -i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ],
        "embeddings": [
            base_row | {"vec_id": -i, "embedding": v} for i, v in enumerate(vectors, 1)
        ],
    }
    for name, rows in extra_rows.items():
        table = read_arrow_table(medium_tables, name)
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, root / f"{name}.parquet")
    doc_ids = read_arrow_table(root, "documents")["doc_id"].to_pylist()
    held_out_ids = [
        doc_id for doc_id in doc_ids if crc32(str(doc_id).encode()) % 7 == 2
    ]
    pq.write_table(pa.table({"doc_id": held_out_ids}), root / "held_out_ids.parquet")
    return str(root)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    expected = run_sql(REFERENCE_SQL[query], folder)
    assert expected.num_rows > 0
    if "kept" in expected.column_names:
        assert set(expected["kept"].to_pylist()) == {False, True}
    assert_tables_equal(query(spark, folder).select(expected.column_names), expected)


def test_checksums_match_reference_tokenizer_on_full_texts(spark, folder, library):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    expected = []
    for row in read_arrow_table(folder, "documents").to_pylist():
        token_ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                sha256_hex(",".join(map(str, token_ids))),
                sha256_hex(decoded),
            )
        )
    assert sort_rows(
        queries.byte_pair_round_trip(spark, folder).collect()
    ) == sort_rows(expected)
