"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from hazemill.sources import files
from hazemill.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``conversations`` from a folder of tables."""
    files.require_exists(spark, table_path(folder, name), f"{name} table")
    return spark.read.parquet(table_path(folder, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path on the submitting machine; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
