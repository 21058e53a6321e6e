"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output and the table directory.
All stages but the last return the ``documents`` schema; extra columns are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.llm import encoding, jaccard, language, mixing, quality
from hazemill.llm.byte_pairs import BytePairTokenizer
from hazemill.llm.lattice import Vocabulary
from hazemill.llm.queries import SOURCE_WEIGHTS
from hazemill.llm.tables import (
    BYTE_PAIR_FILE,
    DOCUMENT_COLUMNS,
    PIECE_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from hazemill.sources.scratch import job_scratch, new_scratch_path
from hazemill.sources.sinks import write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail a quality rule, or come from a bad host."""
    return quality.filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to a labelled language.

    Unlabelled documents are classified by their text like any other. If no document has a label,
    the model cannot be trained and every document containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language.fit_language_model(
        docs, Vocabulary.load(get_tokenizer_path(PIECE_FILE))
    )
    if not model.languages:
        return docs.filter(language.has_letter("text"))
    return language.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. Rows without words are kept."""
    return jaccard.deduplicate_by_similarity(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Drop rows without words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    sizes = mixing.compute_document_sizes(docs)
    mix_plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.apply_mix_plan(docs, mix_plan).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids`` and ``n_tokens`` to every row, even duplicates. Null text has no tokens."""
    encoded_df = encoding.encode(
        docs, BytePairTokenizer(get_tokenizer_path(BYTE_PAIR_FILE))
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each output to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with job_scratch():
            docs = write_table(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs
