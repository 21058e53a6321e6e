"""Queries that run each corpus operator with production settings over a full table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.llm import (
    embeddings,
    encoding,
    jaccard,
    language,
    licenses,
    mixing,
    quality,
    scoring,
)
from hazemill.llm.byte_pairs import BytePairTokenizer
from hazemill.llm.lattice import Vocabulary
from hazemill.llm.tables import (
    BYTE_PAIR_FILE,
    PIECE_FILE,
    read_corpus_table,
    get_tokenizer_path,
)

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)

_HELD_OUT_FOLD = 2


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text statistics for each document and apply the document and host quality rules."""
    evaluated = quality.evaluate_quality(_read_documents(spark, folder)).documents
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3 and report each document's contribution."""
    sizes = mixing.compute_document_sizes(_read_documents(spark, folder))
    usage = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    ).usage()
    shards = F.array_join(F.col("shards").cast("array<string>"), ",").alias("shards")
    return usage.select("doc_id", "size", "source_size", "target", "taken", shards)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license notices in each document, with their coverage and spans."""
    scanned = licenses.scan_licenses(_read_documents(spark, folder))
    return scanned.select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.array_max("matches.coverage").alias("coverage"),
        F.to_json("matches").alias("spans"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return checksums of the token ids and decoded text."""
    tokenizer = BytePairTokenizer(get_tokenizer_path(BYTE_PAIR_FILE))
    encoded = encoding.encode(_read_documents(spark, folder), tokenizer)
    ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
    with_checksums = encoded.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(ids_csv, 256)}
    )
    return encoding.decode(with_checksums, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document under a subword model and a word model, holding out one of seven folds."""
    vocabulary = Vocabulary.load(get_tokenizer_path(PIECE_FILE))
    return scoring.score_documents(
        _read_documents(spark, folder), vocabulary, _is_held_out(folds=7)
    )


def language_guesses(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the labels of three quarters of the documents."""
    docs = _read_documents(spark, folder)
    held_out = _is_held_out(folds=4)
    vocabulary = Vocabulary.load(get_tokenizer_path(PIECE_FILE))
    prediction = language.fit_language_model(
        docs.filter(~held_out), vocabulary
    ).predict("text")
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def shingle_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    clusters = jaccard.find_similarity_classes(_read_documents(spark, folder))
    is_representative = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clusters.select(
        "doc_id", "class_id", "n_links", is_representative.alias("kept")
    )


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98 and mark one per component as kept."""
    result = embeddings.find_near_duplicates(
        read_corpus_table(spark, folder, "embeddings")
    )
    return result.vectors.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _is_held_out(folds: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return fold.eqNullSafe(_HELD_OUT_FOLD)
