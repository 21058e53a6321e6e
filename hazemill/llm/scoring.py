"""Language-model scoring of documents, marginalized over all subword segmentations.

Pieces never span whitespace, so a document's lattice is a chain of word lattices. The forward
algorithm therefore runs once per distinct word in the corpus, and word scores are summed per
document. A bounded table of the most frequent words is broadcast for map-side lookup. Only the
remaining words are joined, which keeps hot keys out of the join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm import batches, unigrams
from hazemill.llm.columns import build_output_schema
from hazemill.llm.lattice import Vocabulary, log_marginals
from hazemill.sources.scratch import spool

# Together with the number of frequent words, this bounds the broadcast size.
_MAX_FREQUENT_WORD_BYTES = 64

_WORD_VALUE_COLUMNS = ("known", "log_count", "log_marginal")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    passes: int = 2,
    frequent_words: int = 2**18,
) -> DataFrame:
    """Score every row of ``doc_id`` and ``text``, training on the rows that are not ``held_out``.

    Tokens are the ASCII-lowercased words plus one end-of-sequence (EOS) token. ``score`` is the log10
    marginal probability under the vocabulary's piece scores, refined by ``passes`` iterations of
    expectation maximization over the training words; 0 leaves the scores unchanged. ``base_score``
    is the baseline: a word unigram model with add-one smoothing, trained on ``train_tokens`` tokens.
    Of a document's ``n_tokens`` tokens, ``n_known`` were seen in training.

    A null or empty text has only the EOS token. Texts and words are never truncated. Duplicate rows
    and null ids are all counted and preserved, and a null ``held_out`` is treated as false. Without
    training rows, the vocabulary's scores are used as is. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    grouped = texts.withColumn("group", F.col("held_out").cast("int"))
    partial_counts = unigrams.partial_word_counts(grouped, _split_lowercase_words)
    total_counts = partial_counts.groupBy("word").agg(
        F.sum(F.col("count") * (1 - F.col("group"))).alias("count"),
        F.sum("count").alias("uses"),
    )
    word_counts = spool(total_counts)
    train_words = word_counts.filter("count > 0").withColumn("group", F.lit(0))
    word_tokens, word_types = train_words.agg(F.sum("count"), F.count("*")).first()
    eos_count = texts.filter("NOT held_out").count()
    train_tokens = (word_tokens or 0) + eos_count
    log_normalizer = math.log10(train_tokens + word_types + (eos_count > 0) + 1)

    piece_counts = unigrams.estimate_piece_counts(train_words, vocabulary, 1, passes)
    eos_probability = (eos_count + 1) / (
        eos_count + max(piece_counts.sum(), word_tokens or 0) + 2
    )
    log_weights = unigrams.log_probabilities(vocabulary, piece_counts) + math.log1p(
        -eos_probability
    )

    @F.arrow_udf("double")
    def log_marginal(words: pa.Array) -> pa.Array:
        return pa.array(
            log_marginals(vocabulary, log_weights, words)[:, 0] / math.log(10)
        )

    word_scores = word_counts.select(
        "word",
        "uses",
        (F.col("count") > 0).cast("double").alias("known"),
        F.log10(F.col("count") + 1).alias("log_count"),
        log_marginal("word").alias("log_marginal"),
    )
    n_tokens = F.col("n_words") + 1
    return _sum_over_words(texts, spool(word_scores), frequent_words).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(eos_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count") + math.log10(eos_count + 1) - n_tokens * log_normalizer
        ).alias("base_score"),
        (F.col("log_marginal") + math.log10(eos_probability)).alias("score"),
    )


def _split_lowercase_words(texts: pa.Array) -> batches.WordBatch:
    return batches.split_words(pc.ascii_lower(texts))


def _sum_over_words(
    texts: DataFrame, word_scores: DataFrame, frequent_words: int
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and the per-document sums of the word scores."""
    short_words = word_scores.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    top_words = (
        short_words.orderBy(F.desc("uses"), "word")
        .limit(frequent_words)
        .select("word", *_WORD_VALUE_COLUMNS)
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        top_words.toArrow().combine_chunks()
    )

    def sum_frequent_scores(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(batch_iter):
            lookup = broadcast_lookup.value
            words = _split_lowercase_words(batch["text"])
            indices = pc.index_in(words.values, lookup["word"].cast(pa.large_binary()))
            indices = indices.fill_null(lookup.num_rows).to_numpy()
            doc_indices = batches.parent_indices(words.bounds)
            is_rare = indices == lookup.num_rows
            sums = batch.drop_columns("text").append_column(
                "n_words", np.diff(words.bounds)
            )
            for name in _WORD_VALUE_COLUMNS:
                values = np.append(lookup[name].to_numpy(), 0.0)[indices]
                sums = sums.append_column(
                    name, np.bincount(doc_indices, values, len(batch)) + 0.0
                )
            rare_words = words.values.filter(is_rare).cast(pa.string())
            rare_offsets = batches.sizes_to_offsets(is_rare)[words.bounds]
            yield sums.append_column(
                "rare", batches.pack_lists(rare_words, rare_offsets)
            )

    column_types = {
        "n_words": "long",
        **dict.fromkeys(_WORD_VALUE_COLUMNS, "double"),
        "rare": "array<string>",
    }
    partial_sums = texts.mapInArrow(
        sum_frequent_scores, build_output_schema(texts, "text", column_types)
    )
    keyed_sums = spool(partial_sums.withColumn("row", F.monotonically_increasing_id()))

    rare_sums = (
        keyed_sums.select("row", F.explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _WORD_VALUE_COLUMNS))
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
        for name in _WORD_VALUE_COLUMNS
    }
    return keyed_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
