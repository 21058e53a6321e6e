"""Language identification using per-language piece probabilities over a shared, fixed vocabulary.

No single segmentation suits all languages, so a word's likelihood is marginalized over all its
segmentations. Only letters are used, as digits, punctuation and case carry little language signal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.values import as_column
from hazemill.llm import batches, unigrams
from hazemill.llm.lattice import Vocabulary, log_marginals
from hazemill.llm.tasks import prepare_python_tasks
from hazemill.sources.scratch import spool

UNDETERMINED = "und"

_MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier storing the log probability of each piece (row) per language (column)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its posterior ``score``.

        Assumes a uniform prior and breaks ties by language name. Returns ``und`` with score 0 if
        the text is null or has no letters, or if the model has no languages.
        """
        prepare_python_tasks(SparkSession.active())

        @F.arrow_udf("lang string, score double")
        def predict_language(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = batches.MemoizedFunction()
            for texts in text_batches:
                chunks = batches.split_by_size(batches.unpack_bytes(texts)[1])
                yield pa.concat_arrays(
                    [self._guess(texts[chunk], cache) for chunk in chunks]
                )

        return predict_language(F.when(has_letter(text), as_column(text)))

    def _guess(
        self, texts: pa.Array, cache: batches.MemoizedFunction
    ) -> pa.StructArray:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = _split_letter_words(texts)
            flat_log_probs = (
                cache.apply(self._word_likelihoods, words.values).flatten().to_numpy()
            )
            text_indices = batches.parent_indices(words.bounds)
            log_probs = flat_log_probs.reshape(-1, len(self.languages))
            totals = np.column_stack(
                [
                    np.bincount(text_indices, column, len(texts))
                    for column in log_probs.T
                ]
            )
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            totals = totals[is_valid]
            lang_indices[is_valid] = totals.argmax(axis=1)
            scores[is_valid] = 1 / np.exp(
                totals - totals.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    def _word_likelihoods(self, words: pa.Array) -> pa.Array:
        log_probs = log_marginals(self.vocabulary, self.log_weights, words)
        return pa.FixedSizeListArray.from_arrays(log_probs.ravel(), len(self.languages))


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = 2000,
    num_iterations: int = 3,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``texts_per_language`` rows per label.

    The sample is selected by text hash and deduplicated. Rows with null text or a null or ``und``
    label do not contribute to training. Other columns are ignored.
    """
    training_df = labelled_df.select("lang", "text").filter(
        F.col("lang") != UNDETERMINED
    )
    row_counts = dict(training_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(row_counts) > _MAX_LANGUAGES:
        raise ValueError(f"Expected at most {_MAX_LANGUAGES} languages")
    languages = sorted(row_counts)
    piece_counts = np.zeros((len(vocabulary.pieces), 0))
    if languages:
        lang_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
        row_count = F.get(F.lit([row_counts[lang] for lang in languages]), lang_idx)
        sample_df = training_df.filter(
            F.pmod(F.xxhash64("text"), row_count) < texts_per_language
        ).distinct()
        partial_counts_df = unigrams.partial_word_counts(
            sample_df.withColumn("group", lang_idx), _split_letter_words
        )
        word_counts_df = spool(
            partial_counts_df.groupBy("group", "word").agg(
                F.sum("count").alias("count")
            )
        )
        piece_counts = unigrams.estimate_piece_counts(
            word_counts_df, vocabulary, len(languages), num_iterations
        )
    trained_indices = np.flatnonzero(piece_counts.any(axis=0))
    log_weights = np.ascontiguousarray(
        unigrams.log_probabilities(vocabulary, piece_counts[:, trained_indices])
    )
    return LanguageModel(
        vocabulary, [languages[i] for i in trained_indices], log_weights
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows classified as a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all trained languages. Scoring only the trained languages gives a high
    posterior for almost any text, so the vocabulary prior is added as an ``und`` background class
    to catch gibberish and unseen languages.
    """
    log_weights = np.column_stack((np.log(model.vocabulary.prior), model.log_weights))
    open_set_model = LanguageModel(
        model.vocabulary, [UNDETERMINED, *model.languages], log_weights
    )
    prediction = open_set_model.predict("text")
    allowed = model.languages if wanted is None else wanted
    return docs.filter(
        prediction["lang"].isin(allowed) & (prediction["score"] >= min_score)
    )


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a Unicode letter."""
    return as_column(text).rlike(r"\p{L}")


def _split_letter_words(texts: pa.Array) -> batches.WordBatch:
    return batches.split_words(pc.utf8_lower(texts), batches.letters)
