"""Count words in a corpus and fit unigram piece probabilities to the counts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm import batches
from hazemill.llm.lattice import Vocabulary, expected_counts
from hazemill.llm.tasks import prepare_python_tasks

# Total pseudo-count of the vocabulary prior, which gives unseen pieces a non-zero probability.
_PRIOR_PIECES = 100.0


def partial_word_counts(
    texts: DataFrame, split: Callable[[pa.Array], batches.WordBatch]
) -> DataFrame:
    """Compute a partial ``count`` per ``group`` and ``word`` from ``group`` and ``text`` rows."""
    prepare_python_tasks(texts.sparkSession)

    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for group in batch["group"].unique():
                for group_batch in batches.slice_text_batches(
                    [batch.filter(pc.equal(batch["group"], group))]
                ):
                    words, counts = (
                        split(group_batch["text"]).values.value_counts().flatten()
                    )
                    columns = [
                        pa.repeat(group, len(words)),
                        words.cast(pa.string()),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["group", "word", "count"])

    return texts.select("group", "text").mapInArrow(
        count_words, "group int, word string, count long"
    )


def estimate_piece_counts(
    words: DataFrame, vocabulary: Vocabulary, num_groups: int, iterations: int
) -> np.ndarray:
    """Estimate the count of each piece (rows) per group (columns) by expectation maximization.

    ``words`` has ``group``, ``word`` and ``count`` columns and is scanned once per iteration. The
    first iteration weights segmentations by the vocabulary's scores. The vocabulary is not modified.
    """
    prepare_python_tasks(words.sparkSession)
    counts = np.zeros((len(vocabulary.pieces), num_groups))
    for _ in range(iterations):
        counts = _expectation_step(
            words, vocabulary, log_probabilities(vocabulary, counts)
        )
    return counts


def log_probabilities(vocabulary: Vocabulary, counts: np.ndarray) -> np.ndarray:
    """Convert each column of counts to log probabilities, smoothed with the vocabulary prior."""
    smoothed = counts + _PRIOR_PIECES * vocabulary.prior[:, None]
    return np.log(smoothed / smoothed.sum(axis=0))


def _expectation_step(
    words: DataFrame, vocabulary: Vocabulary, log_weights: np.ndarray
) -> np.ndarray:
    def sum_expected_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(log_weights)
        for batch in record_batches:
            for group in batch["group"].unique().to_pylist():
                group_batch = batch.filter(pc.equal(batch["group"], group))
                weights = log_weights[:, group].copy()
                counts = group_batch["count"].to_numpy()
                total[:, group] += expected_counts(
                    vocabulary, weights, group_batch["word"], counts
                )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": total.flat[nonzero_indices]}
        )

    partial_counts = words.select("group", "word", "count").mapInArrow(
        sum_expected_counts, "cell long, uses double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros_like(log_weights)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["uses"].to_numpy()
    return counts
