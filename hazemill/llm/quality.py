"""Document- and host-level quality rules, implemented with built-in DataFrame functions only.

Low-quality content clusters by host, and a host's failure rate says more about its remaining
documents than any single one of them does. Rule failures are therefore aggregated per host. Rates
are noisy for hosts with few documents, so they are shrunk towards a beta prior fitted to all hosts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.columns import WORD_PATTERN, bind_once, null_to_empty, row_key, words
from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import spool

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_DOMAIN_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www\d*|m)\.(?=[^/?#]*\.))?([^/?#:]*)"
_WINDOW_WORDS = 3

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document statistics and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_duplicate_line_percent: int = 50
    max_symbol_percent: int = 10
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the ``text_statistics`` columns."""
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        n_lines = F.col("n_lines")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * n_lines,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * word_chars,
            "word_length": ~word_chars.between(
                min_length * n_words, max_length * n_words
            ),
        }


class QualityReport(NamedTuple):
    """Quality results, with one row per document and one row per host."""

    documents: DataFrame
    hosts: DataFrame


def extract_domain(source: Column | str) -> Column:
    """Extract a URL's lowercase domain without ``www.`` or ``m.``; a plain name is its own domain."""
    return F.regexp_extract(F.lower(source), _DOMAIN_PATTERN, 1)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules; all are 0 for null or empty text."""
    text = null_to_empty(text)

    def build_stats(tokens: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            nonblank_lines, lambda lines: build_stats(tokens, lines)
        ),
    )


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> QualityReport:
    """Evaluate rows of ``doc_id``, ``text`` and ``source`` (a URL or a name), and their hosts.

    A document is ``kept`` if it passes every rule and its host is not rejected. Every input row,
    including duplicates and null ids, produces one output row and counts towards its host. Null and
    empty texts fail as too short. Rows without a source have no host and are evaluated on their text
    alone. Thresholds are inclusive. Each text is read once, without truncation; only its counts are
    materialized and joined. Other columns are ignored, and empty input produces empty output.
    """
    doc_stats = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        F.nullif(extract_domain("source"), F.lit("")).alias("host"),
        F.inline(F.array(text_statistics("text"))),
    )
    failures = thresholds.failures()
    failed_rules = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    )
    checked_docs = spool(doc_stats).withColumn("failed_rules", failed_rules)

    host_counts = spool(
        checked_docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
            *(F.count_if(failed).alias(name) for name, failed in failures.items()),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    hosts = host_counts.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": rate > thresholds.max_host_failure_rate,
        }
    )

    joined = join_lookup(
        checked_docs,
        hosts.select("host", "host_failure_rate", "host_rejected"),
        ["host"],
    )
    is_kept = (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    return QualityReport(
        joined.fillna(False, "host_rejected").withColumn("kept", is_kept), hosts
    )


def filter_by_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    rejected_keys = (
        evaluate_quality(docs, thresholds)
        .documents.filter("NOT kept")
        .select("row_key")
    )
    keyed_docs = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return join_lookup(keyed_docs, rejected_keys, ["row_key"], "anti").select("row.*")


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates to per-host ``failures`` and ``documents`` counts.

    Returns ``(alpha, beta)`` by the method of moments: the prior variance is the variance of the
    observed rates minus the sampling variance.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    strength = min_strength
    if 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed integers, with a hash in the high bits and the position in the
    low bits. Only the few with a duplicate hash are then compared by text, so the count is exact.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(tokens, pos + offset) for offset in range(_WINDOW_WORDS)]

    def unpack_position(key: Column) -> Column:
        return key.bitwiseAND(2**31 - 1).cast("int")

    def build_ngram_entry(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - _WINDOW_WORDS)
    keys = F.transform(
        starts, lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32) + pos
    )
    candidates = F.transform(
        _filter_to_duplicate_keys(keys, lambda key: F.shiftright(key, 32)),
        unpack_position,
    )
    repeats = _filter_to_duplicate_keys(
        F.transform(candidates, build_ngram_entry), lambda entry: entry["words"]
    )
    covered_positions = F.transform(
        repeats["at"], lambda pos: F.sequence(pos, pos + _WINDOW_WORDS - 1)
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(tokens) > _WINDOW_WORDS, count).otherwise(0)


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key; sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return bind_once(F.sort_array(items), keep_adjacent_duplicates)
