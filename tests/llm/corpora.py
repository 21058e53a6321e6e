"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "ids",
        "row",
        "row_key",
        "digest",
        "group",
        "count",
        "size",
        "host",
        "kept",
        "rank",
    ),
    *(
        "stream",
        "shard",
        "word",
        "score",
        "held_out",
        "node",
        "vector",
        "key",
        "json",
        "n_tokens",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 345 !?",
    "café naïve 　 日本語 \U0001f600\U0001f600 \x00 \x1c\x85 İI",
    "it's  <|endoftext|>  they'll\n\n  go ",
    "x" * 20_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate a text of random words, each with two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(
        df.coalesce(3).withColumn("n_chars", F.length("text").cast("long"))
    )


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    duplicate_row = (901, generate_text(901, 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, 800),
        (900, generate_text(900, 20_000)),
        duplicate_row,
        duplicate_row,
        (901, generate_text(902, 70)),
        (None, generate_text(903, 80)),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
