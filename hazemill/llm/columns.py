"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; in a lambda it would run per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def content_digest(content: Column | str) -> Column:
    """Return a 16-byte content hash (truncated SHA-256) with negligible collision risk."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key() -> Column:
    """Return a compact join key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        "doc_id", F.xxhash64("text", F.isnull("text"), "source").alias("content")
    )


def build_output_schema(
    df: DataFrame, drop_col: str, new_cols: dict[str, str]
) -> StructType:
    """Return the schema of ``df`` minus ``drop_col``, with ``new_cols`` (name to type) appended."""
    null_cols = {
        name: F.lit(None).cast(data_type) for name, data_type in new_cols.items()
    }
    return df.drop(drop_col).withColumns(null_cols).schema
