"""Coercion and scaling of numbers, keys and column names."""

import json
import math
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemill.schema import UNKNOWN

_DECIMAL_NUMBER = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"

# Concentration (µg/m³) around which ``to_log_scale`` transitions from linear to logarithmic.
_LINEAR_THRESHOLD = 10.0


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return expressions unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name from a source file, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal, sending all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so later filters do not recompute it."""
    return F.explode(F.array(expr))


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a ``when`` chain from any number of (condition, value) pairs."""
    expr = F.when(F.lit(False), None)
    for condition, value in cases:
        expr = expr.when(condition, value)
    return expr


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison rejects both.
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number; return null for input like words, ``inf`` or ``1,204.5``."""
    return F.when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def clip_symmetric(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def to_log_scale(concentration: Column | str) -> Column:
    """Apply an asinh transform: logarithmic for high values, but defined for zero and negatives."""
    return F.asinh(as_column(concentration) / _LINEAR_THRESHOLD)


def from_log_scale(value: Column) -> Column:
    """Convert a scaled value back to a concentration; the inverse of ``to_log_scale``."""
    return F.sinh(value) * _LINEAR_THRESHOLD


def isin_integers(sql_expr: str, values: Collection[int]) -> Column:
    """Build an IN predicate for thousands of integers; ``isin`` would make a JVM call for each."""
    return (
        F.expr(f"{sql_expr} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )


def fill_null_key(key: Column | str, label: str = UNKNOWN) -> Column:
    """Replace null keys with a placeholder label so that those rows form one group."""
    return F.coalesce(key, F.lit(label))


def canonical_name(name: str) -> str:
    """Normalize a header such as ``" PM2.5 "`` to ``pm2_5``."""
    return name.strip().lower().replace(" ", "_").replace(".", "_")


def canonical_header(name: Column) -> Column:
    """Normalize header fields stored in a column, like ``canonical_name``."""
    trimmed = F.btrim(F.coalesce(name, F.lit("")), F.lit(" \t"))
    return F.translate(F.lower(trimmed), " .", "__")
