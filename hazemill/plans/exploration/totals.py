"""Pre-aggregated readings, used to build most exploration tables without rescanning the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import to_calendar_date
from hazemill.functions.values import quoted
from hazemill.schema import POLLUTANTS, TARGET


def compute_subtotals(
    readings: DataFrame, keys: Sequence[str], pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Aggregate row counts, time ranges and pollutant sums by ``keys``.

    Keys may include ``date`` and ``hour``, which are derived from the timestamp. Spark prunes
    unused aggregates unless the result is materialized for reuse.
    """
    time_columns = {"date": to_calendar_date("timestamp"), "hour": F.hour("timestamp")}
    grouped = readings.groupBy(
        *(time_columns.get(key, F.col(quoted(key))).alias(key) for key in keys)
    )
    return grouped.agg(
        F.count("*").alias("_rows"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.var_pop(TARGET).alias("_variance"),
        *(F.count(name).alias(f"_n_{name}") for name in pollutants),
        *(F.sum(name).alias(f"_sum_{name}") for name in pollutants),
    )


def row_count() -> Column:
    """Aggregate subtotals into the total number of readings."""
    return F.coalesce(F.sum("_rows"), F.lit(0))


def non_null_count(pollutant: str) -> Column:
    """Aggregate subtotals into a pollutant's non-null count."""
    return F.coalesce(F.sum(f"_n_{pollutant}"), F.lit(0))


def mean(pollutant: str) -> Column:
    """Aggregate subtotals into a pollutant's mean, or null if it has no values."""
    return F.try_divide(F.sum(f"_sum_{pollutant}"), non_null_count(pollutant))
