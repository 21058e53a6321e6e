"""Trailing 24-hour mean and standard deviation in linear time.

A sliding frame is rescanned for every row, which is expensive for a day of network-wide data.
Instead, each 24-hour window is split into a prefix of the current day and a suffix of the previous
day. Each row is copied one day ahead; a forward running aggregate covers the prefix, a backward one
covers the suffix, and their moments are merged. Values are never subtracted from a running sum, so
the standard deviation of a stuck sensor stays at zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazemill.functions.clock import to_calendar_date, hours
from hazemill.operators.series import group_series


def trailing_day_stats(
    df: DataFrame,
    value_col: str,
    time_col: str,
    tiebreak_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``n``, ``rolling_mean_24`` and ``rolling_std_24``, computed over non-null values.

    Each window covers the current row and the preceding rows in its group that are less than
    24 hours older. Rows with equal timestamps are ordered by ``tiebreak_col``.
    """
    is_original = F.col("_own")
    expanded = (
        df.withColumn("_day", F.unix_date(to_calendar_date(time_col)))
        .withColumn("_own", F.explode(F.lit([False, True])))
        .withColumn(
            time_col,
            F.when(is_original, F.col(time_col)).otherwise(F.col(time_col) + hours(24)),
        )
        .withColumn("_day", F.col("_day") + (~is_original).cast("int"))
    )
    # Copies sort before originals at the same timestamp, excluding values exactly 24 hours old.
    series = group_series(expanded, [time_col, "_own", tiebreak_col], [*groups, "_day"])
    today = F.when(is_original, F.col(value_col))
    yesterday = F.when(~is_original, F.col(value_col))

    summaries = series.pieces(
        _moments(today).alias("today"), _moments(yesterday).alias("yesterday")
    )
    cross_block_cols = {
        "_earlier_blocks": _merge_moments(F.col("today"), series.earlier_pieces()),
        "_later_blocks": _merge_moments(
            F.col("yesterday"), series.earlier_pieces(backwards=True)
        ),
    }
    local_cols = {
        "_earlier_rows": _moments(today, series.so_far()),
        "_later_rows": _moments(yesterday, series.so_far(backwards=True)),
    }
    partial_moments = [F.col(name) for name in (*cross_block_cols, *local_cols)]

    def sum_partials(term_fn) -> Column:
        return sum(F.coalesce(term_fn(p), F.lit(0)) for p in partial_moments)

    n, mean = F.col("n"), F.col("rolling_mean_24")
    sum_squares = sum_partials(
        lambda p: p["n"] * (p["variance"] + _square(p["mean"] - mean))
    )
    return (
        series.carrying(local_cols, summaries, cross_block_cols)
        .filter(is_original)
        .withColumn("n", sum_partials(lambda p: p["n"]))
        .withColumn(
            "rolling_mean_24",
            F.try_divide(sum_partials(lambda p: p["n"] * p["mean"]), n),
        )
        .withColumn("rolling_std_24", F.when(n > 1, F.sqrt(sum_squares / (n - 1))))
        .select(*df.columns, "n", "rolling_mean_24", "rolling_std_24")
    )


def _square(value: Column) -> Column:
    return value * value


def _moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Return a struct of count, mean and population variance over a group or window."""
    stats = {"n": F.count(value), "mean": F.avg(value), "variance": F.var_pop(value)}
    return F.struct(
        *((c.over(window) if window else c).alias(n) for n, c in stats.items())
    )


def _merge_moments(moments: Column, window: WindowSpec) -> Column:
    """Merge partial moments over a window, centering on the first mean for numerical stability."""
    origin = F.first(moments["mean"], ignorenulls=True).over(window)
    n = F.sum(moments["n"]).over(window)
    offset = moments["mean"] - F.coalesce(origin, moments["mean"])
    shift = F.try_divide(F.sum(moments["n"] * offset).over(window), n)
    sum_squares = F.sum(moments["n"] * (moments["variance"] + _square(offset))).over(
        window
    )
    variance = F.greatest(F.try_divide(sum_squares, n) - _square(shift), F.lit(0.0))
    return F.struct(
        n.alias("n"), (origin + shift).alias("mean"), variance.alias("variance")
    )
