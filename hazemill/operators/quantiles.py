"""Exact, linearly interpolated quantiles for groups of any size.

Group sizes are computed first. A group that fits in one task is sorted there. A skewed group is
reduced to value counts, which are ranked block by block so that no task holds the entire group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.stats import interpolate_quantile, sorted_values
from hazemill.functions.values import quoted
from hazemill.operators.grids import fill_missing_labels
from hazemill.operators.groups import IS_SKEWED, SkewedGroups, find_skewed_groups
from hazemill.operators.series import group_series, whole
from hazemill.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Bands are equal-width histogram bins on a log scale. _SCALE_END exceeds log(largest double).
_BANDS_PER_UNIT, _SCALE_END = 512, 710.0


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    skewed_groups: SkewedGroups | None = None,
) -> DataFrame:
    """Compute each group's non-null count ``n`` and one column per named quantile level.

    Pass ``skewed_groups`` if it has already been computed for these keys, to save a scan.
    """
    skewed_groups = skewed_groups or find_skewed_groups(rows, keys)
    if not skewed_groups.exist():
        return _quantiles_by_sorting(rows, keys, value, levels)
    flagged = skewed_groups.marked(rows.select(*keys, value))
    unskewed_result = _quantiles_by_sorting(
        flagged.filter(~F.col(IS_SKEWED)), keys, value, levels
    )
    skewed_counts = value_counts(flagged.filter(IS_SKEWED), keys, value)
    return unskewed_result.unionByName(
        _quantiles_by_ranking(skewed_counts, keys, levels)
    )


def describe(rows: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Return count, mean, min, max, exact quartiles and sample stddev, one row per numeric column.

    The first scan builds a histogram of narrow bands. The second counts values only in the bands
    that contain a quartile, so no other values are shuffled or sorted. Materialize the input if it
    is expensive to scan twice.
    """
    numbers = F.array(*(F.col(quoted(name)).cast("double") for name in columns))
    values = rows.select(F.posexplode(numbers).alias("place", "value")).filter(
        F.isnotnull("value")
    )
    values = values.withColumn("band", _band(F.col("value")))
    bands = materialize(_aggregate_bands(values))
    # Both broadcasts are bounded by the schema: a few bands and one row of quartiles per column.
    quartile_bands = F.broadcast(bands.filter("has_quartile").select("place", "band"))
    counts = value_counts(
        values.join(quartile_bands, ["place", "band"], "semi"), ["place"], "value"
    )
    other_bands = bands.filter("NOT has_quartile").selectExpr(
        "place", "low AS value", "weight"
    )
    quartiles = _quantiles_by_ranking(
        counts.unionByName(other_bands), ["place"], QUARTILES
    )

    # Center on the median to keep the variance numerically stable for large, nearly equal values.
    band_mean = F.greatest("low", F.least("center", "high"))
    n = F.col("n")
    weight = F.col("weight")
    deviation = band_mean - F.col("p50")
    shift = F.sum(weight * deviation) / n
    ss_between = F.greatest(
        F.sum(weight * deviation * deviation) - n * shift * shift, F.lit(0.0)
    )
    ss_total = ss_between + F.sum(weight * F.col("variance"))
    summary = (
        bands.join(F.broadcast(quartiles), "place")
        .groupBy(F.get(F.lit(list(columns)), "place").alias(label_col), "n", *QUARTILES)
        .agg(
            (F.col("p50") + shift).alias("mean"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.sqrt(F.try_divide(ss_total, n - 1)).alias("std"),
        )
    )
    return (
        fill_missing_labels(summary, label_col, columns)
        .fillna(0, ["n"])
        .select(label_col, "n", "mean", "min_value", *QUARTILES, "max_value", "std")
    )


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count each distinct ``value`` per group as ``weight``. Nulls get a weight of 0."""
    grouped = rows.groupBy(*keys, F.col(value).alias("value"))
    return materialize(grouped.agg(F.count(value).alias("weight")))


def rank_tallies(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert value counts to cumulative counts (``at_or_below``) with the group total ``n``."""
    series = group_series(tallies, ["value"], keys)
    weight = F.sum("weight")
    preceding_blocks = series.earlier_pieces()
    return series.carrying(
        {
            "so_far": weight.over(series.so_far()),
            "in_block": weight.over(whole(series.within())),
        },
        series.pieces(weight.alias("weight")),
        {
            "before": weight.over(preceding_blocks),
            "total": weight.over(whole(preceding_blocks)),
        },
    ).select(
        *keys,
        "value",
        (F.coalesce("before", F.lit(0)) + F.col("so_far")).alias("at_or_below"),
        F.coalesce("total", "in_block").alias("n"),
    )


def kth_smallest(k: Column) -> Column:
    """Return an aggregate over ``rank_tallies`` output that selects the k-th smallest value.

    ``k`` is 1-based. The result is null if the group has fewer than ``k`` values.
    """
    return F.min(F.when(F.col("at_or_below") >= k, F.col("value")))


def _band(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing, log-scale band index."""
    magnitude = F.least(F.log1p(F.abs(value)), F.lit(_SCALE_END)) * _BANDS_PER_UNIT
    return F.when(value < 0, -1).otherwise(1) * magnitude.cast("int")


def _aggregate_bands(values: DataFrame) -> DataFrame:
    """Compute moments, min and max per ``place`` and ``band``, and flag bands with a quartile.

    The range of a double bounds the number of bands, and therefore the window size.
    """
    bands = values.groupBy("place", "band").agg(
        F.count("*").alias("weight"),
        F.avg("value").alias("center"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy("place").orderBy("band")
    weight = F.col("weight")
    end_rank = F.sum(weight).over(window)
    n = F.sum(weight).over(whole(window))
    ranks = ((n - 1) * level for level in QUARTILES.values())
    in_band = (
        (F.floor(rank) < end_rank) & (F.ceil(rank) >= end_rank - weight)
        for rank in ranks
    )
    return bands.withColumn("has_quartile", F.greatest(*in_band))


def _quantiles_by_sorting(
    rows: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    groups = rows.groupBy(*keys).agg(sorted_values(value).alias("_values"))
    return groups.select(
        *keys,
        F.size("_values").cast("bigint").alias("n"),
        *(
            interpolate_quantile("_values", level).alias(name)
            for name, level in levels.items()
        ),
    )


def _quantiles_by_ranking(
    tallies: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    def quantile(level: float) -> Column:
        rank = (F.col("n") - 1) * level
        low = kth_smallest(F.floor(rank) + 1)
        high = kth_smallest(F.ceil(rank) + 1)
        return low + (high - low) * (rank - F.floor(rank))

    groups = rank_tallies(tallies, keys).groupBy(*keys, "n")
    return groups.agg(*(quantile(level).alias(name) for name, level in levels.items()))
