"""Quantiles, correlations and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemill.functions.values import as_column
from hazemill.schema import QUANTILES

# Minimum MAPE denominator, to avoid dividing by zero readings.
MAPE_FLOOR = 1e-3

# Means of a constant value differ by floating-point error; relative ranges below this are noise.
_CONSTANT_TOLERANCE = 1e-12


def settled(mean: Column | str) -> Column:
    """Round a mean to six decimals so that summation order cannot affect threshold checks."""
    return F.round(mean, 6)


def sorted_values(value: Column | str) -> Column:
    """Aggregate: collect non-null values in ascending order. Use only on groups of bounded size."""
    return F.sort_array(F.collect_list(value))


def interpolate_quantile(sorted_array: Column | str, level: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if it is empty."""
    rank = (F.size(sorted_array) - 1) * level
    low, high = (
        F.get(sorted_array, round_fn(rank).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return low + (high - low) * (rank - F.floor(rank))


def has_variance(value: Column | str) -> Column:
    """Aggregate: check whether the values differ by more than floating-point error."""
    return F.max(value) - F.min(value) > _CONSTANT_TOLERANCE * F.max(F.abs(value))


def mask_incomplete_pairs(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """Return both columns, each set to null wherever the other is null."""
    a, b = as_column(a), as_column(b)
    return F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)


def pearson(a: Column | str, b: Column | str) -> Column:
    """Aggregate: compute Pearson correlation over complete pairs; null if either side is constant.

    The built-in ``corr`` fails on a constant column in ANSI mode.
    """
    a, b = mask_incomplete_pairs(a, b)
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(
        has_variance(a) & has_variance(b),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient)),
    )


def share(condition: Column) -> Column:
    """Aggregate: compute the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(condition.cast("double"))


def mape(actual: Column, predicted: Column) -> Column:
    """Aggregate: compute the mean absolute percentage error."""
    return 100 * F.avg(
        F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(MAPE_FLOOR))
    )


def error_metrics(
    actual: Column | str, predicted: Column | str, prefix: str = ""
) -> list[Column]:
    """Aggregate: compute ``mae``, ``rmse``, ``mape`` and ``samples`` over rows with both values."""
    actual = as_column(actual)
    predicted = as_column(predicted)
    error = actual - predicted
    return [
        F.avg(F.abs(error)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(error * error)).alias(f"{prefix}rmse"),
        mape(actual, predicted).alias(f"{prefix}mape"),
        F.count(error).alias(f"{prefix}samples"),
    ]


def pinball_loss(actual: Column, quantile: Column, level: Column | float) -> Column:
    """Compute the pinball loss of a quantile forecast at the given level."""
    error = actual - quantile
    return F.greatest(error * level, error * (level - 1))


def crps(actual: Column) -> Column:
    """Compute a row's CRPS as twice the mean pinball loss of its seven quantile columns."""
    losses = [
        pinball_loss(actual, F.col(name), level) for name, level in QUANTILES.items()
    ]
    return 2 * sum(losses) / len(losses)
