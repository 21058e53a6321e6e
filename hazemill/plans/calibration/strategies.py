"""Evaluation of station bias correction strategies on a held-out test period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.stats import error_metrics
from hazemill.operators.joins import join_lookup
from hazemill.operators.quantiles import exact_quantiles
from hazemill.plans.calibration.bias import (
    MEDIAN_COLUMN,
    daily_errors,
    with_grouping_keys,
)
from hazemill.schema import TARGET, VALID_END
from hazemill.sources.scratch import materialize


def compare_strategies(readings: DataFrame) -> DataFrame:
    """Score each strategy's corrected station-day means against city medians in the test period.

    The calibration job uses ``mean_offset``. ``median_offset`` is robust to outlier days, and
    ``gain`` corrects multiplicative bias. Stations with no training data are left uncorrected.
    """
    city_median = F.col(MEDIAN_COLUMN)
    error = F.col("error")
    n = F.col("n")
    daily = daily_errors(with_grouping_keys(readings.filter(F.isnotnull(TARGET))))
    daily = materialize(daily.withColumn("error", F.col("error_sum") / n))
    is_train = F.col("date") < F.lit(VALID_END).cast("date")

    train = daily.filter(is_train)
    means = train.groupBy("stationid").agg(
        (F.sum("error_sum") / F.sum(n)).alias("mean_offset"),
        F.try_divide(F.sum(n * city_median), F.sum(n * (city_median + error))).alias(
            "gain"
        ),
    )
    medians = exact_quantiles(
        train, ["stationid"], "error", {"median_offset": 0.5}
    ).drop("n")
    strategy_exprs = {
        "none": city_median + error,
        "mean_offset": city_median + error - F.coalesce("mean_offset", F.lit(0.0)),
        "median_offset": city_median + error - F.coalesce("median_offset", F.lit(0.0)),
        "gain": (city_median + error) * F.coalesce("gain", F.lit(1.0)),
    }
    return (
        join_lookup(
            daily.filter(~is_train),
            materialize(means.join(medians, "stationid")),
            ["stationid"],
        )
        .withColumns(strategy_exprs)
        .unpivot(MEDIAN_COLUMN, list(strategy_exprs), "strategy", "adjusted")
        .groupBy("strategy")
        .agg(*error_metrics(MEDIAN_COLUMN, "adjusted"))
    )
