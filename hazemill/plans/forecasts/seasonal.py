"""Seasonal baseline forecasts built from historical values, used to benchmark trained models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import hour_start
from hazemill.functions.stats import error_metrics, interpolate_quantile, sorted_values
from hazemill.operators.quantiles import exact_quantiles
from hazemill.plans.features.sequences import observed_steps, with_last_step
from hazemill.plans.features.splits import calendar_split
from hazemill.plans.hourly import value_at_offset
from hazemill.schema import QUANTILES, TARGET
from hazemill.sources.scratch import spool

DAY, WEEK = 24, 168

# Minimum sample size for computing quantiles; smaller pools fall back to a broader one.
MIN_POOL_SIZE = 3


def build_naive_forecasts(hourly_df: DataFrame) -> DataFrame:
    """Return each hourly actual with the values exactly 24 and 168 hours earlier as predictions."""
    predictions = (
        value_at_offset(TARGET, -period).alias(f"predicted_{period}h")
        for period in (DAY, WEEK)
    )
    return hourly_df.select(
        "stationid", "hour_no", F.col(TARGET).alias("actual"), *predictions
    )


def naive_metrics(hourly_df: DataFrame) -> DataFrame:
    """Compute error metrics for the daily and weekly naive forecasts per calendar split."""
    predictions = F.map_from_arrays(
        F.lit([DAY, WEEK]), F.array("predicted_24h", "predicted_168h")
    )
    return (
        build_naive_forecasts(hourly_df)
        .select(
            "hour_no",
            "actual",
            F.explode(predictions).alias("period_hours", "predicted"),
        )
        .filter(F.isnotnull("predicted"))
        .groupBy("period_hours", calendar_split(hour_start()).alias("split"))
        .agg(*error_metrics("actual", "predicted"))
    )


def build_quantile_forecasts(hourly_df: DataFrame) -> DataFrame:
    """Forecast quantiles per test hour from the most specific pool with enough historical samples.

    The fallback order is station and hour of week, then station, then the whole network. The first
    two pools are bounded by the number of hours in the history; the network pool is ranked across
    the cluster.
    """
    with_slot = spool(hourly_df.withColumn("slot", F.pmod("hour_no", F.lit(WEEK))))
    is_test = calendar_split(hour_start()) == "test"
    history_df = with_slot.filter(~is_test)
    test_df = with_slot.filter(is_test)

    def join_pool_quantiles(df: DataFrame, basis: str, keys: list[str]) -> DataFrame:
        pools = history_df.groupBy(keys).agg(sorted_values(TARGET).alias("pool"))
        pool_stats = _pool_struct(
            basis,
            F.size("pool"),
            [interpolate_quantile("pool", q) for q in QUANTILES.values()],
        )
        eligible_pools = pools.filter(F.size("pool") >= MIN_POOL_SIZE).select(
            *keys, pool_stats.alias(f"_{basis}")
        )
        return df.join(eligible_pools, keys, "left")

    network_history = history_df.withColumn("basis", F.lit("network"))
    network_row = exact_quantiles(network_history, ["basis"], TARGET, QUANTILES).first()
    pool_size, *quantiles = (
        network_row[1:] if network_row else (0, *(None for _ in QUANTILES))
    )
    network_stats = _pool_struct(
        "network",
        F.lit(pool_size),
        [F.lit(value).cast("double") for value in quantiles],
    )
    joined = join_pool_quantiles(
        join_pool_quantiles(test_df, "slot", ["stationid", "slot"]),
        "station",
        ["stationid"],
    )
    return joined.withColumn(
        "pool", F.coalesce("_slot", "_station", network_stats)
    ).select("stationid", "hour_no", F.col(TARGET).alias("actual"), "pool.*")


def score_last_day_baseline(indexed_readings: DataFrame) -> DataFrame:
    """Evaluate an hour-of-day median baseline on each station's last 24 hours.

    Hours of day with no history fall back to the station's overall historical median.
    """
    is_target = F.col("time_idx") > F.col("last_idx") - DAY
    by_hour_of_day = (
        with_last_step(observed_steps(indexed_readings))
        .groupBy("station_id", (F.col("time_idx") % DAY).alias("slot"))
        .agg(
            F.max(F.when(is_target, F.col("corrected"))).alias("actual"),
            sorted_values(F.when(~is_target, F.col("corrected"))).alias("past"),
        )
    )
    by_station = by_hour_of_day.groupBy("station_id").agg(
        F.sort_array(F.flatten(F.collect_list("past"))).alias("past"),
        F.collect_list(
            F.struct("actual", interpolate_quantile("past", 0.5).alias("usual"))
        ).alias("slots"),
    )
    return (
        by_station.select(
            "station_id", interpolate_quantile("past", 0.5).alias("overall"), "slots"
        )
        .select("station_id", "overall", F.inline("slots"))
        .groupBy("station_id")
        .agg(*error_metrics("actual", F.coalesce("usual", "overall")))
        .filter("samples > 0")
    )


def _pool_struct(basis: str, pool_size: Column, quantiles: list[Column]) -> Column:
    quantile_fields = (
        value.alias(name) for value, name in zip(quantiles, QUANTILES, strict=True)
    )
    return F.struct(
        F.lit(basis).alias("basis"),
        pool_size.cast("bigint").alias("pool_size"),
        *quantile_fields,
    )
