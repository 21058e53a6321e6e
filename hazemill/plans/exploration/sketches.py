"""Approximate aggregations using mergeable sketches, whose size does not grow with group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import (
    to_calendar_date,
    epoch_micros,
    epoch_hour,
    month_start_date,
)
from hazemill.functions.stats import share
from hazemill.schema import MEASURES, TARGET
from hazemill.sources.scratch import materialize

DELAY_TARGET_MS = 50

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
_SKETCH_LG_NOM_ENTRIES = 14


def estimate_measure_quantiles(readings: DataFrame) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles and p99 per source and measure."""
    unpivoted = readings.unpivot("source", list(MEASURES), "column_name", "value")
    return (
        unpivoted.filter(F.isnotnull("value"))
        .groupBy("source", "column_name")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            *_approx_percentiles(
                F.col("value"), {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
            ),
            F.max("value").alias("max_value"),
        )
    )


def estimate_active_stations(readings: DataFrame) -> DataFrame:
    """Estimate distinct station and station-hour counts, per month and overall.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect estimates.
    """
    station_hour_hash = F.xxhash64("stationid", epoch_hour("timestamp"))
    monthly_sketches = materialize(
        readings.dropna(subset=["stationid", TARGET])
        .groupBy(month_start_date("timestamp").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("stationid"), _SKETCH_LG_NOM_ENTRIES).alias(
                "station_count"
            ),
            F.theta_sketch_agg(station_hour_hash, _SKETCH_LG_NOM_ENTRIES).alias(
                "station_hours"
            ),
        )
    )
    agg_exprs = [F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count")] + [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_LG_NOM_ENTRIES)).alias(
            name
        )
        for name in ("station_count", "station_hours")
    ]
    monthly_counts = monthly_sketches.groupBy(
        F.date_format("month", "yyyy-MM").alias("period")
    ).agg(*agg_exprs)
    return monthly_counts.union(monthly_sketches.agg(F.lit("all"), *agg_exprs))


def summarize_delivery_delays(feed: DataFrame) -> DataFrame:
    """Compute delay percentiles and the fraction of messages within target per arrival date."""
    messages = (
        feed.select("message_id", "measured_at", "received_at").dropna().distinct()
    )
    delay_ms = (epoch_micros("received_at") - epoch_micros("measured_at")) / 1000
    return messages.groupBy(to_calendar_date("received_at").alias("date")).agg(
        F.count("*").alias("n"),
        share((delay_ms >= 0) & (delay_ms < DELAY_TARGET_MS)).alias("fast_share"),
        *_approx_percentiles(delay_ms, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
    )


def _approx_percentiles(value: Column, levels: Mapping[str, float]) -> list[Column]:
    percentiles = F.percentile_approx(
        value, list(levels.values()), _PERCENTILE_ACCURACY
    )
    return [percentiles[i].alias(name) for i, name in enumerate(levels)]
