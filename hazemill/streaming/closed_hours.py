"""Append-only hourly means and alerts, for consumers that cannot handle retractions.

In a feed ordered by arrival, an on-time message lags the latest one by at most two hours, so an
hour is closed once a message from two hours after its end has been seen. Every batch reads the
whole backlog before advancing the watermark, so neither the order of pending files nor batch limits
affect the result. Messages that arrive for a closed hour are written to ``too_late``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour
from hazemill.functions.stats import settled
from hazemill.plans.alerts.rules import (
    COOLDOWN_HOURS,
    Thresholds,
    detect_new_alerts,
    with_previous_level,
)
from hazemill.plans.hourly import with_hour_start
from hazemill.schema import TARGET
from hazemill.sources.scratch import materialize
from hazemill.sources.tables import stream_with_schema
from hazemill.sources.versioned import LoadId, VersionedTable, periods_since
from hazemill.streaming.dashboard import CLOCK_TOLERANCE_HOURS, select_valid_pm25
from hazemill.streaming.runner import BatchHandler, Run, with_deduplication

_SENSOR_HOUR_KEY = ["sensor_id", "hour_no"]
_MIN_HOUR_SENTINEL = -(2**40)


def finalize_hours(
    spark: SparkSession,
    feed_path: str,
    output: str,
    run: Run,
    on_close: BatchHandler | None = None,
) -> DataFrame:
    """Append each sensor's hourly mean PM2.5 to ``closed_hours`` once the hour has closed."""
    hour = F.col("hour_no")
    sums_table = VersionedTable(spark, f"{output}/sums", _SENSOR_HOUR_KEY, hour)
    closed_table, late_table, watermark_table = (
        VersionedTable(spark, f"{output}/{name}")
        for name in ("closed_hours", "too_late", "watermark")
    )

    def sum_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(_SENSOR_HOUR_KEY).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )

    def process_batch(messages: DataFrame, load_id: LoadId) -> None:
        watermark_row = watermark_table.before(
            load_id, {0}, "first_open bigint"
        ).first()
        watermark = watermark_row.first_open if watermark_row else _MIN_HOUR_SENTINEL
        messages = messages.withColumn("hour_no", epoch_hour("measured_at"))
        late_table.upsert(load_id, messages.filter(hour < watermark).drop("hour_no"))

        open_messages = messages.filter(hour >= watermark).withColumn("n", F.lit(1))
        batch_sums = materialize(
            sum_by_hour(open_messages.withColumnRenamed(TARGET, "total"))
        )
        batch_watermark = F.max(hour) - 2 * CLOCK_TOLERANCE_HOURS
        next_watermark = batch_sums.agg(
            F.greatest(batch_watermark, F.lit(watermark)).alias("first_open")
        )
        merged_sums = materialize(
            sum_by_hour(
                batch_sums.union(
                    sums_table.before(
                        load_id, periods_since(watermark), batch_sums.schema
                    )
                )
            )
        )

        closed_sums = merged_sums.filter(hour < next_watermark.first()[0])
        means = closed_sums.selectExpr(
            *_SENSOR_HOUR_KEY, "n", "total / n AS hourly_mean"
        )
        closed_table.upsert(load_id, with_hour_start(means))
        if on_close:
            on_close(means, load_id)
        sums_table.upsert(
            load_id, merged_sums.join(batch_sums, _SENSOR_HOUR_KEY, "semi")
        )
        watermark_table.overwrite(load_id, next_watermark)

    feed = select_valid_pm25(
        stream_with_schema(spark, feed_path, "sensor_feed", whole_backlog=True)
    )
    run.each_load(feed, with_deduplication(f"{output}/ledger", process_batch))
    return closed_table.read()


def emit_final_alerts(
    spark: SparkSession, feed_path: str, thresholds: Thresholds, output: str, run: Run
) -> DataFrame:
    """Run ``finalize_hours`` and append each closed hour's alerts to ``outbox`` exactly once."""
    outbox = VersionedTable(spark, f"{output}/outbox", period=epoch_hour("hour_start"))
    levels_table = VersionedTable(spark, f"{output}/levels", ["sensor_id"])

    def emit_alerts(means: DataFrame, load_id: LoadId) -> None:
        level = F.coalesce(
            thresholds.level(F.lit(TARGET), F.col("hourly_mean")), F.lit(0)
        )
        classified = means.select(
            *_SENSOR_HOUR_KEY, settled("hourly_mean").alias("hourly_mean")
        )
        classified = classified.withColumn("level", level)
        stored_levels = levels_table.before(
            load_id, {0}, "sensor_id bigint, last_level int"
        )
        initial_level = F.coalesce("last_level", F.lit(0))
        hourly_levels = with_previous_level(
            classified.join(stored_levels, "sensor_id", "left"),
            ["sensor_id"],
            initial_level,
        )

        min_hour = means.agg(F.min("hour_no")).first()[0]
        periods = () if min_hour is None else periods_since(min_hour - COOLDOWN_HOURS)
        sent_alerts = outbox.before(
            load_id, periods, "sensor_id bigint, hour_start timestamp_ntz"
        )
        cooldown_alerts = sent_alerts.select(
            "sensor_id", epoch_hour("hour_start").alias("hour_no")
        )
        alerts = detect_new_alerts(
            hourly_levels.drop("last_level"), cooldown_alerts, ["sensor_id"]
        )
        outbox.upsert(load_id, with_hour_start(alerts))
        latest_levels = classified.groupBy("sensor_id").agg(
            F.max_by("level", "hour_no").alias("last_level")
        )
        levels_table.upsert(load_id, latest_levels)

    finalize_hours(spark, feed_path, output, run, on_close=emit_alerts)
    return outbox.read()
