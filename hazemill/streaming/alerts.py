"""Streaming threshold alerts on hourly PM2.5 per sensor.

A late message can change an hour's alert level, and with it the sensor's later escalations and
cooldowns. Each batch therefore re-evaluates the rules for each of its sensors from that sensor's
earliest hour in the batch, seeded with the preceding stored level and last alert. For an on-time
feed, this covers only the last hour or two.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour
from hazemill.functions.stats import settled
from hazemill.operators.series import whole
from hazemill.plans.alerts.rules import (
    COOLDOWN_HOURS,
    Thresholds,
    detect_new_alerts,
    with_previous_level,
)
from hazemill.plans.hourly import with_hour_start
from hazemill.schema import TARGET
from hazemill.sources.scratch import materialize
from hazemill.sources.versioned import LoadId, VersionedTable, periods_since
from hazemill.streaming.dashboard import sensor_hour_table, select_valid_pm25
from hazemill.streaming.runner import Run, with_deduplication

_SENSOR_HOUR_KEY = ["sensor_id", "hour_no"]
_ALERT_COLUMNS = (*_SENSOR_HOUR_KEY, "hourly_mean", "level", "previous_level")


def maintain_alerts(
    feed: DataFrame, thresholds: Thresholds, output: str, run: Run
) -> DataFrame:
    """Maintain ``alerts``, one row per sensor and alert hour, and return it when the stream ends."""
    tables = _AlertTables(feed.sparkSession, output, thresholds)
    run.each_load(
        select_valid_pm25(feed), with_deduplication(f"{output}/ledger", tables.update)
    )
    return tables.alerts.read()


class _AlertTables:
    """State tables for alerts, their underlying hourly sums, and each sensor's latest level."""

    def __init__(
        self, spark: SparkSession, output: str, thresholds: Thresholds
    ) -> None:
        self.thresholds = thresholds
        self.alerts = sensor_hour_table(spark, f"{output}/alerts", "hour_start")
        self.hours = VersionedTable(
            spark, f"{output}/hours", _SENSOR_HOUR_KEY, F.col("hour_no")
        )
        self.levels = VersionedTable(spark, f"{output}/levels", ["sensor_id"])

    def update(self, messages: DataFrame, load_id: LoadId) -> None:
        """Merge new messages into the hourly sums and re-evaluate the rules for their sensors."""
        partial_sums = messages.select(
            "sensor_id",
            epoch_hour("measured_at").alias("hour_no"),
            F.col(TARGET).alias("total"),
            F.lit(1).cast("bigint").alias("n"),
            F.lit(None).cast("int").alias("previous_level"),
        )
        start_hours = materialize(
            partial_sums.groupBy("sensor_id").agg(F.min("hour_no").alias("start"))
        )
        min_hour = start_hours.agg(F.min("start")).first()[0]
        periods = () if min_hour is None else periods_since(min_hour - COOLDOWN_HOURS)

        stored_sums = self.hours.before(load_id, periods, partial_sums.schema).join(
            start_hours, "sensor_id"
        )
        affected_sums = partial_sums.union(
            stored_sums.filter("hour_no >= start").drop("start")
        )
        stored_levels = self.levels.before(
            load_id, {0}, "sensor_id bigint, last_level int"
        )
        hourly_levels = materialize(self._with_levels(affected_sums, stored_levels))
        self._revise_alerts(hourly_levels, start_hours, periods, load_id)
        self.hours.upsert(load_id, hourly_levels)
        latest_levels = hourly_levels.groupBy("sensor_id").agg(
            F.max_by("level", "hour_no").alias("last_level")
        )
        self.levels.upsert(load_id, latest_levels)

    def _with_levels(
        self, partial_sums: DataFrame, stored_levels: DataFrame
    ) -> DataFrame:
        """Aggregate partial sums by sensor and hour, adding the current and previous alert level.

        A sensor's initial level is the ``previous_level`` of its first stored hour in the recomputed
        range. If there is no such hour, the sensor's latest stored level is used.
        """
        sensor_window = whole(Window.partitionBy("sensor_id").orderBy("hour_no"))
        stored_previous_level = F.first("previous_level", ignorenulls=True).over(
            sensor_window
        )
        level = self.thresholds.level(F.lit(TARGET), F.col("hourly_mean"))
        hourly_levels = (
            partial_sums.groupBy("sensor_id", "hour_no")
            .agg(
                F.sum("total").alias("total"),
                F.sum("n").alias("n"),
                settled(F.sum("total") / F.sum("n")).alias("hourly_mean"),
                F.max("previous_level").alias("previous_level"),
            )
            .withColumn("level", F.coalesce(level, F.lit(0)))
            .join(stored_levels, "sensor_id", "left")
        )
        initial_level = F.coalesce(stored_previous_level, "last_level", F.lit(0))
        return with_previous_level(hourly_levels, ["sensor_id"], initial_level).drop(
            "last_level"
        )

    def _revise_alerts(
        self,
        hourly_levels: DataFrame,
        start_hours: DataFrame,
        periods: Collection[int],
        load_id: LoadId,
    ) -> None:
        """Upsert alerts for the recomputed hours and retract those that no longer apply."""
        stored_alerts = (
            self.alerts.before(
                load_id, periods, "sensor_id bigint, hour_start timestamp_ntz"
            )
            .select("sensor_id", epoch_hour("hour_start").alias("hour_no"))
            .join(start_hours, "sensor_id")
        )
        hours_before_start = F.col("start") - F.col("hour_no")
        cooldown_alerts = stored_alerts.filter(
            hours_before_start.between(1, COOLDOWN_HOURS)
        ).drop("start")
        alerts = materialize(
            detect_new_alerts(
                hourly_levels.select(*_ALERT_COLUMNS), cooldown_alerts, ["sensor_id"]
            )
        )
        retracted = (
            stored_alerts.filter(hours_before_start <= 0)
            .drop("start")
            .join(alerts, _SENSOR_HOUR_KEY, "anti")
        )
        self.alerts.upsert(
            load_id, with_hour_start(alerts), removed=with_hour_start(retracted)
        )
