"""Alert rules shared by the historical replay and the live job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hazemill.functions.values import case_when
from hazemill.operators.joins import collect_config_rows

COOLDOWN_HOURS = 6


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds, compiled into column expressions to avoid a join."""

    rules: Sequence[Row]

    @classmethod
    def of(cls, df: DataFrame) -> "Thresholds":
        """Load the rules, highest level first."""
        return cls(
            sorted(collect_config_rows(df, "alert rules"), key=lambda rule: -rule.level)
        )

    def level(self, pollutant: Column, value: Column) -> Column:
        """Return the highest alert level that the pollutant value reaches, or null if none."""
        return self._first_reached(pollutant, value, "level", "int")

    def label(self, pollutant: Column, value: Column) -> Column:
        """Return the label of the highest alert level reached, or null if none."""
        return self._first_reached(pollutant, value, "label", "string")

    def _first_reached(
        self, pollutant: Column, value: Column, field: str, dtype: str
    ) -> Column:
        return case_when(
            ((pollutant == rule.pollutant) & (value >= rule.min_value), rule[field])
            for rule in self.rules
        ).cast(dtype)


def with_previous_level(
    hourly: DataFrame, keys: Sequence[str], opening: Column
) -> DataFrame:
    """Add each key's lagged ``level`` as ``previous_level``; its first hour gets ``opening``."""
    previous_level = F.lag("level").over(Window.partitionBy(*keys).orderBy("hour_no"))
    return hourly.withColumn("previous_level", F.coalesce(previous_level, opening))


def detect_new_alerts(
    hourly: DataFrame, prior_alerts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Detect alerts in hourly levels, using the ``hour_no`` of prior alerts for the cooldown."""
    escalations = hourly.filter("level > previous_level").unionByName(
        prior_alerts, allowMissingColumns=True
    )
    return apply_cooldown(escalations, keys).filter(F.isnotnull("level"))


def apply_cooldown(escalations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Suppress level escalations that fall within the cooldown of an earlier alert.

    A suppressed escalation does not restart the cooldown, so each decision depends on earlier
    ones. However, an escalation at least a full cooldown after the previous one always alerts.
    This splits each key's escalations into short independent chains, each processed in order.
    """
    window = Window.partitionBy(*keys).orderBy("hour_no")
    hour = F.col("hour_no")
    continues_chain = hour - F.lag(hour).over(window) < COOLDOWN_HOURS
    chain_start = F.when(continues_chain, None).otherwise(hour)

    def append_unless_suppressed(acc: Column, event_hour: Column) -> Column:
        in_cooldown = event_hour - F.try_element_at(acc, F.lit(-1)) < COOLDOWN_HOURS
        return F.when(in_cooldown, acc).otherwise(F.array_append(acc, event_hour))

    empty_array = F.array().cast("array<bigint>")
    alert_hours = F.aggregate(
        F.sort_array("_rises.hour_no"), empty_array, append_unless_suppressed
    )
    return (
        escalations.withColumn("_chain", chain_start)
        .withColumn("_chain", F.max("_chain").over(window))
        .groupBy(*keys, "_chain")
        .agg(F.collect_list(F.struct(*escalations.columns)).alias("_rises"))
        .select("_rises", alert_hours.alias("_raised"))
        .select("_raised", F.inline("_rises"))
        .filter(F.array_contains("_raised", hour))
        .drop("_raised")
    )
