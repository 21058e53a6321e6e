"""Densify tables by adding rows for missing labels, dates or hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.sources.scratch import materialize


def fill_missing_labels(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add a null-filled row for each missing label. Expects at most one row per label."""
    labels_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    # Safe to broadcast: the row count is bounded by the number of labels.
    return labels_df.join(F.broadcast(df), label_col, "left")


def fill_missing_dates(df: DataFrame, date_col: str, step_days: int = 1) -> DataFrame:
    """Add a null-filled row for each gap in the date range. Expects at most one row per date."""
    df, day = materialize(df), F.unix_date(date_col)
    spine = df.agg(
        F.explode(F.sequence(F.min(day), F.max(day), F.lit(step_days))).alias("day")
    )
    return spine.select(F.date_from_unix_date("day").alias(date_col)).join(
        df, date_col, "left"
    )


def forward_fill_gaps(
    df: DataFrame, key_col: str, step_col: str, max_gap: int
) -> DataFrame:
    """Forward-fill gaps of at most ``max_gap`` steps in an hourly series, skipping longer gaps.

    ``hours_stale`` counts the steps since the last observation. Each key has one row per step, so
    its window size is bounded by the time range regardless of the number of raw readings.
    """
    next_step = F.lead(step_col).over(Window.partitionBy(key_col).orderBy(step_col))
    gap_size = F.col("_missing")
    fill_count = F.when(gap_size <= max_gap, gap_size).otherwise(0).cast("int")
    return (
        df.withColumn("_missing", next_step - F.col(step_col) - 1)
        .withColumn("hours_stale", F.explode(F.sequence(F.lit(0), fill_count)))
        .withColumn(step_col, F.col(step_col) + F.col("hours_stale"))
        .drop("_missing")
    )
