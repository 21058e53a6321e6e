"""As-of join that matches each row to the latest observation at or before its timestamp."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.operators.series import BLOCK, group_series


def asof_join(
    df: DataFrame,
    observations: DataFrame,
    join_key: str,
    row_order: tuple[str, str],
    observation_order: tuple[str, str],
    tolerance: Column,
) -> DataFrame:
    """Left-join each row to the latest observation with the same key within ``tolerance``.

    Each order is a (time column, unique id column) pair; ties on observation time are broken by
    the highest id. Null keys and times never match. The tables are unioned into one series instead
    of joined pairwise, so the cost stays linear in the number of rows and observations per key.
    """
    row_time, row_id = row_order
    observed_at, observation_id = observation_order
    added_columns = [name for name in observations.columns if name != join_key]
    # Time and id come first, so the maximum struct is the latest observation.
    observation = F.struct(
        *observation_order, *(n for n in added_columns if n not in observation_order)
    )
    unioned = df.withColumn("_is_row", F.lit(True)).unionByName(
        observations.dropna(subset=[join_key, observed_at]).select(
            join_key,
            F.col(observed_at).alias(row_time),
            F.lit(False).alias("_is_row"),
            F.col(observation_id).alias("_observation_id"),
            observation.alias("_seen"),
        ),
        allowMissingColumns=True,
    )
    series = group_series(
        unioned, [row_time, "_is_row", "_observation_id", row_id], [join_key]
    )

    # Left-side rows add nothing to a summary, but every (block, key) group needs one even without
    # observations, so deduplicate those rows instead of filtering them out.
    deduplicated = replace(
        series, rows=series.rows.select(BLOCK, join_key, "_seen").distinct()
    )
    candidates = series.carrying(
        {"_in_block": F.last("_seen", ignorenulls=True).over(series.so_far())},
        deduplicated.pieces(F.max("_seen").alias("_seen")),
        {"_before_block": F.max("_seen").over(series.earlier_pieces())},
    )

    match = F.col("_match")
    within_tolerance = match[observed_at] >= F.col(row_time) - tolerance
    return (
        candidates.withColumn("_match", F.coalesce("_in_block", "_before_block"))
        .filter("_is_row")
        .select(
            *df.columns,
            *(
                F.when(within_tolerance, match[name]).alias(name)
                for name in added_columns
            )
        )
    )
