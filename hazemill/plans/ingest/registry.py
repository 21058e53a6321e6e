"""Join readings to the station registry. IDs must match exactly, including case and whitespace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.operators.joins import join_lookup
from hazemill.plans.exploration.totals import row_count


def with_registry(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's name, state, status and a ``matched`` flag, and fill in a missing city."""
    registry = stations.select(
        "stationid",
        "stationname",
        F.col("city").alias("listed_city"),
        "state",
        "status",
        F.lit(True).alias("matched"),
    )
    return (
        join_lookup(readings, registry, ["stationid"])
        .withColumn("city", F.coalesce("city", "listed_city"))
        .fillna(False, ["matched"])
        .drop("listed_city")
    )


def match_counts(subtotals: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize registry coverage of readings and IDs, and stations with no data, in one row."""
    station_counts = subtotals.groupBy("stationid").agg(row_count().alias("rows"))
    registry = stations.select("stationid", "stationname", F.lit(True).alias("listed"))
    has_readings, is_registered, has_id = (
        F.isnotnull(c) for c in ("rows", "listed", "stationid")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return station_counts.join(registry, "stationid", "full").agg(
        count_rows_where(has_readings).alias("total_rows"),
        count_rows_where(is_registered).alias("matched_rows"),
        count_rows_where(~has_id).alias("null_id_rows"),
        F.count_distinct(F.when(has_readings, F.col("stationname"))).alias(
            "station_names"
        ),
        F.count_if(has_id & ~is_registered).alias("unlisted_ids"),
        F.count_if(~has_readings).alias("silent_stations"),
    )
