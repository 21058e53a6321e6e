"""Graph edges between nearby stations with correlated hourly PM2.5."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import to_calendar_date
from hazemill.functions.stats import pearson
from hazemill.operators.joins import join_lookup
from hazemill.operators.nearest import radius_join
from hazemill.plans.graph.spatial import located
from hazemill.schema import TARGET
from hazemill.session import max_group_rows
from hazemill.sources.scratch import materialize


def correlation_edges(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = 100.0,
    min_hours: int = 48,
    min_correlation: float = 0.6,
) -> DataFrame:
    """Return station pairs (``src < dst``) that meet the radius, overlap and correlation limits.

    Candidate pairs come from a spatial join rather than a self-join on the hour. Hourly values are
    joined as daily arrays and exploded only after the shuffle.
    """
    daily = materialize(_build_daily_vectors(readings))
    hour_counts = daily.groupBy("stationid").agg(F.sum("hours").alias("hours"))
    eligible = stations.join(
        hour_counts.filter(F.col("hours") >= min_hours), "stationid", "semi"
    )
    eligible = materialize(eligible.select("stationid", "latitude", "longitude"))
    origins, targets = (located(eligible, "stationid", role) for role in ("src", "dst"))
    pairs = materialize(radius_join(origins, targets, radius_km).filter("src < dst"))

    def get_vectors(role: str) -> DataFrame:
        return daily.select("stationid", "date", "means").toDF(
            role, "date", f"{role}_pm25"
        )

    # Salt the join to avoid skew on high-degree stations; the pair count sets the number of salts.
    num_salts = F.ceil(F.count("*") / max_group_rows(readings.sparkSession)).alias(
        "tasks"
    )
    fanout = materialize(pairs.groupBy("dst").agg(num_salts))
    salted = join_lookup(pairs, fanout, ["dst"]).withColumn(
        "task", F.pmod(F.hash("src"), "tasks")
    )
    src_vectors = join_lookup(
        get_vectors("src"), salted.drop("tasks"), ["src"], "inner"
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
    dst_vectors = join_lookup(get_vectors("dst"), fanout, ["dst"], "inner").withColumn(
        "task", salt
    )

    a, b = F.col("src_pm25"), F.col("dst_pm25")
    return (
        src_vectors.join(dst_vectors, ["dst", "date", "task"])
        .select(*pairs.columns, F.inline(F.arrays_zip(a, b)))
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_hours"), pearson(a, b).alias("correlation"))
        .filter(
            (F.col("n_hours") >= min_hours) & (F.col("correlation") >= min_correlation)
        )
    )


def _build_daily_vectors(readings: DataFrame) -> DataFrame:
    """Return the 24 hourly ``means`` and their non-null count, ``hours``, per station and date."""
    means = [F.avg(F.when(F.col("hour") == hour, F.col(TARGET))) for hour in range(24)]
    return (
        readings.dropna(subset=["stationid", TARGET])
        .withColumn("hour", F.hour("timestamp"))
        .groupBy("stationid", to_calendar_date("timestamp").alias("date"))
        .agg(F.array(*means).alias("means"))
        .withColumn("hours", F.size(F.array_compact("means")))
    )
