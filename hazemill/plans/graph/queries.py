"""Graph queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.plans.graph import correlation
from hazemill.plans.hourly import station_hours, with_hour_start
from hazemill.sources.scratch import new_scratch_path, materialize
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import read_table, read_tables


def station_correlation_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the edges between stations within 100 km whose hourly PM2.5 is correlated."""
    edges = correlation.correlation_edges(
        *read_tables(spark, folder, "readings", "stations")
    )
    return write_table(edges, output or new_scratch_path(spark, "correlation-edges"))
