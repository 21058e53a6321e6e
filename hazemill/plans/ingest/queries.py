"""Ingest queries over a folder of tables. Raw CSV jobs take the raw folder instead."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators.series import with_row_number
from hazemill.plans.exploration.totals import compute_subtotals
from hazemill.plans.ingest import combine, loads, payloads, registry
from hazemill.schema import READING_ORDER, TARGET
from hazemill.sources.scratch import new_scratch_path
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import read_registry, read_table, read_tables, table_path


def export_timeline(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all reading timestamps as sorted CSV and return them with sequence numbers."""
    timestamps = read_table(spark, folder, "readings").select(*READING_ORDER)
    combine.write_timeline(
        timestamps, ["reading_id"], output or new_scratch_path(spark, "timeline")
    )
    return with_row_number(timestamps, READING_ORDER, "seq").select("seq", "timestamp")


def upsert_late_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the readings into a versioned table, one load per arrival quarter."""
    readings = read_table(spark, folder, "readings")
    snapshot = loads.backfill(
        readings, output or new_scratch_path(spark, "reading-versions")
    )
    return snapshot.select(
        "reading_id",
        *loads.READING_KEY,
        TARGET,
        "loaded_on",
        "first_loaded_on",
        "deliveries"
    )


def standardize_sensor_units(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the raw device payloads as one measurement per row, in UTC and µg/m³."""
    messages, sensors, unit_factors = read_tables(
        spark, folder, "mqtt_messages", "sensors", "unit_factors"
    )
    df = payloads.measurements(
        messages, sensors, payloads.build_unit_factor_map(unit_factors)
    )
    return write_table(df, output or new_scratch_path(spark, "measurements"))


def enrich_with_stations(
    spark: SparkSession, folder: str, registry_path: str | None = None
) -> DataFrame:
    """Enrich readings with station name, city, state and status. The registry may be a CSV file."""
    stations = read_registry(spark, registry_path or table_path(folder, "stations"))
    return registry.with_registry(
        read_table(spark, folder, "readings"), stations
    ).select(
        "reading_id",
        "timestamp",
        "stationid",
        "stationname",
        "city",
        "state",
        "status",
        "matched",
    )


def registry_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return match counts between the readings and the station registry."""
    readings, stations = read_tables(spark, folder, "readings", "stations")
    return registry.match_counts(compute_subtotals(readings, ["stationid"]), stations)
