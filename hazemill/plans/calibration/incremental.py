"""Incremental updates to the published bias table for new and late-arriving readings.

Error sums per station, city and day are stored alongside the table. A load affects only the
medians of the city-days it contains, so only those sums are recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators.joins import join_lookup
from hazemill.plans.calibration.bias import (
    BIAS_COLUMN,
    CITY_DAY_KEYS,
    daily_errors,
    with_grouping_keys,
    aggregate_daily_errors,
)
from hazemill.schema import TARGET
from hazemill.sources.scratch import job_scratch, materialize, spool
from hazemill.sources.versioned import LoadId, VersionedTable


def identify_load(*dfs: DataFrame) -> LoadId:
    """Build a load ID from row counts and checksums, so only identical loads are skipped."""
    row_hash = F.xxhash64("reading_id", "stationid", "city", "timestamp", TARGET)
    fingerprints = (df.agg(F.count("*"), F.bit_xor(row_hash)).first() for df in dfs)
    return LoadId(" ".join(f"{count}:{digest}" for count, digest in fingerprints))


def publish_bias(readings: DataFrame, path: str) -> DataFrame:
    """Publish and return a full rebuild of the bias table, skipping already applied loads."""
    load = identify_load(readings)
    table = _daily_errors_table(readings, path)
    if not table.has(load):
        table.overwrite(load, daily_errors(with_grouping_keys(readings)))
    return _publish_station_bias(table, path, load)


@job_scratch()
def refresh_bias(
    readings: DataFrame, arrived: DataFrame, path: str, load: LoadId
) -> DataFrame:
    """Update the bias table for the new rows in ``arrived``, which ``readings`` must include."""
    table = _daily_errors_table(readings, path)
    if not table.has(load):
        affected_keys = materialize(
            with_grouping_keys(arrived).select(CITY_DAY_KEYS).distinct()
        )
        df = with_grouping_keys(
            _filter_to_date_range(readings, table.periods_of(affected_keys))
        )
        df = join_lookup(
            df.select("stationid", *CITY_DAY_KEYS, TARGET),
            affected_keys,
            CITY_DAY_KEYS,
            "semi",
        )
        table.upsert(load, daily_errors(spool(df)))
    return _publish_station_bias(table, path, load)


def compare_bias_versions(
    before: DataFrame, after: DataFrame, arrived: DataFrame
) -> DataFrame:
    """Return each station's bias before and after a load, with its count of new rows."""
    counts = (
        with_grouping_keys(arrived)
        .groupBy("stationid")
        .agg(F.count("*").alias("new_rows"))
    )
    return (
        after.select("stationid", F.col(BIAS_COLUMN).alias("bias_after"))
        .join(
            before.select("stationid", F.col(BIAS_COLUMN).alias("bias_before")),
            "stationid",
            "left",
        )
        .join(counts, "stationid", "left")
        .fillna(0, ["new_rows"])
        .select("stationid", "bias_before", "bias_after", "new_rows")
    )


def _daily_errors_table(readings: DataFrame, path: str) -> VersionedTable:
    key_columns = ["stationid", *CITY_DAY_KEYS]
    epoch_day = F.unix_date("date")
    return VersionedTable(
        readings.sparkSession, f"{path}/daily_errors", key_columns, epoch_day
    )


def _filter_to_date_range(readings: DataFrame, epoch_days: set[int]) -> DataFrame:
    """Filter readings to the range of ``epoch_days`` with a predicate that can be pushed down."""
    start, end = (
        F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz")
        for day in (min(epoch_days, default=0), max(epoch_days, default=-1) + 1)
    )
    return readings.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))


def _publish_station_bias(
    errors_table: VersionedTable, path: str, load: LoadId
) -> DataFrame:
    """Rebuild the full bias table from daily errors, since a load changes most cities' medians."""
    bias_table = VersionedTable(errors_table.spark, f"{path}/station_bias")
    bias_table.overwrite(load, aggregate_daily_errors(errors_table.after(load)))
    return bias_table.after(load)
