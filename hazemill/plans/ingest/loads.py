"""A versioned reading table in which late and revised rows replace what they correct."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.clock import to_calendar_date
from hazemill.functions.values import quoted
from hazemill.operators.groups import resolve_repeats
from hazemill.sources.scratch import job_scratch, spool
from hazemill.sources.versioned import LoadId, VersionedTable

READING_KEY = ("source", "stationid", "city", "timestamp")

_BACKFILL = "backfill"


def reading_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table at ``path``. Loads scan only the measurement dates they affect."""
    return VersionedTable(
        spark, path, READING_KEY, F.unix_date(to_calendar_date("timestamp"))
    )


def apply_load(
    table: VersionedTable,
    readings: DataFrame,
    load_id: LoadId,
    days: set[int] | None = None,
) -> None:
    """Merge a load into the table as a new version, skipping it if it was already applied."""
    updates = readings.withColumns(
        {"first_loaded_on": F.col("loaded_on"), "deliveries": F.lit(1).cast("bigint")}
    )
    deduplicate = partial(resolve_repeats, keys=READING_KEY, resolve=_latest_delivery)
    table.merge(load_id, updates, deduplicate, days)


@job_scratch()
def backfill(readings: DataFrame, path: str, period: str = "quarter") -> DataFrame:
    """Load readings in order of arrival, one version per week, month, quarter or year.

    A write-ahead ledger records each load's reading IDs before the merge. A rerun first completes
    any interrupted load, then processes only unseen readings, regardless of their dates.
    Returns the latest table version.
    """
    table = reading_table(readings.sparkSession, path)
    ledger = VersionedTable(table.spark, f"{path}/ledger", keeps_history=False)
    last_seq = ledger.last_applied(_BACKFILL) or 0
    if last_seq:
        logged_ids = ledger.read()
        if not table.has(LoadId(_BACKFILL, last_seq)):
            ids = logged_ids.filter(F.col("load") == last_seq)
            apply_load(
                table,
                readings.join(ids, "reading_id", "semi"),
                LoadId(_BACKFILL, last_seq),
            )
        readings = readings.join(logged_ids, "reading_id", "anti")

    # Partition by load once so that each load scans only its own rows.
    loads = spool(
        readings.withColumn("load", F.trunc("loaded_on", period)), partition_by="load"
    )
    schedule = loads.groupBy("load").agg(F.collect_set(table.period)).collect()
    for seq, (start, days) in enumerate(sorted(schedule), last_seq + 1):
        batch = loads.filter(F.col("load") == start).drop("load")
        load_id = LoadId(_BACKFILL, seq)
        ledger.upsert(load_id, batch.select("reading_id", F.lit(seq).alias("load")))
        apply_load(table, batch, load_id, set(days))
    if not (last_seq or schedule):
        apply_load(table, readings, LoadId("start"))
    return table.read()


def _latest_delivery(rows: DataFrame) -> DataFrame:
    """Return the latest row for each key, with the key's first load date and delivery count."""
    aggs = {
        "first_loaded_on": F.min("first_loaded_on"),
        "deliveries": F.sum("deliveries"),
    }
    value_cols = [
        quoted(name) for name in rows.columns if name not in (*READING_KEY, *aggs)
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct("loaded_on", "reading_id"))
    return (
        rows.groupBy(*READING_KEY)
        .agg(
            latest_row.alias("winner"),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        .select(*READING_KEY, "winner.*", *aggs)
        .select(*map(quoted, rows.columns))
    )
