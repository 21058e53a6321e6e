"""Tests for readers, versioned tables and incremental load jobs."""

import os
from datetime import date
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hazemill.plans.calibration import bias, incremental
from hazemill.plans.calibration.queries import refresh_bias_after_load
from hazemill.plans.ingest import legacy, loads
from hazemill.session import MAX_GROUP_ROWS
from hazemill.sources import files, versioned
from hazemill.sources.scratch import job_scratch, spool
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import read_readings, read_registry, read_table
from hazemill.sources.versioned import (
    LoadId,
    VersionedTable,
    latest_version,
    read_version,
)
from tests.comparing import assert_tables_equal
from tests.tables import at, append_table_file, create_df, make_reading_rows, values


def test_read_readings_normalizes_external_schema(spark, tmp_path, caplog):
    schema = "Timestamp string, `PM2.5` string, `Wind Gust` int"
    rows = [
        ("2024-03-09 01:00:00", "12.5", 3),
        ("2024-03-09", "abc", 4),
        ("never", "1", 5),
    ]
    create_df(spark, schema, rows).write.parquet(f"{tmp_path}/table")
    readings = read_readings(spark, f"{tmp_path}/table")
    actual = values(readings, "timestamp", "pm2_5", "stationid", "wind_gust")
    assert actual == [(at(0), None, None, 4), (at(1), 12.5, None, 3)]
    assert len(set(values(readings, "reading_id"))) == 2
    assert "Leaving out 1 rows" in caplog.text


def test_imports_pandas_tables_without_losing_rows(spark, tmp_path):
    times = pd.to_datetime(
        ["2024-03-10 02:30:00.000001999", "1969-12-31 23:59:59.999999001"]
    )
    tables = {
        "plain": {"timestamp": times, "pm2.5": [1.0, 2.0], "seen": times, "rh": [1, 2]},
        "zoned": {"timestamp": times[:1].tz_localize("Asia/Kolkata"), "pm2_5": [3.0]},
        "text": {"timestamp": ["not recorded"], "pm2.5": ["4"], "rh": ["damp"]},
    }
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(tmp_path / f"{name} table.parquet")
    paths = [f"{tmp_path}/{name} table.parquet" for name in tables]
    df = legacy.import_tables(
        spark, paths, f"{tmp_path}/combined", f"{tmp_path}/quarantine"
    )
    assert values(df.selectExpr("pm2_5", "string(timestamp)", "status")) == [
        (1, "2024-03-10 02:30:00.000001", "ok"),
        (2, "1969-12-31 23:59:59.999999", "ok"),
        (3, "2024-03-09 21:00:00.000001", "ok"),
        (4, None, "bad_time"),
    ]
    assert dict(df.dtypes)["seen"] == "timestamp_ntz"
    assert values(spark.read.parquet(f"{tmp_path}/quarantine"), "raw_time") == [
        "not recorded"
    ]
    assert (
        bias.correct_table(
            spark, paths[0], f"{tmp_path}/out", f"{tmp_path}/bias"
        ).count()
        == 2
    )


def test_job_scratch_cleans_up_only_its_own_spools(spark):
    outer_df = spool(spark.range(3))
    with job_scratch():
        path, *_ = spool(spark.range(3)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path) and outer_df.count() == 3


def test_partitioned_spool_is_compact_and_avoids_sort(spark, tmp_path, monkeypatch):
    def get_size_bytes(stored_df):
        return sum(
            os.path.getsize(urlparse(uri).path) for uri in stored_df.inputFiles()
        )

    def write_plan_has_sort():
        insert_sql = "INSERT INTO spooled_parts SELECT id, id % 3 FROM range(9)"
        return "Sort" in spark.sql(f"EXPLAIN {insert_sql}").first()[0]

    def spy_parquet(writer, *args, **kwargs):
        sort_flags.append(write_plan_has_sort())
        original_parquet(writer, *args, **kwargs)

    df = spark.range(60_000, numPartitions=1).selectExpr(
        "pmod(hash(id), 200) / 7 AS pm2_5", "int(id % 3) AS part"
    )
    unpartitioned_df = write_table(df, f"{tmp_path}/whole")
    original_parquet = DataFrameWriter.parquet
    sort_flags = []
    df.limit(3).write.parquet(f"{tmp_path}/parts", partitionBy="part")
    spark.read.parquet(f"{tmp_path}/parts").createOrReplaceTempView("spooled_parts")
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    partitioned_df = spool(df, partition_by="part")
    assert sort_flags == [False] and write_plan_has_sort()
    assert get_size_bytes(partitioned_df) < 1.2 * get_size_bytes(unpartitioned_df)
    assert_tables_equal(partitioned_df, df)


def test_spool_preserves_rows_when_partitions_exceed_open_file_limit(spark):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", "nullif(id % 40, 7) AS part"
    )
    assert_tables_equal(spool(df, partition_by="part"), df)


def test_read_readings_reports_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="reading table"):
        read_readings(spark, f"{tmp_path}/table")
    create_df(spark, "timestamp timestamp_ntz", [(at(0),)]).write.parquet(
        f"{tmp_path}/table"
    )
    with pytest.raises(ValueError, match="no pm2_5 column"):
        read_readings(spark, f"{tmp_path}/table")


def test_read_registry_accepts_csv_with_case_insensitive_headers(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text('StationId,StationName,CITY,Status\nA1,"Mill, ""old""",Hill,\n')
    actual = values(read_registry(spark, str(path)))
    assert actual == [("A1", 'Mill, "old"', "Hill", None, None, None, None)]


def test_write_table_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path
):
    for row_count in (3, 2):
        assert (
            write_table(spark.range(row_count), f"{tmp_path}/out").count() == row_count
        )
    (tmp_path / "notes.txt").write_text("keep")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="other files"):
            write_table(spark.range(1), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(spark, f"{tmp_path}/table", ["day"], F.col("day"))
        self.add(table, 0, [(1, 10), (2, 20)])
        return table

    @staticmethod
    def add(table, load_no, rows):
        changes = create_df(table.spark, "day int, total bigint", rows)
        total = F.sum("total").alias("total")
        table.merge(
            LoadId("feed", load_no), changes, lambda df: df.groupBy("day").agg(total)
        )

    def test_merge_writes_only_affected_keys_and_is_idempotent(self, spark, table):
        self.add(table, 1, [(2, 1), (3, 30)])
        self.add(table, 1, [(2, 1), (3, 30)])
        assert values(table.read()) == [(1, 10), (2, 21), (3, 30)]
        assert values(read_version(spark, table.path, 1)) == [(1, 10), (2, 20)]
        assert latest_version(spark, table.path) == 2
        assert values(
            spark.read.parquet(f"{table.path}/data/_folder=v*02-*"), "day"
        ) == [2, 3]

    def test_compaction_limits_manifest_entries_and_data_directories(
        self, spark, table, tmp_path
    ):
        append_only_table = VersionedTable(
            spark, f"{tmp_path}/ledger", keeps_history=False
        )
        deleted_keys = create_df(spark, "day int", [(1,)])
        table.upsert(LoadId("fix"), table.read().limit(0), removed=deleted_keys)
        for load_no in range(1, 18):
            table.upsert(
                LoadId("feed", load_no),
                create_df(spark, "day int, total bigint", [(2, load_no)]),
            )
            append_only_table.upsert(
                LoadId("feed", load_no), spark.range(load_no, load_no + 1)
            )
        assert values(table.read()) == [(2, 17)] and values(
            append_only_table.read()
        ) == list(range(1, 18))
        assert values(read_version(spark, table.path, 5)) == [(2, 3)]
        assert (
            len(
                files.read_json(spark, f"{table.path}/versions/00000019.json")[
                    "folders"
                ]
            )
            == 5
        )
        assert len(files.list_names(spark, f"{append_only_table.path}/data")) == 3

    def test_replay_reads_same_snapshot_as_first_attempt(self, table):
        self.add(table, 1, [(2, 1)])
        assert values(table.before(LoadId("feed", 1), {2}, "total bigint")) == [20]

    def test_interrupted_load_is_not_committed(self, table, monkeypatch):
        def interrupt(*_):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "rename", interrupt)
            self.add(table, 1, [(2, 1)])
        assert values(table.read()) == [(1, 10), (2, 20)]
        self.add(table, 1, [(2, 1)])
        assert values(table.read()) == [(1, 10), (2, 21)]


@pytest.mark.parametrize(("size", "is_sorted_again"), [(10, True), (100, False)])
def test_compaction_sorts_only_small_files(
    spark, settings, tmp_path, size, is_sorted_again
):
    settings({MAX_GROUP_ROWS: "40", "spark.sql.files.minPartitionNum": "1"})
    table = VersionedTable(spark, str(tmp_path), period=F.col("id"))
    for load_no in range(8):
        table.upsert(LoadId("feed", load_no), spark.range(size, 0, -1, numPartitions=1))
    (compacted_dir,) = files.read_json(spark, f"{tmp_path}/versions/00000008.json")[
        "folders"
    ]
    stored_ids = pd.read_parquet(
        f"{tmp_path}/data/_folder={compacted_dir}", columns=["id"]
    )["id"].tolist()
    concatenated_ids = [*range(1, size + 1)] * 8
    assert stored_ids == (
        sorted(concatenated_ids) if is_sorted_again else concatenated_ids
    )


def test_backfill_resumes_and_upsert_replaces_entire_row(spark, tmp_path):
    rows = make_reading_rows(
        (None, "X", at(0), 5), ("B", "X", at(30), 7), (None, "X", at(0), None)
    )
    for row, load_date in zip(
        rows, (date(2024, 3, 10), date(2024, 4, 2), date(2024, 4, 9)), strict=True
    ):
        row["loaded_on"] = load_date
    for source_rows in (rows[:2], rows, rows):
        current = loads.backfill(
            create_df(spark, "readings", source_rows), str(tmp_path)
        )
    assert values(current, "reading_id", "pm2_5", "first_loaded_on", "deliveries") == [
        (1, 7, date(2024, 4, 2), 1),
        (2, None, date(2024, 3, 10), 2),
    ]
    assert latest_version(spark, str(tmp_path)) == 3
    assert values(read_version(spark, str(tmp_path), 1), "pm2_5") == [5]


def test_late_arriving_reading_updates_bias_of_neighboring_stations(spark, tmp_path):
    initial_rows = [("A", "X", at(0), 10), ("B", "X", at(1), 20), ("D", "Y", at(2), 5)]
    readings = create_df(
        spark, "readings", make_reading_rows(*initial_rows, ("C", "X", at(3), 60))
    )
    before = incremental.publish_bias(readings.where("stationid != 'C'"), str(tmp_path))
    for _ in range(2):
        late_df = readings.where("stationid = 'C'")
        after = incremental.refresh_bias(
            readings, late_df, str(tmp_path), LoadId("late")
        )
    assert values(before, "stationid", bias.BIAS_COLUMN) == [
        ("A", -5),
        ("B", 5),
        ("D", 0),
    ]
    assert_tables_equal(after, bias.station_bias(readings))
    assert latest_version(spark, f"{tmp_path}/station_bias") == 2


def test_day_loaded_in_two_batches_matches_single_load(spark, tmp_path):
    rows = make_reading_rows(
        ("A", "X", at(0), 10), ("B", "X", at(1), 12), ("C", "Y", at(2), 5)
    )
    rows[2]["loaded_on"] = date(2023, 1, 1)
    for batch in (rows[:1], rows[1:2], rows[2:]):
        folder = append_table_file(tmp_path, "readings", batch)
        bias_changes = refresh_bias_after_load(spark, folder, f"{tmp_path}/bias")
        current = loads.backfill(
            read_table(spark, folder, "readings"), f"{tmp_path}/table"
        )
    assert values(current, "stationid", "deliveries") == [("A", 1), ("B", 1), ("C", 1)]
    assert values(bias_changes) == [
        ("A", None, -1, 1),
        ("B", None, 1, 1),
        ("C", 0, 0, 0),
    ]


def test_backfill_completes_interrupted_load_before_newer_rows(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    rows = make_reading_rows(("A", "X", at(0), 10), ("A", "X", at(0), 12))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "apply_load", interrupt)
        loads.backfill(create_df(spark, "readings", rows[:1]), str(tmp_path))
    current = loads.backfill(create_df(spark, "readings", rows), str(tmp_path))
    assert values(current, "pm2_5", "deliveries") == [(12, 2)]


def test_loads_shuffle_only_rows_with_duplicate_keys(
    spark, settings, tmp_path, monkeypatch
):
    readings = spark.range(900).selectExpr(
        "id AS reading_id",
        "'feed' AS source",
        "IF(id % 2 = 0, 'A', NULL) AS stationid",
        "IF(id % 2 = 0, NULL, 'A') AS city",
        "timestamp_ntz'2024-01-01' + INTERVAL 1 MINUTE * IF(id % 100 < 2, 0, id) AS timestamp",
        "double(id) AS pm2_5",
        "add_months(date'2024-01-01', int(id DIV 300) * 3) AS loaded_on",
    )
    expected = loads.backfill(readings, f"{tmp_path}/plain").toArrow()
    shuffled_counts = []

    def spy_on(transform):
        def wrapper(df, *args, **kwargs):
            shuffled_counts.append(df.count())
            return transform(df, *args, **kwargs)

        return wrapper

    settings({MAX_GROUP_ROWS: "40"})
    monkeypatch.setattr(versioned, "first_per_key", spy_on(versioned.first_per_key))
    monkeypatch.setattr(loads, "_latest_delivery", spy_on(loads._latest_delivery))
    actual = loads.backfill(readings, f"{tmp_path}/long")
    assert_tables_equal(actual, expected)
    assert values(actual.where("deliveries > 1"), "reading_id", "deliveries") == [
        (800, 9),
        (801, 9),
    ]
    assert max(shuffled_counts) <= 8
