"""The jobs on a folder of raw CSV files."""

import csv
import io
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from hazemill.plans.ingest import audit, combine, metadata, refresh
from hazemill.sources import files, raw_lines
from hazemill.sources.raw_csv import RawFormat, read_raw_files
from hazemill.sources.raw_lines import join_quoted_lines
from hazemill.streaming.raw_files import ingest_files, read_combined
from hazemill.streaming.runner import Run
from tests.tables import read_csv_rows, values

# These files, with their broken lines, are made up for the tests.
FILES = {
    "field log+1.csv": [
        "﻿ Date , Time ,StationId,City, PM2.5 ,AQI Bucket,Operator Note",
        '2024-01-02,03:04,A," Port, North ", 12.5 ,Good,"said ""fine"", left"',
        "2024-01-02,03:04:00,B,Hill,abc",
        '2024-01-02,03:04,A," Port, North ",99',
        "",
        "2024-01-02,,A,Hill,1",
        "2024-02-30,10:00,A,Hill,1",
        '2024-01-03,00:00,,,"1,204.5",,,surplus,fields',
    ],
    "logger.dump.csv": [
        "timestamp,pm2_5,PM2.5,source",
        "2024-01-01T05:06:07,1e1,77,other",
    ],
    "days.csv": ["DATE,Timestamp,City,PM10", "2024-01-05,2020-01-01 00:00,Hill,40"],
    "hours.csv": ["Date,Datetime,PM2.5", "2020-01-01,2024-01-04 07:00,inf"],
    "empty.csv": ["Datetime,PM2.5"],
    "site list.csv": [
        'Station Id,"Name, long",Time',
        'A,"Mill, ""old""",1,surplus',
        "",
        "B",
    ],
    "notes.txt": ["Date,Remark", "2024-01-01,ignored"],
}


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\r\n".join(lines) + "\n")
    return str(folder)


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw"), FILES)


@pytest.fixture(scope="module")
def raw(spark, raw_folder):
    return read_raw_files(spark, raw_folder)


def test_prepare_writes_the_table_and_its_by_products(spark, raw_folder, tmp_path):
    combined = combine.prepare(
        spark, raw_folder, f"{tmp_path}/processed", str(tmp_path)
    )

    assert values(combined, "timestamp", "source", "stationid", "city", "pm2_5") == [
        (datetime(2024, 1, 1, 5, 6, 7), "logger.dump", None, None, 10),
        (datetime(2024, 1, 2, 3, 4), "field log+1", "A", " Port, North ", 12.5),
        (datetime(2024, 1, 3), "field log+1", None, None, None),
        (datetime(2024, 1, 4, 7), "hours", None, None, None),
        (datetime(2024, 1, 5), "days", None, "Hill", None),
    ]
    assert values(combined, "operator_note")[-1] == 'said "fine", left'
    assert values(combined, "raw_source")[-1] == "other"

    timeline = [row["timestamp"] for row in read_csv_rows(tmp_path / "timeline.csv")]
    assert timeline == [str(time) for time in values(combined, "timestamp")]
    summary = {
        row["statistic"]: row for row in read_csv_rows(tmp_path / "summary_stats.csv")
    }
    assert list(summary) == ["count", "mean", "min", "25%", "50%", "75%", "max", "std"]
    assert (summary["count"]["pm2_5"], summary["mean"]["pm2_5"]) == ("2", "11.25")
    assert (summary["50%"]["timestamp"], summary["std"]["timestamp"]) == (
        "2024-01-03 00:00:00",
        "",
    )
    assert read_csv_rows(tmp_path / "metadata" / "site list_metadata.csv") == [
        {"station_id": "A", "name,_long": 'Mill, "old"', "time": "1"},
        {"station_id": "B", "name,_long": "", "time": ""},
    ]


def test_keeping_sites_drops_only_true_repeats(raw):
    rows = combine.combine_readings(raw, combine.SITE_DEDUP_KEY).filter(
        "source = 'field log+1'"
    )
    found = values(rows, "line_no", "stationid", "copies")
    assert found == [(2, "A", 2), (3, "B", 1), (8, None, 1)]


def test_every_dropped_line_has_a_reason(raw, tmp_path):
    dropped = audit.quarantine_dropped_lines(raw, f"{tmp_path}/dropped")
    assert values(dropped, "line_no", "reason", "kept_line_no") == [
        (3, "other_site", 2),
        (4, "repeat", 2),
        (5, "blank", None),
        (6, "bad_time", None),
        (7, "bad_time", None),
    ]


def test_catalog_lists_every_csv_file(raw, tmp_path):
    catalog = audit.write_catalog(raw, f"{tmp_path}/catalog")
    assert values(
        catalog, "file_name", "time_layout", "data_lines", "timed_lines", "has_pm25"
    ) == [
        ("days.csv", "date", 1, 1, False),
        ("empty.csv", "datetime", 0, 0, True),
        ("field log+1.csv", "date_time", 6, 4, True),
        ("hours.csv", "datetime", 1, 1, True),
        ("logger.dump.csv", "timestamp", 1, 1, True),
        ("site list.csv", "none", 2, 0, False),
    ]


def test_metadata_fields_follow_the_header(raw):
    found = values(
        metadata.extract_metadata_fields(raw), "line_no", "column_no", "field_value"
    )
    assert found[:4] == [(2, 1, "A"), (2, 2, 'Mill, "old"'), (2, 3, "1"), (4, 1, "B")]
    assert found[4:] == [(4, 2, None), (4, 3, None)]


def test_awkward_fields_read_as_pythons_csv_module_reads_them(spark, tmp_path):
    lines = ["a,b", "#x,y", "  ", ",", '"",""""', r'"c:\",d\,e', '5" pipe,é', "\tx, y "]
    lines.append("long" * 20_000)
    raw = read_raw_files(spark, write_files(tmp_path, {"100% a=b.csv": lines}))
    found = values(
        metadata.extract_metadata_fields(raw),
        "stem",
        "line_no",
        "column_no",
        "field_value",
    )
    assert found == [
        ("100% a=b", number, place, field or None)
        for number, fields in enumerate(csv.reader(lines[1:]), start=2)
        for place, field in enumerate([*fields, ""][:2], start=1)
    ]


def test_a_pattern_reads_times_that_are_not_iso(spark, tmp_path):
    lines = [
        "Date,Time",
        "10/03/2024,02.30.00",
        "2024-03-11,04:00",
        "31/02/2024,01.00.00",
        "x,y",
    ]
    folder = write_files(tmp_path, {"a.csv": lines, "b.csv": ["Date", "12.03.2024"]})
    raw = read_raw_files(
        spark, folder, RawFormat(["dd/MM/yyyy HH.mm.ss", "dd.MM.yyyy"])
    )
    times = [datetime(2024, 3, *time) for time in ((10, 2, 30), (11, 4), (12,))]
    assert values(raw.records({}), "timestamp") == [None, None, *times]


def test_quoted_line_breaks_are_read_as_pythons_csv_module_reads_them(
    spark, any_limits, tmp_path
):
    records = [
        '1,"a\nb"',
        '5" pipe,"\n\n""x"",\n"',
        '"p\nq","r\ns"',
        "2,plain",
        '"",""""',
    ]
    text = "\n".join(['"first\nname",b', *records * 20])
    form = RawFormat(quoted_line_breaks=True)
    raw = read_raw_files(spark, write_files(tmp_path, {"a.csv": [text]}), form)
    found = values(
        metadata.extract_metadata_fields(raw), "line_no", "column_no", "field_value"
    )
    expected = [
        field or None
        for row in list(csv.reader(io.StringIO(text)))[1:]
        for field in row
    ]
    assert [value for *_, value in found] == expected


def test_joining_quoted_lines_reads_each_line_once(spark, any_limits):
    reads = spark.sparkContext.accumulator(0)

    def line(number):
        reads.add(1)
        return "a.csv", number, '1,"open' if number % 2 else 'closed"'

    numbered = spark.sparkContext.parallelize(range(1, 101), 2).map(line)
    records = join_quoted_lines(
        numbered.toDF("file_name string, line_no bigint, line string")
    )
    expected = [(number, '1,"open\nclosed"') for number in range(1, 101, 2)]
    assert values(records, "line_no", "line") == expected
    assert reads.value == 100


def test_only_records_at_the_edge_of_a_batch_are_shuffled(spark, settings, monkeypatch):
    kinds = [
        '1,"a\nb"',
        '5" pipe,"\n\n""x"",\n"',
        '"p\nq","r\ns"',
        "2,plain",
        '"",""""',
        '"\n"',
    ]
    draw, lines, expected = random.Random(3), [], []
    for name in ("a.csv", "b.csv"):
        number = 1
        for record in draw.choices(kinds, k=400):
            expected.append((name, number, record))
            lines += [(name, *line) for line in enumerate(record.split("\n"), number)]
            number = lines[-1][1] + 1
    group_series = raw_lines.group_series
    shuffled = []

    def counted(rows, *more):
        shuffled.append(rows.count())
        return group_series(rows, *more)

    monkeypatch.setattr(raw_lines, "group_series", counted)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "53"})
    numbered = spark.sparkContext.parallelize(lines, 7)
    records = join_quoted_lines(
        numbered.toDF("file_name string, line_no bigint, line string")
    )
    assert values(records) == expected
    assert 0 < sum(shuffled) < len(lines) / 10


def test_the_files_of_all_partitions_are_listed_and_renamed(spark, tmp_path):
    names = ["a b+c.csv", "d=1%.csv", "line\nbreak.csv"]
    folder = f"{tmp_path}/parts"
    assert files.list_partition_files(spark, folder, "name") == {}
    rows = spark.createDataFrame(
        [(name, name) for name in names], "name string, line string"
    )
    rows.write.partitionBy("name").text(folder)
    paths = {
        name: path
        for name, (path,) in files.list_partition_files(spark, folder, "name").items()
    }
    files.rename_into(spark, paths, str(tmp_path))
    assert [(tmp_path / name).read_text() for name in names] == [
        f"{name}\n" for name in names
    ]
    with pytest.raises(FileExistsError):
        files.rename_into(spark, {names[0]: f"{tmp_path}/{names[1]}"}, str(tmp_path))


def test_a_quote_that_never_closes_is_reported(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": ["Date,Note", '2024-01-01,"open', "2024-01-02,x"]}
    )
    with pytest.raises(ValueError, match="line 2 of a.csv is not closed"):
        read_raw_files(spark, folder, RawFormat(quoted_line_breaks=True))


def test_a_crash_that_leaves_empty_files_is_mended_by_the_replay(
    spark, tmp_path, monkeypatch
):
    folder = write_files(tmp_path / "raw", {"a.csv": ["Date,RH", "2024-01-01,10"]})
    live = tmp_path / "live"
    run = Run(f"{tmp_path}/restart")

    def crash(*_):
        for path in filter(Path.is_file, live.rglob("*")):
            path.write_bytes(b"")
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr("hazemill.streaming.raw_files.write_metadata", crash)
        ingest_files(spark, folder, str(live), run)
    ingest_files(spark, folder, str(live), run)
    assert values(read_combined(spark, str(live)), "source", "rh") == [("a", 10.0)]


def test_lines_are_numbered_across_splits_and_parts(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    lines = ["Number", *map(str, range(2, 301))]
    write_files(tmp_path, {"whole.csv": lines})
    write_files(tmp_path / "parted.csv", {"part-0": lines[:120], "part-1": lines[120:]})
    found = values(read_raw_files(spark, str(tmp_path)).lines)
    numbered = list(enumerate(lines, start=1))
    assert found == [
        (name, *line) for name in ("parted.csv", "whole.csv") for line in numbered
    ]


def test_each_part_of_a_long_metadata_file_has_the_header(
    spark, tight_limits, tmp_path
):
    folder = write_files(
        tmp_path / "raw", {"sites.csv": ["Site No", *map(str, range(500))]}
    )
    metadata.write_metadata(read_raw_files(spark, folder), f"{tmp_path}/out")
    rows = read_csv_rows(tmp_path / "out" / "sites_metadata.csv")
    assert sorted(int(row["site_no"]) for row in rows) == list(range(500))


def test_prepare_needs_a_folder_with_a_timed_file(spark, tmp_path):
    outputs = f"{tmp_path}/processed", f"{tmp_path}/interim"
    with pytest.raises(FileNotFoundError, match="raw folder"):
        combine.prepare(spark, f"{tmp_path}/raw", *outputs)
    with pytest.raises(ValueError, match="No CSV file"):
        combine.prepare(
            spark, write_files(tmp_path / "raw", {"a.csv": ["Time,x"]}), *outputs
        )


def test_refresh_redoes_only_what_is_unfinished_or_out_of_date(
    spark, tmp_path, monkeypatch
):
    folder = write_files(
        tmp_path / "raw", {"logger.dump.csv": FILES["logger.dump.csv"]}
    )
    stages, stops = [], [InterruptedError()]

    def watched(stage):
        def run(*arguments):
            stages.append(stage.__name__)
            stage(*arguments)
            if stage.__name__ == "correct_table" and stops:
                raise stops.pop()

        monkeypatch.setattr(refresh, stage.__name__, run)

    def stages_and_rows():
        stages.clear()
        corrected = refresh.refresh_corrected(
            spark, folder, str(tmp_path), f"{tmp_path}/interim"
        )
        return stages, corrected.count()

    watched(refresh.prepare)
    watched(refresh.correct_table)
    with pytest.raises(InterruptedError):
        stages_and_rows()
    assert stages_and_rows() == (["correct_table"], 1)
    assert stages_and_rows() == ([], 1)
    next((tmp_path / "corrected.parquet").glob("part-*")).write_bytes(b"half")
    assert stages_and_rows() == (["correct_table"], 1)
    write_files(tmp_path / "raw", {"_days.csv": FILES["days.csv"]})
    assert stages_and_rows() == (["prepare", "correct_table"], 2)


def test_landed_files_are_loaded_exactly_once(spark, tmp_path):
    for delivery in (
        [],
        ["site list.csv", "notes.txt"],
        ["field log+1.csv", "days.csv"],
        [],
    ):
        landing = write_files(
            tmp_path / "landing", {name: FILES[name] for name in delivery}
        )
        days = ingest_files(
            spark, landing, f"{tmp_path}/out", Run(f"{tmp_path}/restart")
        )
    assert values(days, "date", "stationid", "row_count", "pm2_5") == [
        (date(2024, 1, 2), "A", 1, 12.5),
        (date(2024, 1, 2), "B", 1, None),
        (date(2024, 1, 3), "unknown", 1, None),
        (date(2024, 1, 5), "unknown", 1, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/combined").count() == 4
    assert len(list(tmp_path.glob("out/metadata/*/site list_metadata.csv"))) == 1
