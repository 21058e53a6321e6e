"""Test streaming jobs against out-of-order data, restarts and mid-batch failures."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from hazemill.schema import TABLE_SCHEMAS
from hazemill.sources.tables import read_table, stream_table
from hazemill.sources.versioned import read_version
from hazemill.streaming import forecasts, queries, sql
from hazemill.streaming.runner import Run
from tests.comparing import assert_tables_equal, run_sql
from tests.tables import (
    at,
    append_table_file,
    make_reading_rows,
    read_arrow_table,
    values,
)

SOURCE_TABLES = {
    "stream_ingest_gateway": ["mqtt_messages"],
    "stream_hourly_means": ["sensor_feed"],
    "stream_smoothed_pm25": ["sensor_feed"],
    "stream_latest_sensor_state": ["sensor_feed"],
    "stream_threshold_alerts": ["sensor_feed"],
    "stream_weather_enrichment": ["sensor_feed", "weather_obs"],
}


def copy_tables(source_dir: str, target_dir: Path, without: list[str]) -> str:
    for table_name in set(TABLE_SCHEMAS) - set(without):
        append_table_file(
            target_dir, table_name, read_arrow_table(source_dir, table_name)
        )
    return str(target_dir)


def split_into_thirds(table):
    return [table.take(indices) for indices in np.array_split(np.arange(len(table)), 3)]


def messages(
    pm25_by_hour: dict[int, float], first_id: int, sensor: int = 1
) -> list[dict]:
    common = {"sensor_id": sensor}
    return [
        common
        | {
            "message_id": n,
            "measured_at": at(hour),
            "received_at": at(hour),
            "pm2_5": pm25,
        }
        for n, (hour, pm25) in enumerate(pm25_by_hour.items(), start=first_id)
    ]


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Fail a job once, between writing and committing its second batch, then restart it."""
    each_load = Run.each_load
    pending_errors = [InterruptedError("stopped by the test")]

    def each_load_with_restart(run_config, stream, handler):
        def process_batch_and_fail(batch_df, load):
            handler(batch_df, load)
            if load.number == 1 and pending_errors:
                raise pending_errors.pop()

        try:
            each_load(run_config, stream, process_batch_and_fail)
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            each_load(run_config, stream, handler)

    monkeypatch.setattr(Run, "each_load", each_load_with_restart)
    yield
    assert not pending_errors


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, rough_tables, tmp_path, stop_after_writing, name
):
    data_dir = copy_tables(rough_tables, tmp_path, without=SOURCE_TABLES[name])
    for batch_index in range(3):
        for table_name in SOURCE_TABLES[name]:
            append_table_file(
                tmp_path,
                table_name,
                split_into_thirds(read_arrow_table(rough_tables, table_name))[
                    batch_index
                ],
            )
        result_df = getattr(queries, name)(spark, data_dir, f"{tmp_path}/out")
    assert_tables_equal(result_df, run_sql(getattr(sql, name.upper()), rough_tables))


def test_rejected_messages_are_quarantined(spark, rough_tables, tmp_path):
    status_df = queries.stream_ingest_gateway(
        spark, rough_tables, f"{tmp_path}/gateway"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/gateway/quarantine")
    messages_df = read_table(spark, rough_tables, "mqtt_messages").distinct()
    rejected_df = messages_df.join(
        status_df.filter("status != 'ok'"), "message_id", "semi"
    )
    assert rejected_df.count() > 0
    assert_tables_equal(quarantine_df.select(messages_df.columns), rejected_df)

    hourly_df = queries.stream_hourly_means(spark, rough_tables, f"{tmp_path}/means")
    rejected_count = spark.read.parquet(f"{tmp_path}/means/set_aside").count()
    distinct_count = read_table(spark, rough_tables, "sensor_feed").distinct().count()
    assert (
        rejected_count > 0
        and rejected_count + sum(values(hourly_df, "messages")) == distinct_count
    )


def test_alert_levels_and_cooldowns_survive_restarts_and_reflect_late_data(
    spark, small_tables, tmp_path
):
    data_dir = copy_tables(small_tables, tmp_path, without=["sensor_feed"])
    batches = [
        ({0: 80, 1: 10}, [0]),
        ({3: 80}, [0]),
        ({100: 80, 101: 200}, [0, 101]),
        ({0: 0, 98: 10}, [3, 100]),
    ]
    for batch_index, (pm25_by_hour, expected_alert_hours) in enumerate(batches):
        append_table_file(
            tmp_path, "sensor_feed", messages(pm25_by_hour, first_id=10 * batch_index)
        )
        alerts_df = queries.stream_threshold_alerts(spark, data_dir, f"{tmp_path}/out")
        assert values(alerts_df, "hour_start") == [
            at(hour) for hour in expected_alert_hours
        ]


def test_alert_outbox_matches_sql_for_feed_in_arrival_order(
    spark, small_tables, tmp_path
):
    data_dir = copy_tables(small_tables, tmp_path, without=["sensor_feed"])
    for batch in split_into_thirds(
        read_arrow_table(small_tables, "sensor_feed").sort_by("received_at")
    ):
        append_table_file(tmp_path, "sensor_feed", batch)
        outbox_df = queries.stream_alert_outbox(spark, data_dir, f"{tmp_path}/out")
    assert outbox_df.count() > 0
    assert_tables_equal(outbox_df, run_sql(sql.STREAM_ALERT_OUTBOX, small_tables))


def test_closed_hours_are_independent_of_batch_limit_and_quarantine_late_data(
    spark, small_tables, tmp_path, settings, stop_after_writing
):
    settings({"spark.hazemill.maxFilesPerBatch": "1"})
    for batch in split_into_thirds(
        read_arrow_table(small_tables, "sensor_feed").sort_by("received_at")
    )[::-1]:
        data_dir = append_table_file(tmp_path, "sensor_feed", batch)
    queries.stream_closed_hours(spark, data_dir, f"{tmp_path}/out")
    append_table_file(tmp_path, "sensor_feed", messages({-5000: 80}, first_id=-1))
    closed_hours_df = queries.stream_closed_hours(spark, data_dir, f"{tmp_path}/out")
    assert_tables_equal(closed_hours_df, run_sql(sql.STREAM_CLOSED_HOURS, small_tables))
    assert values(read_version(spark, f"{tmp_path}/out/too_late"), "message_id") == [-1]


@pytest.mark.parametrize("name", list(SOURCE_TABLES)[1:])
def test_late_message_writes_rows_only_for_affected_sensor(
    spark, small_tables, tmp_path, name
):
    data_dir = copy_tables(small_tables, tmp_path, without=["sensor_feed"])
    initial_rows = [
        row
        for n in range(5)
        for row in messages({0: 80, 1: 10, 9: 200}, 10 * n, sensor=n)
    ]
    for batch in (initial_rows, messages({0: 0}, first_id=99, sensor=3)):
        append_table_file(tmp_path, "sensor_feed", batch)
        getattr(queries, name)(spark, data_dir, f"{tmp_path}/out")
    second_load_dfs = (
        spark.read.parquet(str(path)) for path in tmp_path.glob("out/*/data/*02-*")
    )
    written_sensor_ids = [
        values(df, "sensor_id") for df in second_load_dfs if "sensor_id" in df.columns
    ]
    assert {
        sensor_id for sensor_ids in written_sensor_ids for sensor_id in sensor_ids
    } == {3}


def test_bias_correction_processes_backlog_one_file_per_batch(
    spark, rough_tables, tmp_path, settings, stop_after_writing
):
    settings({"spark.hazemill.maxFilesPerBatch": "1"})
    for batch in split_into_thirds(read_arrow_table(rough_tables, "readings")):
        data_dir = append_table_file(tmp_path, "readings", batch)
    expected = run_sql(sql.STREAM_BIAS_CORRECTION, rough_tables)
    assert_tables_equal(queries.stream_bias_correction(spark, data_dir), expected)


class TestNextHourForecast:

    def test_uses_fallback_when_model_is_missing(self, spark, tmp_path):
        rows = make_reading_rows(("A", "X", at(0), 10), ("A", "X", at(23), 20))
        data_dir = append_table_file(tmp_path, "readings", rows)
        forecast_df = forecasts.maintain_forecasts(
            feed=stream_table(spark, data_dir, "readings"),
            recent=read_table(spark, data_dir, "readings").limit(0),
            model_path=f"{tmp_path}/missing",
            output=f"{tmp_path}/out",
            run=Run(f"{tmp_path}/restart"),
        )
        assert values(forecast_df, "hour_start", "predicted") == [
            (at(0), 10),
            (at(23), 10),
        ]
