"""Test batch jobs and their output files using synthetic rows."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from hazemill import cli
from hazemill.plans.alerts import history
from hazemill.plans.alerts.rules import Thresholds
from hazemill.plans.calibration import bias
from hazemill.plans.exploration import queries as exploration
from hazemill.plans.exploration import report, sketches, trends
from hazemill.plans.exploration.sql import REPORT_TABLES
from hazemill.plans.sql import SENSOR_FEED, MEASURED_READINGS, READINGS, with_group_keys
from hazemill.sources.tables import read_table
from tests.comparing import assert_tables_equal, run_sql
from tests.tables import at, read_csv_rows, create_df, make_reading_rows, values


def make_hourly_rows(
    concentrations: dict[int, float] | list[float], station: str = "A"
) -> list[tuple]:
    pairs = (
        concentrations.items()
        if isinstance(concentrations, dict)
        else enumerate(concentrations)
    )
    return [(station, "X", at(hour), pm25) for hour, pm25 in pairs]


def create_readings_df(spark, rows):
    return create_df(spark, "readings", make_reading_rows(*rows))


def assert_near_rank(
    estimate: float, samples, quantile: float, tolerance: float = 0.001
) -> None:
    sorted_samples = np.sort(samples)
    ranks = (
        math.floor((quantile - tolerance) * len(samples)),
        math.ceil((quantile + tolerance) * len(samples)) + 1,
    )
    low, high = sorted_samples[np.clip(ranks, 1, len(samples)) - 1]
    assert low <= estimate <= high


class TestCalibration:
    def test_correct_command_writes_bias_and_corrected_readings(self, spark, tmp_path):
        rows = [("A", "X", at(1), 10), (None, "X", at(2), 30), ("C", None, at(3), None)]
        input_df = create_readings_df(spark, rows).withColumnRenamed("pm2_5", "pm2.5")
        input_df.write.parquet(f"{tmp_path}/in")
        cli.main(
            ["correct", f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/bias"], spark
        )
        bias_by_station = {
            row["stationid"]: row[bias.BIAS_COLUMN]
            for row in read_csv_rows(tmp_path / "bias")
        }
        assert bias_by_station == {"A": "-10.0", "unknown": "10.0", "C": ""}
        corrected_df = spark.read.parquet(f"{tmp_path}/out")
        assert values(
            corrected_df, "stationid", bias.BIAS_COLUMN, "pm2_5_corrected", "source"
        ) == [
            ("A", -10, 20, "feed"),
            ("C", 0, None, "feed"),
            ("unknown", 10, 20, "feed"),
        ]

    def test_approximate_bias_uses_median_within_rank_tolerance(
        self, spark, rough_tables
    ):
        sql = f"""
            SELECT stationid, count(*) AS n,
                   avg(pm2_5 - x[least(ceil(0.505 * len(x))::INT + 1, len(x))]) AS low,
                   avg(pm2_5 - x[greatest(floor(0.495 * len(x))::INT, 1)]) AS high
            FROM (SELECT *, list_sort(list(pm2_5) OVER (PARTITION BY city, date)) AS x
                  FROM {with_group_keys(MEASURED_READINGS)}) GROUP BY ALL"""
        bias_df = bias.approximate_station_bias(
            read_table(spark, rough_tables, "readings")
        )
        bias_by_station = {row.stationid: row for row in bias_df.collect()}
        for bounds in run_sql(sql, rough_tables).to_pylist():
            station = bias_by_station[bounds["stationid"]]
            assert station.n == bounds["n"]
            assert (
                bounds["low"] - 1e-6 <= station.mean_bias_pm25 <= bounds["high"] + 1e-6
            )


class TestExploration:
    def test_writes_report_tables_without_registry(self, spark, small_tables, tmp_path):
        manifest = report.publish_reports(
            spark, f"{small_tables}/readings.parquet", str(tmp_path)
        )
        assert values(manifest, "report") == sorted(
            set(REPORT_TABLES) - {"registry_match_counts"}
        )
        for name in values(manifest, "report"):
            report_df = spark.read.parquet(f"{tmp_path}/{name}")
            assert_tables_equal(report_df, run_sql(REPORT_TABLES[name], small_tables))

    def test_weeks_end_on_sunday_and_empty_weeks_are_included(self, spark):
        days = [(7, 23), (8, 0), (14, 0), (24, 5)]
        rows = [
            ("A", "X", datetime(2024, 1, *day), n)
            for n, day in enumerate(days, start=1)
        ]
        weekly_df = trends.top_station_vs_network(create_readings_df(spark, rows))
        assert values(weekly_df, "week_ending", "station_mean") == [
            (date(2024, 1, day), mean)
            for day, mean in ((7, 1), (14, 2.5), (21, None), (28, 4))
        ]

    def test_scan_prunes_unused_columns(self, spark, small_tables, capsys):
        exploration.seasonal_pm25_profile(spark, small_tables).explain("formatted")
        assert (
            "ReadSchema: struct<timestamp:timestamp_ntz,pm2_5:double>"
            in capsys.readouterr().out
        )

    def test_approximate_quantiles_are_within_rank_tolerance(
        self, spark, medium_tables
    ):
        by_source = (
            run_sql(f"FROM {READINGS}", medium_tables).to_pandas().groupby("source")
        )
        for row in exploration.approx_summary_quantiles(spark, medium_tables).collect():
            samples = by_source.get_group(row.source)[row.column_name].dropna()
            assert (row.n, row.min_value, row.max_value) == (
                len(samples),
                samples.min(),
                samples.max(),
            )
            for percentile in (25, 50, 75, 99):
                assert_near_rank(row[f"p{percentile}"], samples, percentile / 100)

    def test_delay_percentiles_deduplicate_messages(self, spark, rough_tables):
        sql = f"""SELECT received_at::DATE AS date,
                         list((epoch_us(received_at) - epoch_us(measured_at)) / 1000) AS delays
                  FROM {SENSOR_FEED} WHERE measured_at IS NOT NULL GROUP BY ALL"""
        delays_by_date = {
            day["date"]: day["delays"] for day in run_sql(sql, rough_tables).to_pylist()
        }
        for row in exploration.ingest_delay_percentiles(spark, rough_tables).collect():
            delays = delays_by_date.pop(row.date)
            assert row.n == len(delays)
            assert row.fast_share == pytest.approx(
                np.mean([0 <= d < 50 for d in delays])
            )
            for percentile in (50, 95, 99):
                assert_near_rank(row[f"p{percentile}_ms"], delays, percentile / 100)
        assert not delays_by_date

    def test_approximate_distinct_counts_are_accurate_and_ignore_duplicates(
        self, spark
    ):
        df = spark.range(150_000).selectExpr(
            "string(id % 50000) AS stationid",
            "timestamp_ntz'2024-01-31 22:00' + INTERVAL 1 HOUR * (id DIV 50000) AS timestamp",
            "1.0 AS pm2_5",
        )
        columns = "period", "station_count", "station_hours"
        estimates = values(sketches.estimate_active_stations(df), *columns)
        assert estimates == [
            (
                period,
                pytest.approx(50_000, rel=0.05),
                pytest.approx(50_000 * hours, rel=0.05),
            )
            for period, hours in (("2024-01", 2), ("2024-02", 1), ("all", 3))
        ]
        assert (
            values(
                sketches.estimate_active_stations(df.union(df).repartition(3)), *columns
            )
            == estimates
        )


class TestAlerts:
    @pytest.fixture
    def thresholds(self, spark):
        rules = [
            ("pm2_5", 2, "warning", 100),
            ("pm2_5", 1, "notice", 50),
            ("pm10", 1, "dust", 1),
        ]
        return Thresholds.of(create_df(spark, "alert_thresholds", rules))

    def test_suppressed_alerts_do_not_extend_cooldown(self, spark, thresholds):
        concentrations = {
            0: 50,
            1: 0,
            4: 60,
            5: 0,
            6: 60,
            8: 100,
            300: 100,
            301: 60,
            302: 120,
        }
        alerts = history.replay_alerts(
            create_readings_df(spark, make_hourly_rows(concentrations)), thresholds
        )
        assert values(alerts, "hour_start", "previous_level", "label") == [
            (at(0), 0, "notice"),
            (at(6), 0, "notice"),
            (at(302), 1, "warning"),
        ]

    def test_missing_hourly_value_ends_exceedance_episode(self, spark, thresholds):
        readings = create_readings_df(
            spark, make_hourly_rows([60, 110, 110, None, 70, 49])
        )
        episodes = values(
            history.find_exceedance_episodes(readings, thresholds),
            "first_hour",
            "n_hours",
            "peak_hour",
        )
        assert episodes == [(at(0), 3, at(1)), (at(4), 1, at(4))]


class TestCommandLine:
    def test_lists_every_query_with_description(self, capsys):
        cli.main(["list"])
        lines = capsys.readouterr().out.splitlines()
        assert [line.split()[0] for line in lines] == list(cli.discover_queries())
        assert all(line.endswith(".") for line in lines)

    def test_query_command_writes_result(self, spark, small_tables, tmp_path):
        cli.main(
            ["query", "text_column_profile", small_tables, "--result", f"{tmp_path}/r"],
            spark,
        )
        assert spark.read.parquet(f"{tmp_path}/r").count() == 4

    def test_invalid_input_exits_with_error_message(self, spark, tmp_path):
        with pytest.raises(SystemExit, match="no query named"):
            cli.main(["query", "nonsense", str(tmp_path)], spark)
        with pytest.raises(SystemExit, match="no readings table"):
            cli.main(["query", "source_coverage", str(tmp_path)], spark)
