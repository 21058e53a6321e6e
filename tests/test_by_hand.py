"""Test queries on small synthetic inputs against hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest

from hazemill.plans.alerts import queries as alerts
from hazemill.plans.calibration import queries as calibration
from hazemill.plans.exploration import queries as exploration
from hazemill.plans.forecasts import queries as forecasts
from hazemill.schema import QUANTILES
from hazemill.sources.versioned import read_version
from tests.tables import at, append_table_file, make_reading_rows, values

LAST_YEAR = datetime(2023, 3, 11)


def readings(data_dir, *rows):
    return append_table_file(data_dir, "readings", make_reading_rows(*rows))


def series(station, concentrations):
    pairs = (
        concentrations.items()
        if isinstance(concentrations, dict)
        else enumerate(concentrations)
    )
    return [(station, "X", at(hour), pm25) for hour, pm25 in pairs]


def write_forecasts(data_dir, *rows):
    """Write forecasts for station A from (model, issued_at, horizon, quantiles) tuples."""
    columns = ("model", "issued_at", "horizon", *QUANTILES)
    records = [
        {"forecast_id": i, "stationid": "A"} | dict(zip(columns, (*row[:3], *row[3])))
        for i, row in enumerate(rows)
    ]
    return append_table_file(data_dir, "served_forecasts", records)


def write_sensor_messages(data_dir, *rows):
    """Write sensor messages from (sensor_id, hour, pm2_5) tuples."""
    records = [
        {
            "message_id": n,
            "sensor_id": s,
            "measured_at": at(h),
            "received_at": at(h),
            "pm2_5": x,
        }
        for n, (s, h, x) in enumerate(rows)
    ]
    return append_table_file(data_dir, "sensor_feed", records)


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_stuck_run_requires_six_hours_and_spans_gaps(spark, tmp_path):
    concentrations = (
        {0: 1}
        | dict.fromkeys([1, 2, 3, 10, 11, 12], 7)
        | dict.fromkeys(range(13, 18), 8)
    )
    runs = calibration.stuck_value_runs(
        spark, readings(tmp_path, *series("A", concentrations | {18: 7}))
    )
    assert values(runs) == [("A", at(1), at(12), 6, 7)]


def test_alternating_series_autocorrelation_follows_lag_parity(spark, tmp_path):
    result = exploration.pm25_autocorrelation(
        spark, readings(tmp_path, *series("A", [1, 5] * 4))
    )
    assert values(result) == approx_rows(
        ("A", 1, 7, -1), ("A", 3, 5, -1), ("A", 6, 2, 1)
    )


def test_computes_mae_for_each_bias_strategy(spark, tmp_path):
    # B and C set the median: 10 historically, 20 on the test day. A's past errors are 2, 2 and 11.
    days = [LAST_YEAR + timedelta(days=n) for n in range(3)] + [at(0)]
    rows = [
        (station, "X", day, x)
        for station in "BC"
        for day, x in zip(days, (10, 10, 10, 20))
    ]
    rows += [("A", "X", day, x) for day, x in zip(days, (12, 12, 21, 30))]
    result = calibration.compare_bias_strategies(spark, readings(tmp_path, *rows))
    assert values(result, "strategy", "mae") == approx_rows(
        ("gain", 0), ("mean_offset", 5 / 3), ("median_offset", 8 / 3), ("none", 10 / 3)
    )


def test_iterative_bias_estimation_removes_influence_of_biased_station(spark, tmp_path):
    # B reads 12 above A on their only shared day. Each iteration shrinks the gap to a quarter.
    data_dir = readings(tmp_path, *series("A", {0: 10, 24: 10}), *series("B", {0: 22}))
    result = calibration.iterated_station_bias(spark, data_dir)
    assert values(result, "stationid", "first_offset", "final_offset") == approx_rows(
        ("A", -3, -4 + 4 / 4**5), ("B", 6, 8 - 8 / 4**5)
    )


def test_box_plot_whiskers_exclude_outliers(spark, tmp_path):
    rows = series("A", [101, 102, 103, 104, 150]) + series(None, [100] * 9)
    result = calibration.calibration_error_boxes(spark, readings(tmp_path, *rows))
    assert values(result) == [("A", 1, 5, 2, 3, 4, 1, 4, 1)]


def test_calibration_uses_sensor_fit_or_falls_back_to_sensor_model_fit(spark, tmp_path):
    readings(tmp_path, *series("A", [2 * hour + 3 for hour in range(24)]))
    write_sensor_messages(
        tmp_path, *((1, hour, hour) for hour in range(24)), (2, 0, 10), (3, 0, 10)
    )
    sensors = [{"sensor_id": 1, "model": "m", "stationid": "A"}]
    data_dir = append_table_file(
        tmp_path, "sensors", [*sensors, {"sensor_id": 2, "model": "m", "city": "X"}]
    )
    fits_df = calibration.colocation_linear_calibration(spark, data_dir)
    assert values(
        fits_df, "sensor_id", "n_hours", "mean_bias", "slope", "intercept"
    ) == approx_rows((1, 24, -14.5, 2, 3))

    observation = {"obs_id": 1, "city": "X", "observed_at": at(-6), "temperature": 9}
    for name, rows in {
        "weather_obs": [observation],
        "mqtt_messages": [],
        "unit_factors": [],
    }.items():
        append_table_file(tmp_path, name, rows)
    for _ in range(2):
        hourly_df = calibration.prepare_sensor_dataset(
            spark, data_dir, f"{tmp_path}/out"
        )
    first_hour_df = hourly_df.filter(f"hour_start = timestamp_ntz'{at(0)}'")
    assert values(
        first_hour_df, "sensor_id", "basis", "calibrated_pm25", "temperature"
    ) == approx_rows((1, "sensor", 3, None), (2, "model", 23, 9), (3, "none", 10, None))
    assert (
        read_version(spark, f"{tmp_path}/out/hourly", 1).count()
        == hourly_df.count()
        == 26
    )


def test_warnings_are_verified_per_issue_time_across_horizons(spark, tmp_path):
    readings(tmp_path, *series("A", {1: 10, 2: 60, 3: 10}))
    append_table_file(
        tmp_path, "alert_thresholds", [("pm2_5", 1, "a", 50), ("pm2_5", 2, "b", 99)]
    )
    medians = [(0, 1, 50), (0, 2, 0), (1, 1, 49), (2, 1, 70), (2, 9, 100), (-1, 2, 0)]
    data_dir = write_forecasts(
        tmp_path, *(("m", at(hour), horizon, [x] * 7) for hour, horizon, x in medians)
    )
    assert values(alerts.verify_threshold_warnings(spark, data_dir)) == [
        ("m", 1, 1, 1, 1, 1, 0.5, 0.5),
        ("m", 2, 0, 0, 0, 4, None, None),
    ]


def test_seasonal_quantiles_use_most_specific_group_with_at_least_three_samples(
    spark, tmp_path
):
    history = [
        ("A", "X", LAST_YEAR + timedelta(weeks=n), x)
        for n, x in enumerate((10, 20, 40))
    ]
    history += [
        ("A", "X", LAST_YEAR + timedelta(hours=5), 50),
        ("B", "X", LAST_YEAR, 60),
    ]
    data_dir = readings(tmp_path, *history, *series("A", [0, 0]), *series("B", [0]))
    result = forecasts.seasonal_quantile_forecast(spark, data_dir)
    assert values(result, "pool_size", "basis", "q25", "q50") == [
        (3, "slot", 15, 20),
        (4, "station", 17.5, 30),
        (5, "network", 20, 40),
    ]
