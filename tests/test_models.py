"""Test training jobs for holdout accuracy, look-ahead leakage and saved artifacts."""

import json
from datetime import datetime

import numpy as np
import pyarrow.compute as pc
import pytest

from hazemill.models import queries, sensors, sequence
from hazemill.models.window_regression import Settings
from hazemill.plans.features.sql import TIME_STEPS
from hazemill.plans.sql import SENSOR_FEED, STATION_HOURS
from hazemill.schema import CORRECTED_TARGET, QUANTILES
from hazemill.sources.scratch import spool
from hazemill.sources.tables import read_readings, read_tables
from tests.comparing import assert_tables_equal, run_sql
from tests.tables import (
    at,
    read_csv_rows,
    append_table_file,
    create_df,
    make_reading_rows,
    read_arrow_table,
    values,
)


def local(df):
    return df.toArrow().to_pandas()


def mae(actual, predicted) -> float:
    return (actual - predicted).abs().mean()


def double_values_after(
    data_dir: str, table_name: str, time_col: str, value_col: str, cutoff: datetime
):
    table = read_arrow_table(data_dir, table_name)
    mask = pc.fill_null(pc.greater_equal(table[time_col], cutoff), False)
    updated = pc.if_else(mask, pc.multiply(table[value_col], 2), table[value_col])
    return table.set_column(table.column_names.index(value_col), value_col, updated)


class TestSequence:
    def test_forecasts_cover_validation_window(self, spark, medium_tables, tmp_path):
        predictions_df = queries.train_sequence_model(
            spark, medium_tables, str(tmp_path)
        )
        last_window_sql = f"""
            SELECT station_id, time_idx, (time_idx - last_idx + 24)::INT AS horizon,
                   corrected AS actual FROM ({TIME_STEPS}) WHERE horizon >= 1"""
        assert_tables_equal(
            predictions_df.drop(*QUANTILES), run_sql(last_window_sql, medium_tables)
        )

        result = local(predictions_df)
        steps = run_sql(TIME_STEPS, medium_tables).to_pandas()
        assert (np.diff(result[list(QUANTILES)], axis=1) >= 0).all()
        assert result["actual"].between(result["q02"], result["q98"]).mean() > 0.85
        training_mean = steps.loc[steps["is_training"], "corrected"].mean()
        assert mae(result["actual"], result["q50"]) < mae(
            result["actual"], training_mean
        )
        (metrics,) = read_csv_rows(tmp_path / "reports" / "metrics.csv")
        assert float(metrics["val_mae"]) == pytest.approx(
            mae(result["actual"], result["q50"])
        )

    def test_saved_model_forecasts_daily_cycle(self, spark, tmp_path):
        def daily_cycle(hour):
            return 50 + 20 * np.sin(hour * np.pi / 12)

        schema = "stationid string, timestamp timestamp_ntz, `pm2.5_corrected` double"
        rows = [("A", at(hour), daily_cycle(hour)) for hour in range(1500)]
        create_df(spark, schema, rows).write.parquet(f"{tmp_path}/corrected")
        paths = f"{tmp_path}/corrected", f"{tmp_path}/model"
        sequence.train_sequence(
            spark, *paths, str(tmp_path), Settings(history=48, forecast=6)
        )
        forecast_df = sequence.forecast_ahead(
            read_readings(spark, paths[0], CORRECTED_TARGET), paths[1]
        )
        assert values(forecast_df, "target_hour", "q50") == [
            (at(hour), pytest.approx(daily_cycle(hour), abs=1))
            for hour in range(1500, 1506)
        ]

    def test_partial_windows_train_only_horizons_with_targets(self, spark):
        steps = spark.range(100 * 27).selectExpr(
            "string(id DIV 27) AS station_id",
            "id % 27 AS time_idx",
            "double(id % 27) AS corrected",
        )
        model = sequence.SequenceModel.fit(steps, Settings())
        assert model.windows == 300
        assert np.any(model.weights, axis=0).tolist() == [True] * 3 + [False] * 21

    def test_prediction_intervals_fall_back_to_history_without_training_data(
        self, spark, tmp_path
    ):
        noise = np.random.default_rng(0).normal(50, 10, (17, 400))
        rows = [(str(s), "X", at(hour), x) for (s, hour), x in np.ndenumerate(noise)]
        data_dir = append_table_file(tmp_path, "readings", make_reading_rows(*rows))
        result = local(queries.train_sequence_model(spark, data_dir, f"{tmp_path}/out"))
        assert len(result) == 408
        assert result["actual"].between(result["q02"], result["q98"]).mean() > 0.9
        assert (
            read_csv_rows(tmp_path / "out/reports/parameters.csv")[0][
                "training_windows"
            ]
            == "0"
        )

    def test_next_day_forecast_reuses_saved_model_for_every_station(
        self, spark, rough_tables, tmp_path, monkeypatch
    ):
        first_run = queries.forecast_next_day(
            spark, rough_tables, str(tmp_path)
        ).toArrow()
        monkeypatch.delattr(sequence.SequenceModel, "fit")
        assert_tables_equal(
            queries.forecast_next_day(spark, rough_tables, str(tmp_path)), first_run
        )
        result = first_run.to_pandas()
        assert set(result.groupby("station_id").size()) == {24}
        assert np.isfinite(result[list(QUANTILES)]).all(axis=None)

    def test_requires_corrected_column(self, spark, small_tables, tmp_path):
        with pytest.raises(ValueError, match="no pm2_5_corrected column"):
            sequence.train_sequence(
                spark,
                f"{small_tables}/readings.parquet",
                f"{tmp_path}/model",
                str(tmp_path),
            )


def test_sensor_calibration_reduces_holdout_error(spark, medium_tables, tmp_path):
    calibrated_df = queries.train_sensor_calibration(
        spark, medium_tables, str(tmp_path)
    )
    expected_sql = f"""
        SELECT sensor_id, hour_start, raw_pm25, pm2_5 AS reference_pm25,
               pm2_5 IS NOT NULL AND count(pm2_5) OVER (sensor ORDER BY hour_start DESC)
                   <= count(pm2_5) OVER sensor // 4 AS is_holdout
        FROM (SELECT sensor_id, date_trunc('hour', measured_at) AS hour_start,
                     avg(pm2_5) AS raw_pm25 FROM {SENSOR_FEED} GROUP BY ALL)
        LEFT JOIN sensors USING (sensor_id) LEFT JOIN {STATION_HOURS} USING (stationid, hour_start)
        WHERE sensor_id IS NOT NULL AND hour_start IS NOT NULL AND raw_pm25 IS NOT NULL
        WINDOW sensor AS (PARTITION BY sensor_id)"""
    assert_tables_equal(
        calibrated_df.drop("calibrated_pm25"), run_sql(expected_sql, medium_tables)
    )
    metrics = read_csv_rows(tmp_path / "reports" / "metrics.csv")
    errors = {row["series"]: float(row["median_abs_error"]) for row in metrics}
    assert errors["calibrated_pm25"] < 0.7 * errors["raw_pm25"]

    features_df = sensors.build_sensor_features(
        *read_tables(spark, medium_tables, "sensor_feed", "sensors")
    )
    rescored_df = sensors.SensorCalibration.load(spark, f"{tmp_path}/model").apply(
        features_df
    )
    assert values(rescored_df, "calibrated_pm25") == pytest.approx(
        values(calibrated_df, "calibrated_pm25")
    )
