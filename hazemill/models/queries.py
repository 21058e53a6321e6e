"""Training jobs over a folder of tables. Each writes ``model`` and ``reports`` under its output."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.models import sensors, sequence
from hazemill.plans.calibration import bias
from hazemill.sources import files
from hazemill.sources.scratch import new_scratch_path
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import read_table, read_tables, table_path


def train_sequence_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the bias, fit the quantile model and forecast each station's last 24 hours."""
    output_dir = output_dir or new_scratch_path(spark, "sequence")
    corrected_path = _ensure_corrected_table(spark, input_dir, output_dir)
    return sequence.train_sequence(
        spark, corrected_path, *_model_and_report_paths(output_dir)
    )


def forecast_next_day(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each station's next day with the saved quantile model, training it if missing."""
    output_dir = output_dir or new_scratch_path(spark, "next-day")
    if not files.exists(spark, f"{output_dir}/model/model.json"):
        train_sequence_model(spark, input_dir, output_dir)
    # The model was trained with this bias removed, so new readings need the same correction.
    station_bias = bias.read_bias(spark, f"{output_dir}/station_bias")
    corrected = bias.corrected(read_table(spark, input_dir, "readings"), station_bias)
    return write_table(
        sequence.forecast_ahead(corrected, f"{output_dir}/model"),
        f"{output_dir}/forecasts",
    )


def train_sensor_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit humidity and device effects on PM2.5 and calibrate hourly low-cost sensor readings."""
    tables = read_tables(spark, input_dir, "sensor_feed", "sensors", "readings")
    paths = _model_and_report_paths(
        output_dir or new_scratch_path(spark, "sensor-model")
    )
    return sensors.train_calibration(*tables, *paths)


def _ensure_corrected_table(
    spark: SparkSession, input_dir: str, output_dir: str
) -> str:
    corrected_path = f"{output_dir}/corrected"
    bias.correct_table(
        spark,
        table_path(input_dir, "readings"),
        corrected_path,
        f"{output_dir}/station_bias",
    )
    return corrected_path


def _model_and_report_paths(output_dir: str) -> tuple[str, str]:
    return f"{output_dir}/model", f"{output_dir}/reports"
