"""Sequence model that forecasts seven hourly PM2.5 quantiles for the next day from the past week.

Values are standardized per station and forecast by ``window_regression``. Horizons with too few
training examples fall back to the empirical quantiles of the input history.
"""

import logging
from dataclasses import asdict, dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour, hour_start
from hazemill.functions.stats import error_metrics, sorted_values
from hazemill.functions.values import fill_null_key
from hazemill.models import least_squares as lsq
from hazemill.models.window_regression import Settings, error_quantiles
from hazemill.operators.joins import join_lookup
from hazemill.plans.features import sequences
from hazemill.schema import CORRECTED_TARGET, QUANTILES
from hazemill.sources import files
from hazemill.sources.scratch import job_scratch, materialize, spool
from hazemill.sources.sinks import write_records, write_report, write_table
from hazemill.sources.tables import read_readings

DEFAULT_SETTINGS = Settings()

# Minimum station scale as a fraction of the network's, for stations that flatlined in training.
_MIN_SCALE_SHARE = 0.05

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scales:
    """Center and scale for the whole network and for each station with two or more steps."""

    network: dict[str, float]
    stations: DataFrame

    @classmethod
    def of(cls, steps: DataFrame) -> "Scales":
        """Compute standardization statistics from the training steps."""
        stddev = F.greatest(F.stddev_samp("corrected"), F.lit(sequences.MIN_SCALE))
        moments = [F.avg("corrected").alias("center"), stddev.alias("scale")]
        network = steps.agg(*moments).first().asDict()
        if network["center"] is None:
            network = {"center": 0.0, "scale": 1.0}
        stations = steps.groupBy("station_id").agg(*moments, F.count("*").alias("size"))
        scale = F.greatest("scale", F.lit(_MIN_SCALE_SHARE * network["scale"])).alias(
            "scale"
        )
        return cls(
            network,
            materialize(
                stations.filter("size > 1").select("station_id", "center", scale)
            ),
        )

    def standardize(self, steps: DataFrame) -> DataFrame:
        """Replace ``corrected`` with the asinh of its z-score and add ``center`` and ``scale``."""
        z_score = (F.col("corrected") - F.col("center")) / F.col("scale")
        with_scales = join_lookup(steps, self.stations, ["station_id"]).fillna(
            self.network
        )
        return with_scales.withColumn("corrected", F.asinh(z_score))


@dataclass(frozen=True)
class SequenceModel:
    """A fitted quantile forecast model. Expects ``time_idx`` in hours since 1970-01-01."""

    settings: Settings
    scales: Scales
    weights: list[list[float]]
    offsets: list[list[float] | None]
    windows: int

    @classmethod
    def fit(cls, steps: DataFrame, settings: Settings) -> "SequenceModel":
        """Fit the model on all sliding windows over the given time steps."""
        scales = Scales.of(steps)
        segments = materialize(
            sequences.stretches(scales.standardize(steps), settings.shape)
        )
        return cls.fit_stretches(segments, scales, settings)

    @classmethod
    def fit_stretches(
        cls, segments: DataFrame, scales: Scales, settings: Settings
    ) -> "SequenceModel":
        """Fit the weights in one pass and the offsets in another; windows exist only in tasks."""
        cross_products = lsq.sum_symmetric(
            segments, settings.products, settings.products_shape()
        )
        weights = settings.solve(cross_products)
        bin_errors = partial(settings.tallies, weights=weights)
        histograms = lsq.sum_over_batches(
            segments, bin_errors, settings.tallies_shape()
        )
        offsets = error_quantiles(histograms)
        window_count = int(histograms[0].sum())
        if None in offsets:
            _log.warning(
                "%d training windows are too few; histories give the quantiles",
                window_count,
            )
        return cls(settings, scales, weights.tolist(), offsets, window_count)

    def forecast(self, steps: DataFrame, held_back: int = 0) -> DataFrame:
        """Forecast each station's quantiles from ``held_back`` hours before its last step."""
        origin = (F.max("time_idx") - held_back).alias("origin")
        origins = materialize(steps.groupBy("station_id").agg(origin))
        time_idx = F.col("time_idx")
        origin = F.col("origin")
        recent = join_lookup(steps, origins, ["station_id"]).filter(
            time_idx > origin - self.settings.history
        )
        return self.forecast_from(
            self.scales.standardize(recent)
            .groupBy("station_id", "center", "scale", "origin")
            .agg(
                sorted_values(F.when(time_idx <= origin, sequences.step())).alias(
                    "steps"
                )
            )
        )

    def forecast_from(
        self, forecast_inputs: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Forecast quantiles after each row's ``origin`` hour, keeping ``passthrough_columns``.

        Each row holds a station's ``center``, ``scale`` and sorted, standardized ``steps`` up to
        the origin. Steps older than the history window are ignored. No shuffle is required.
        """
        origin = F.col("origin")
        recent = F.filter(
            "steps", lambda step: step["time_idx"] > origin - self.settings.history
        )
        history = sequences.hour_by_hour("corrected", through=origin)
        histories = forecast_inputs.withColumn("steps", recent).withColumn(
            "history", history
        )
        horizon = F.col("horizon")
        start_idx = (horizon - 1) * len(QUANTILES)
        quantiles = {
            name: F.col("center")
            + F.col("scale") * F.sinh(F.get("scores", start_idx + i))
            for i, name in enumerate(QUANTILES)
        }
        return (
            histories.withColumn("scores", self._scores())
            .withColumn(
                "horizon",
                F.explode(F.sequence(F.lit(1), F.lit(self.settings.forecast))),
            )
            .withColumns(quantiles | {"time_idx": origin + horizon})
            .select(
                "station_id", "time_idx", "horizon", *QUANTILES, *passthrough_columns
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one."""
        write_table(self.scales.stations, f"{path}/station_scales")
        parameters = {
            name: getattr(self, name) for name in ("weights", "offsets", "windows")
        }
        metadata = {
            "settings": asdict(self.settings),
            "network_scale": self.scales.network,
        }
        files.write_json(spark, f"{path}/model.json", metadata | parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SequenceModel":
        """Load a saved model."""
        files.require_exists(spark, f"{path}/model.json", "saved model")
        stored = files.read_json(spark, f"{path}/model.json")
        scales = Scales(
            stored.pop("network_scale"), spark.read.parquet(f"{path}/station_scales")
        )
        return cls(Settings(**stored.pop("settings")), scales, **stored)

    def _scores(self) -> Column:
        """Build a flat array column of the standardized quantiles for every horizon."""
        settings = self.settings
        weights = np.array(self.weights)
        levels = list(QUANTILES.values())
        offsets = np.array([row or [np.nan] * len(levels) for row in self.offsets])
        normal_quantiles = np.array([NormalDist().inv_cdf(level) for level in levels])

        def compute_fallback_quantiles(history: np.ndarray) -> np.ndarray:
            observed = history[np.isfinite(history)]
            return np.quantile(observed, levels) if len(observed) else normal_quantiles

        def predict_scores(history_lists: pa.Array, origins: pa.Array) -> np.ndarray:
            histories = lsq.as_matrix(history_lists, settings.history)
            features, mean = settings.inputs(histories, origins.to_numpy())
            predictions = (mean + features @ weights)[:, :, None] + offsets
            if np.isnan(offsets).any():
                fallback = np.array(
                    [compute_fallback_quantiles(history) for history in histories]
                )
                predictions = np.where(
                    np.isnan(offsets), fallback[:, None], predictions
                )
            return predictions.reshape(len(predictions), offsets.size)

        return lsq.vector_column(predict_scores, "history", "origin")


@job_scratch()
def train_sequence(
    spark: SparkSession,
    corrected_path: str,
    model_path: str,
    report_folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on the training steps, save the model and evaluate it on each station's last window."""
    indexed = sequences.index_rows(
        read_readings(spark, corrected_path, CORRECTED_TARGET), settings.shape
    )
    # The model needs epoch hours to derive the hour of day and the weekday.
    clock_shift = F.min(epoch_hour("timestamp") - F.col("time_idx")).alias(
        "clock_shift"
    )
    is_training = F.max("is_training").alias("is_training")
    steps = spool(sequences.observed_steps(indexed, is_training, clock_shift))
    epoch_offset = steps.agg(F.min("clock_shift")).first()[0] or 0
    steps = steps.withColumn("time_idx", F.col("time_idx") + epoch_offset)

    model = SequenceModel.fit(steps.filter("is_training"), settings)
    model.save(spark, model_path)
    scored = (
        model.forecast(steps, held_back=settings.forecast)
        .join(
            steps.withColumnRenamed("corrected", "actual"), ["station_id", "time_idx"]
        )
        .withColumn("time_idx", F.col("time_idx") - epoch_offset)
        .select("station_id", "time_idx", "horizon", "actual", *QUANTILES)
    )
    predictions = write_table(scored, f"{report_folder}/predictions")
    metrics = predictions.agg(*error_metrics("actual", "q50", prefix="val_"))
    write_report(metrics, f"{report_folder}/metrics.csv")
    parameters = asdict(settings) | {"training_windows": model.windows}
    write_records(spark, [parameters], f"{report_folder}/parameters.csv")
    return predictions


def forecast_ahead(corrected: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and forecast each station's quantiles after its latest reading."""
    model = SequenceModel.load(corrected.sparkSession, model_path)
    indexed = corrected.filter(F.isnotnull(CORRECTED_TARGET)).select(
        fill_null_key("stationid").alias("station_id"),
        epoch_hour("timestamp").alias("time_idx"),
        F.col(CORRECTED_TARGET).alias("corrected"),
    )
    return model.forecast(sequences.observed_steps(indexed)).select(
        "station_id", hour_start("time_idx").alias("target_hour"), "horizon", *QUANTILES
    )
