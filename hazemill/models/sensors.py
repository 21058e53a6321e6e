"""Calibration for all low-cost sensors, trained on those co-located with a reference station.

On the log scale, a multiplicative gain becomes an additive offset. A shared regression removes the
effects of humidity and reading magnitude. The residuals are then fitted per device type and per
sensor, so a sensor that was never co-located still gets the correction for its device type.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemill.functions.stats import error_metrics
from hazemill.functions.values import (
    clip_symmetric,
    to_log_scale,
    from_log_scale,
    fill_null_key,
)
from hazemill.models.regression import Model, fit_correction
from hazemill.operators.joins import join_lookup
from hazemill.operators.quantiles import exact_quantiles
from hazemill.operators.series import whole
from hazemill.plans.calibration.colocation import compute_hourly_reference, sensor_hours
from hazemill.plans.hourly import with_hour_start
from hazemill.sources.scratch import job_scratch, materialize, spool
from hazemill.sources.sinks import write_report, write_table

FEATURES = ("size", "damp", "damp_squared", "damp_cubed", "no_humidity")

# Grouping keys for the fitted offsets, from coarsest to finest.
OFFSET_KEYS = ("device_type", "sensor_id")

# Default clipping threshold for log-scale differences in training. Larger differences are treated
# as spikes rather than miscalibration. The corrections themselves are not clipped.
MAX_DIFFERENCE = 1.0

# Shrink each offset as if this many additional hours had a residual of zero.
_PRIOR_HOURS = 6


@dataclass(frozen=True)
class SensorCalibration:
    """A shared regression model plus an offset table for each of ``OFFSET_KEYS``."""

    common: Model
    offsets: dict[str, DataFrame]

    @classmethod
    def fit(cls, paired: DataFrame, max_difference: float) -> "SensorCalibration":
        """Fit on rows from ``build_sensor_features`` that have a ``reference_pm25``."""
        target = clip_symmetric(
            to_log_scale("reference_pm25") - F.col("size"), max_difference
        )
        common = fit_correction(paired, FEATURES, target).noting(
            max_difference=max_difference
        )
        calibration = cls(common, {})
        for key in OFFSET_KEYS:
            offset = F.sum(target - F.col("correction")) / (F.count("*") + _PRIOR_HOURS)
            offsets_df = (
                calibration._corrections(paired)
                .groupBy(key)
                .agg(offset.alias("offset"))
            )
            calibration = cls(
                calibration.common, calibration.offsets | {key: materialize(offsets_df)}
            )
        return calibration

    def apply(self, features: DataFrame) -> DataFrame:
        """Add ``calibrated_pm25`` to rows from ``build_sensor_features``."""
        calibrated = from_log_scale(F.col("size") + F.col("correction"))
        return (
            self._corrections(features)
            .withColumn("calibrated_pm25", calibrated)
            .drop("correction")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the calibration, overwriting any existing one."""
        for key, table in self.offsets.items():
            write_table(table, f"{path}/offsets_by_{key}")
        self.common.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SensorCalibration":
        """Load a saved calibration."""
        common = Model.load(spark, path)
        return cls(
            common,
            {k: spark.read.parquet(f"{path}/offsets_by_{k}") for k in OFFSET_KEYS},
        )

    def _corrections(self, features: DataFrame) -> DataFrame:
        df = self.common.predict(features, "correction")
        for key, table in self.offsets.items():
            adjusted = F.col("correction") + F.coalesce("offset", F.lit(0.0))
            df = (
                join_lookup(df, table, [key])
                .withColumn("correction", adjusted)
                .drop("offset")
            )
        return df


def build_sensor_features(feed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each sensor's hourly ``raw_pm25`` with its features, device type and host station."""
    metadata = sensors.select("sensor_id", "model", "stationid")
    humidity = F.when(
        F.isnotnull("humidity"), clip_symmetric(F.col("humidity") / 100, 1.0)
    ).otherwise(0.0)
    return join_lookup(sensor_hours(feed), metadata, ["sensor_id"]).select(
        "sensor_id",
        "hour_no",
        "stationid",
        fill_null_key("model").alias("device_type"),
        F.col("sensor_pm25").alias("raw_pm25"),
        to_log_scale("sensor_pm25").alias("size"),
        humidity.alias("damp"),
        (humidity**2).alias("damp_squared"),
        (humidity**3).alias("damp_cubed"),
        F.isnull("humidity").cast("double").alias("no_humidity"),
    )


@job_scratch()
def train_calibration(
    feed: DataFrame,
    sensors: DataFrame,
    readings: DataFrame,
    model_path: str,
    report_folder: str,
    max_difference: float = MAX_DIFFERENCE,
) -> DataFrame:
    """Fit and save the calibration, apply it to every sensor-hour and report holdout errors.

    The latest 25% of each sensor's paired hours are held out. To prevent leakage, those
    station-hours are excluded from training for every sensor at the same station.
    """
    join_keys = ["stationid", "hour_no"]
    features = build_sensor_features(feed, sensors)
    reference = compute_hourly_reference(readings, sensors)
    df = spool(_with_holdout_flag(features.join(reference, join_keys, "left")))
    paired = df.filter(F.isnotnull("reference_pm25"))
    train_df = paired.join(
        paired.filter("is_holdout").select(join_keys), join_keys, "anti"
    )
    calibration = SensorCalibration.fit(materialize(train_df), max_difference)
    calibration.save(feed.sparkSession, model_path)

    calibrated = calibration.apply(df).select(
        "sensor_id",
        "hour_no",
        "raw_pm25",
        "reference_pm25",
        "is_holdout",
        "calibrated_pm25",
    )
    output_df = write_table(with_hour_start(calibrated), f"{report_folder}/calibrated")
    write_report(
        _evaluate_calibration(output_df.filter("is_holdout")),
        f"{report_folder}/metrics.csv",
    )
    return output_df


def _with_holdout_flag(df: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy("sensor_id").orderBy(F.desc("hour_no"))
    paired_count = F.count("reference_pm25")
    is_recent = paired_count.over(newest_first) * 4 <= paired_count.over(
        whole(newest_first)
    )
    return df.withColumn("is_holdout", F.isnotnull("reference_pm25") & is_recent)


def _evaluate_calibration(holdout_df: DataFrame) -> DataFrame:
    """Compute error metrics for the raw and the calibrated values, one row each."""
    values = holdout_df.unpivot(
        "reference_pm25", ["raw_pm25", "calibrated_pm25"], "series", "pm25"
    )
    abs_errors = values.withColumn(
        "distance", F.abs(F.col("pm25") - F.col("reference_pm25"))
    )
    medians = exact_quantiles(
        abs_errors, ["series"], "distance", {"median_abs_error": 0.5}
    )
    means = values.groupBy("series").agg(*error_metrics("reference_pm25", "pm25"))
    return medians.drop("n").join(means, "series")
