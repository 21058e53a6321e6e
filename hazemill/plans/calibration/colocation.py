"""Calibration of low-cost sensors against their co-located reference stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour
from hazemill.functions.stats import has_variance
from hazemill.operators.joins import join_lookup
from hazemill.plans.hourly import group_by_station_hour
from hazemill.schema import TARGET
from hazemill.sources.scratch import materialize

MIN_PAIRED_HOURS = 24


def sensor_hours(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages and compute hourly mean PM2.5 and humidity per sensor."""
    messages = feed.dropna(subset=["sensor_id", "measured_at", TARGET]).select(
        "message_id",
        "sensor_id",
        epoch_hour("measured_at").alias("hour_no"),
        TARGET,
        "humidity",
    )
    return (
        messages.dropDuplicates(["message_id"])
        .groupBy("sensor_id", "hour_no")
        .agg(
            F.avg(TARGET).alias("sensor_pm25"),
            F.count("*").alias("sensor_n"),
            F.avg("humidity").alias("humidity"),
        )
    )


def compute_hourly_reference(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute hourly mean PM2.5 for stations with a co-located sensor."""
    non_null_readings = readings.filter(F.isnotnull(TARGET)).select(
        "stationid", "timestamp", TARGET
    )
    colocated = join_lookup(
        non_null_readings, sensors.select("stationid").distinct(), ["stationid"], "semi"
    )
    return group_by_station_hour(colocated).agg(
        F.avg(TARGET).alias("reference_pm25"), F.count("*").alias("reference_n")
    )


def join_colocated_hours(
    feed: DataFrame, sensors: DataFrame, readings: DataFrame
) -> DataFrame:
    """Inner join hourly sensor and reference station means, and add their difference."""
    sensor_stations = sensors.select("sensor_id", "stationid").dropna()
    hourly = join_lookup(sensor_hours(feed), sensor_stations, ["sensor_id"], "inner")
    return hourly.join(
        compute_hourly_reference(readings, sensor_stations), ["stationid", "hour_no"]
    ).select(
        "sensor_id",
        "hour_no",
        "stationid",
        "sensor_pm25",
        "reference_pm25",
        "sensor_n",
        "reference_n",
        (F.col("sensor_pm25") - F.col("reference_pm25")).alias("difference"),
    )


def fit_linear_calibrations(
    paired_hours: DataFrame, min_hours: int = MIN_PAIRED_HOURS
) -> DataFrame:
    """Fit a least-squares regression of reference on sensor values per sensor, with error metrics.

    Sensors with constant values get null coefficients. Residuals are computed in a second pass,
    because deriving the RMSE from the moments is numerically unstable for a close fit.
    """
    paired_hours = materialize(paired_hours)
    x = F.col("sensor_pm25")
    y = F.col("reference_pm25")
    difference = F.col("difference")
    slope = F.when(has_variance(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    calibrations = paired_hours.groupBy("sensor_id", "stationid").agg(
        F.count("*").alias("n_hours"),
        F.avg(difference).alias("mean_bias"),
        F.sqrt(F.avg(difference * difference)).alias("raw_rmse"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
    )
    residual = y - F.col("intercept") - F.col("slope") * x
    return (
        paired_hours.join(
            calibrations.filter(F.col("n_hours") >= min_hours),
            ["sensor_id", "stationid"],
        )
        .groupBy(*calibrations.columns)
        .agg(F.sqrt(F.avg(residual * residual)).alias("fitted_rmse"))
    )
