"""Sensor job: merge both device feeds into a calibrated hourly PM2.5 table with weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour
from hazemill.operators.joins import join_lookup
from hazemill.plans.calibration.colocation import (
    MIN_PAIRED_HOURS,
    compute_hourly_reference,
)
from hazemill.plans.features.weather import with_latest_weather
from hazemill.plans.hourly import with_hour_start
from hazemill.plans.ingest.payloads import STATUS_OK, build_unit_factor_map, validated
from hazemill.schema import TARGET, WEATHER_COVARIATES
from hazemill.sources.scratch import job_scratch, spool
from hazemill.sources.sinks import write_table
from hazemill.sources.versioned import LoadId, VersionedTable

# Maps each calibration basis to its key column, in order of precedence.
_CALIBRATION_KEYS = {"sensor": "sensor_id", "model": "model"}

# Raw values with a smaller range are treated as constant, so no regression can be fitted.
_MIN_VALUE_RANGE = 1e-6

_WRITER_ID = "sensor job"


def merge_hourly_feeds(
    feed: DataFrame, messages: DataFrame, sensors: DataFrame, unit_factors: DataFrame
) -> DataFrame:
    """Compute each sensor's hourly PM2.5 count and mean across the typed and raw feeds."""
    decoded = validated(messages, sensors, build_unit_factor_map(unit_factors))
    columns = ["message_id", "sensor_id", "measured_at", TARGET]
    typed_feed, raw_feed = (
        df.select(columns).dropna().dropDuplicates(["message_id"])
        for df in (feed, decoded.filter(F.col("status") == STATUS_OK))
    )
    grouped = typed_feed.union(raw_feed).groupBy(
        "sensor_id", epoch_hour("measured_at").alias("hour_no")
    )
    return grouped.agg(F.count("*").alias("n"), F.avg(TARGET).alias("raw_pm25"))


@job_scratch()
def publish_dataset(
    hours: DataFrame,
    sensors: DataFrame,
    readings: DataFrame,
    weather: DataFrame,
    output: str,
) -> DataFrame:
    """Calibrate ``merge_hourly_feeds`` output; write ``calibration`` and a new ``hourly`` version.

    Each sensor uses its own fit against its reference station, falling back to the pooled fit for
    its device model. If neither exists, its values are left uncalibrated.
    """
    sensor_metadata = sensors.select("sensor_id", "model", "city", "stationid")
    reference = compute_hourly_reference(readings, sensors).drop("reference_n")
    hours_with_metadata = join_lookup(hours, sensor_metadata, ["sensor_id"])
    df = spool(hours_with_metadata.join(reference, ["stationid", "hour_no"], "left"))
    sensor_fits, model_fits = (
        _fit_linear_calibration(df, basis, key)
        for basis, key in _CALIBRATION_KEYS.items()
    )
    calibrations = write_table(
        sensor_fits.unionByName(model_fits, allowMissingColumns=True),
        f"{output}/calibration",
    )

    fit_struct = F.struct("basis", "slope", "intercept")
    for basis, key in _CALIBRATION_KEYS.items():
        fit_lookup = calibrations.filter(F.col("basis") == basis).select(
            key, fit_struct.alias(f"{basis}_line")
        )
        df = join_lookup(df, fit_lookup, [key])
    selected_fit = F.coalesce(*(f"{basis}_line" for basis in _CALIBRATION_KEYS))
    raw_pm25 = F.col("raw_pm25")
    calibrated = with_hour_start(df).select(
        *("sensor_id", "hour_start", "city", "n", "raw_pm25", "reference_pm25"),
        F.coalesce(selected_fit["basis"], F.lit("none")).alias("basis"),
        F.coalesce(
            selected_fit["intercept"] + selected_fit["slope"] * raw_pm25, raw_pm25
        ).alias("calibrated_pm25"),
    )
    sort_keys = ("hour_start", "sensor_id")
    enriched = with_latest_weather(calibrated, weather, sort_keys, WEATHER_COVARIATES)

    table = VersionedTable(hours.sparkSession, f"{output}/hourly")
    load_id = LoadId(_WRITER_ID, (table.last_applied(_WRITER_ID) or 0) + 1)
    table.overwrite(load_id, enriched.drop("obs_id", "observed_at"))
    return table.read()


def _fit_linear_calibration(df: DataFrame, basis: str, key: str) -> DataFrame:
    """Fit a linear regression of reference on raw values for each key with enough paired hours."""
    x, y = F.col("raw_pm25"), F.col("reference_pm25")
    slope = F.when(
        F.max(x) - F.min(x) > _MIN_VALUE_RANGE,
        F.try_divide(F.covar_pop(x, y), F.var_pop(x)),
    )
    fitted = (
        df.dropna(subset=[key, "reference_pm25"])
        .groupBy(F.lit(basis).alias("basis"), key)
        .agg(
            F.count("*").alias("n_hours"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        )
    )
    return fitted.filter(F.isnotnull("slope") & (F.col("n_hours") >= MIN_PAIRED_HOURS))
