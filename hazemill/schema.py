"""Column names, table schemas and dates shared by all jobs."""

from datetime import date

# The training and validation periods end at 00:00 on these dates.
TRAIN_END = "2022-12-31"
VALID_END = "2023-12-31"

# Default cutoff for live jobs: earlier data is history and the rest is processed as live data.
LIVE_FROM = date(2024, 1, 1)

TARGET = "pm2_5"
CORRECTED_TARGET = "pm2_5_corrected"
UNKNOWN = "unknown"

# Measures reported by stations, in table column order.
POLLUTANTS = ("pm2_5", "pm10", "no", "no2", "nox", "nh3", "co", "so2", "o3")
MEASURES = (*POLLUTANTS, "benzene", "toluene", "xylene", "aqi")
MAIN_POLLUTANTS = ("pm2_5", "pm10", "no2", "o3", "so2", "co")
SENSOR_POLLUTANTS = ("pm2_5", "pm10", "no2", "o3")
TEXT_COLUMNS = ("source", "stationid", "city", "aqi_bucket")
WEATHER_FIELDS = ("temperature", "humidity", "wind_speed", "wind_direction", "pressure")
WEATHER_COVARIATES = ("temperature", "humidity", "wind_speed", "pressure")

# Readings often share a timestamp, so the ID breaks ties for a deterministic sort order.
READING_ORDER = ("timestamp", "reading_id")

# Forecast quantile columns mapped to their quantile levels.
QUANTILES = {
    "q02": 0.02,
    "q10": 0.1,
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "q90": 0.9,
    "q98": 0.98,
}


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


TABLE_SCHEMAS = {
    "readings": (
        "reading_id bigint, timestamp timestamp_ntz, source string, stationid string, "
        f"city string, {_double_columns_ddl(*MEASURES)}, aqi_bucket string, loaded_on date"
    ),
    "archive_lines": "file_name string, line_no bigint, line string",
    "stations": (
        "stationid string, stationname string, city string, state string, status string, "
        "latitude double, longitude double"
    ),
    "sensors": (
        "sensor_id bigint, model string, city string, latitude double, longitude double, "
        "time_zone string, stationid string"
    ),
    "sensor_feed": (
        "message_id bigint, sensor_id bigint, measured_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_double_columns_ddl(*SENSOR_POLLUTANTS, 'humidity')}"
    ),
    "mqtt_messages": (
        "message_id bigint, sensor_id bigint, received_at timestamp_ntz, payload string"
    ),
    "weather_obs": (
        "obs_id bigint, city string, observed_at timestamp_ntz, provider string, "
        + _double_columns_ddl(*WEATHER_FIELDS)
    ),
    "served_forecasts": (
        "forecast_id bigint, model string, stationid string, issued_at timestamp_ntz, "
        f"horizon int, {_double_columns_ddl(*QUANTILES, 'latency_ms')}"
    ),
    "alert_thresholds": "pollutant string, level int, label string, min_value double",
    "unit_factors": "pollutant string, unit string, factor double",
}
