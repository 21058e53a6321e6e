"""DuckDB reference queries for the final results of the streaming jobs."""

from hazemill.plans.alerts.sql import build_alerts_sql
from hazemill.plans.calibration.sql import HISTORY_BIAS
from hazemill.plans.ingest.sql import VALIDATED_MESSAGES
from hazemill.plans.sql import (
    SENSOR_FEED,
    READINGS,
    format_each,
    with_group_keys,
    with_weather,
)
from hazemill.schema import SENSOR_POLLUTANTS, WEATHER_COVARIATES

_TIMELY = f"""(
    SELECT *, date_trunc('hour', measured_at) AS hour_start FROM {SENSOR_FEED}
    WHERE sensor_id IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(measured_at)) <= 3600e6)"""
_POLLUTANTS = format_each("{0}", SENSOR_POLLUTANTS)

STREAM_INGEST_GATEWAY = VALIDATED_MESSAGES

STREAM_HOURLY_MEANS = f"""
    SELECT sensor_id, hour_start, count(*) AS messages, {format_each("avg({0}) AS {0}", SENSOR_POLLUTANTS)}
    FROM {_TIMELY} GROUP BY ALL"""

STREAM_SMOOTHED_PM25 = f"""
    SELECT sensor_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS n,
           avg(pm2_5) AS mean_pm25, max(pm2_5) AS max_pm25
    FROM (SELECT *, hour_start - to_hours(unnest([0, 1, 2])) AS window_start FROM {_TIMELY})
    WHERE pm2_5 IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_SENSOR_STATE = f"""
    SELECT sensor_id, city, message_id, measured_at,
           max(received_at) OVER sensor AS last_received_at, {_POLLUTANTS}
    FROM {SENSOR_FEED} LEFT JOIN sensors USING (sensor_id)
    WHERE sensor_id IS NOT NULL AND measured_at <= received_at + INTERVAL 1 HOUR
    WINDOW sensor AS (PARTITION BY sensor_id)
    QUALIFY row_number() OVER (sensor ORDER BY measured_at DESC, message_id DESC) = 1"""

_SENSOR_HOURS = f"""(
    SELECT sensor_id, 'pm2_5' AS pollutant, hour_start, round(avg(pm2_5), 6) AS hourly_mean
    FROM {_TIMELY} WHERE pm2_5 IS NOT NULL GROUP BY ALL)"""

STREAM_THRESHOLD_ALERTS = f"""
    SELECT sensor_id, hour_start, hourly_mean, level, previous_level
    FROM {build_alerts_sql(_SENSOR_HOURS, "sensor_id")}"""

_IS_CLOSED = f"""hour_start + INTERVAL 3 HOUR <= (
    SELECT max(measured_at) FROM {_TIMELY} WHERE pm2_5 IS NOT NULL)"""

STREAM_CLOSED_HOURS = f"""
    SELECT sensor_id, hour_start, count(*) AS n, avg(pm2_5) AS hourly_mean
    FROM {_TIMELY} WHERE pm2_5 IS NOT NULL AND {_IS_CLOSED} GROUP BY ALL"""

STREAM_ALERT_OUTBOX = f"{STREAM_THRESHOLD_ALERTS} WHERE {_IS_CLOSED}"

STREAM_WEATHER_ENRICHMENT = with_weather(
    f"""(SELECT message_id, sensor_id, measured_at, city
         FROM {_TIMELY} LEFT JOIN sensors USING (sensor_id))""",
    time="measured_at",
    key="message_id",
    columns=("obs_id", *WEATHER_COVARIATES),
)

STREAM_BIAS_CORRECTION = f"""
    SELECT reading_id, timestamp, stationid, b.mean_bias_pm25 IS NOT NULL AS has_bias, pm2_5,
           coalesce(b.mean_bias_pm25, 0) AS mean_bias_pm25,
           pm2_5 - coalesce(b.mean_bias_pm25, 0) AS pm2_5_corrected
    FROM {with_group_keys(READINGS)} LEFT JOIN {HISTORY_BIAS} b USING (stationid)
    WHERE loaded_on >= DATE '2024-01-01'"""
