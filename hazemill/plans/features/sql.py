"""DuckDB reference SQL for the feature queries."""

from hazemill.plans.sql import (
    MEASURED_READINGS,
    READINGS,
    STATION_HOURS,
    WEATHER,
    calendar_split,
    corrected,
    format_each,
    pearson,
    with_weather,
)
from hazemill.schema import MEASURES, POLLUTANTS, WEATHER_COVARIATES, WEATHER_FIELDS

_STATION_ID = "coalesce(stationid, 'unknown') AS station_id"
_ORDER_BY_TIME = "ORDER BY timestamp, reading_id"
_NETWORK_LAGS = format_each(
    f"lag(pm2_5, {{0}}) OVER ({_ORDER_BY_TIME}) AS lag_{{0}}", (1, 3, 6, 12, 24)
)
_CALENDAR_FEATURES = """hour(timestamp)::INT AS hour, (isodow(timestamp) - 1)::INT AS dayofweek,
    month(timestamp)::INT AS month, dayofyear(timestamp)::INT AS dayofyear"""
_GAP_FILL_TEMPLATE = """coalesce(
    last_value({0} IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING),
    first_value({0} IGNORE NULLS) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    0) AS {0}"""
_POSITIONAL_SPLIT_TEMPLATE = """CASE WHEN seq <= floor(n * 0.7::DOUBLE) THEN 'train'
    WHEN seq <= greatest(floor(n * 0.85::DOUBLE), floor(n * 0.7::DOUBLE) + {0}) THEN 'valid'
    ELSE 'test' END"""


def _with_rolling_24h_stats(partition_clause: str) -> str:
    """Build a subquery that adds trailing 24-hour PM2.5 statistics within each window partition."""
    return f"""(
        SELECT *, count(pm2_5) OVER recent AS n, avg(pm2_5) OVER recent AS rolling_mean_24,
               stddev_samp(pm2_5) OVER recent AS rolling_std_24
        FROM (SELECT *, row_number() OVER ({partition_clause} {_ORDER_BY_TIME}) - 1 - count(*) OVER (
                  {partition_clause} ORDER BY timestamp
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 24 HOUR PRECEDING) AS reach
              FROM (SELECT *, {_STATION_ID} FROM {READINGS}))
        WINDOW recent AS ({partition_clause} {_ORDER_BY_TIME} ROWS reach PRECEDING))"""


POSITIONAL_SPLIT_BY_TIME = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER ({_ORDER_BY_TIME}) AS seq, count(*) OVER () AS n FROM {MEASURED_READINGS})
    SELECT reading_id, {_POSITIONAL_SPLIT_TEMPLATE.format(1)} AS split, seq, timestamp FROM numbered
    UNION ALL SELECT reading_id, 'test', seq, timestamp FROM numbered WHERE n = 3 AND seq = 3"""

_FILLED_MATRIX = f"""
    WITH lagged AS (
        SELECT *, {_NETWORK_LAGS}, row_number() OVER ({_ORDER_BY_TIME}) AS seq, count(*) OVER () AS n,
               {calendar_split("timestamp")} AS period
        FROM {MEASURED_READINGS})
    SELECT reading_id, timestamp, split, {format_each(_GAP_FILL_TEMPLATE, MEASURES)}, {_CALENDAR_FEATURES},
           {format_each(_GAP_FILL_TEMPLATE, ("lag_1", "lag_3", "lag_6", "lag_12", "lag_24"))}
    FROM (SELECT *, if(bool_or(period = 'valid') OVER (), period, {_POSITIONAL_SPLIT_TEMPLATE.format(1)}) AS split
          FROM lagged)
    WINDOW series AS (PARTITION BY split {_ORDER_BY_TIME})"""

BASELINE_FEATURE_TABLE = f"""
    WITH matrix AS ({_FILLED_MATRIX})
    FROM matrix UNION ALL SELECT * REPLACE ('test' AS split) FROM matrix
    WHERE split = 'valid' AND (
        SELECT count(*) = 3 AND NOT bool_or({calendar_split("timestamp")} = 'valid') FROM matrix)"""

STATION_FEATURE_TABLE = f"""
    SELECT reading_id, station_id, timestamp, pm2_5, {_CALENDAR_FEATURES},
           {format_each("lag(pm2_5, {0}) OVER series AS lag_{0}", (1, 3, 6, 12))},
           avg(pm2_5) OVER (series ROWS 11 PRECEDING) AS roll_mean_12,
           stddev_samp(pm2_5) OVER (series ROWS 11 PRECEDING) AS roll_std_12
    FROM (SELECT *, {_STATION_ID} FROM {MEASURED_READINGS})
    WINDOW series AS (PARTITION BY station_id {_ORDER_BY_TIME}) QUALIFY lag_12 IS NOT NULL"""

POSITIONAL_SPLIT_BY_STATION = f"""
    SELECT reading_id, station_id, seq, {_POSITIONAL_SPLIT_TEMPLATE.format(0)} AS split
    FROM (SELECT *, row_number() OVER (ORDER BY station_id, timestamp, reading_id) AS seq,
                 count(*) OVER () AS n
          FROM ({STATION_FEATURE_TABLE}))"""

NETWORK_LAG_ROLLING_FEATURES = f"""
    SELECT reading_id, timestamp, {_NETWORK_LAGS}, rolling_mean_24, rolling_std_24
    FROM {_with_rolling_24h_stats("")}"""

STATION_ROLLING_24H = f"""
    SELECT reading_id, station_id, timestamp, n, rolling_mean_24, rolling_std_24
    FROM {_with_rolling_24h_stats("PARTITION BY station_id")}"""

FILL_GAPS_BY_STATION = f"""
    SELECT reading_id, station_id, timestamp, {format_each(_GAP_FILL_TEMPLATE, POLLUTANTS)}, filled_count
    FROM (SELECT *, {_STATION_ID}, {format_each("({0} IS NULL)::INT", POLLUTANTS, " + ")} AS filled_count
          FROM {READINGS})
    WINDOW series AS (PARTITION BY station_id {_ORDER_BY_TIME})"""

FILL_MISSING_HOURS = f"""
    SELECT stationid, hour_start + to_hours(stale) AS hour_start, pm2_5, stale::INT AS hours_stale
    FROM (SELECT *, unnest(generate_series(0, if(missing <= 168, missing, 0))) AS stale
          FROM (SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER (
                    PARTITION BY stationid ORDER BY hour_start)) - 1 AS missing
                FROM {STATION_HOURS}))"""

WRITE_CALENDAR_SPLITS = f"""
    SELECT split, count(reading_id) AS row_count, count(DISTINCT stationid) AS station_count,
           min(timestamp) AS first_time, max(timestamp) AS last_time, avg(pm2_5) AS mean_pm25
    FROM (VALUES ('train'), ('valid'), ('test')) splits(split)
    LEFT JOIN {MEASURED_READINGS} ON split = {calendar_split("timestamp")} GROUP BY split"""

ENRICH_WITH_WEATHER = with_weather(
    """(SELECT reading_id, timestamp, coalesce(r.city, s.city) AS city
        FROM readings r LEFT JOIN stations s USING (stationid))""",
    time="timestamp",
    key="reading_id",
    columns=("obs_id", "observed_at", *WEATHER_FIELDS),
)

WEATHER_PM25_CORRELATION = f"""
    SELECT city, variable, count(*) AS n_hours, {pearson("pm2_5", "level")} AS correlation
    FROM (SELECT city, date_trunc('hour', timestamp) AS hour_start, avg(pm2_5) AS pm2_5
          FROM {MEASURED_READINGS} GROUP BY ALL)
    JOIN (SELECT city, variable, date_trunc('hour', observed_at) AS hour_start, avg(x) AS level
          FROM {WEATHER} UNPIVOT (x FOR variable IN ({format_each("{0}", WEATHER_COVARIATES)}))
          GROUP BY ALL) USING (city, hour_start)
    GROUP BY city, variable HAVING count(*) >= 24"""

SEQUENCE_TIME_INDEX = f"""
    SELECT reading_id, stationid AS station_id, time_idx,
           (isodow(timestamp) - 1)::INT AS day_of_week, hour(timestamp)::INT AS hour,
           pm2_5_corrected AS corrected, time_idx <= max(time_idx) OVER () - 720 AS is_training
    FROM (SELECT *, count(*) OVER (PARTITION BY stationid) AS size,
                 (epoch_us(timestamp) - min(epoch_us(timestamp)) OVER ()) // 3600000000 AS time_idx
          FROM {corrected(MEASURED_READINGS)})
    WHERE size > 192"""

TIME_STEPS = f"""
    SELECT *, max(time_idx) OVER (PARTITION BY station_id) AS last_idx
    FROM (SELECT station_id, time_idx, is_training, avg(corrected) AS corrected
          FROM ({SEQUENCE_TIME_INDEX}) GROUP BY ALL)"""

STANDARDIZE_STATION_TARGETS = f"""
    SELECT reading_id, station_id, is_training, target_center, target_scale,
           if(target_scale >= 1e-6, (corrected - target_center) / target_scale, NULL)
               AS standardized
    FROM (SELECT *, avg(corrected) FILTER (is_training) OVER station AS target_center,
                 stddev_samp(corrected) FILTER (is_training) OVER station AS target_scale
          FROM ({SEQUENCE_TIME_INDEX}) WINDOW station AS (PARTITION BY station_id))"""

SEQUENCE_TRAINING_WINDOWS = f"""
    WITH steps AS (SELECT * FROM ({TIME_STEPS}) WHERE is_training), spans AS (
        SELECT station_id, time_idx AS origin,
               min(time_idx) OVER (series RANGE 167 PRECEDING) AS first_idx,
               max(time_idx) OVER (series RANGE BETWEEN CURRENT ROW AND 24 FOLLOWING) AS end_idx
        FROM steps WINDOW series AS (PARTITION BY station_id ORDER BY time_idx)
        QUALIFY origin - first_idx >= 23 AND end_idx > origin)
    SELECT h.station_id, origin AS time_idx, (origin - first_idx + 1)::INT AS encoder_length,
           (end_idx - origin)::INT AS decoder_length,
           list(corrected ORDER BY step) FILTER (step <= origin) AS encoder_values,
           list(corrected ORDER BY step) FILTER (step > origin) AS decoder_values
    FROM (SELECT *, unnest(generate_series(first_idx, end_idx)) AS step FROM spans) h
    ASOF JOIN steps s ON h.station_id = s.station_id AND h.step >= s.time_idx
    GROUP BY h.station_id, origin, first_idx, end_idx"""

SEQUENCE_VALIDATION_WINDOWS = f"""
    WITH steps AS ({TIME_STEPS}), spans AS (
        SELECT station_id, min(time_idx) AS first_idx, last_idx - 23 AS first_target
        FROM steps WHERE time_idx >= last_idx - 191 GROUP BY station_id, last_idx)
    SELECT h.station_id, step AS time_idx, (step - first_target)::INT AS relative_idx,
           (first_target - first_idx)::INT AS encoder_length, step >= first_target AS is_target,
           step > s.time_idx AS is_filled, corrected
    FROM (SELECT *, unnest(generate_series(first_idx, first_target + 23)) AS step FROM spans
          WHERE first_target - first_idx >= 24) h
    ASOF JOIN steps s ON h.station_id = s.station_id AND h.step >= s.time_idx"""
