"""DuckDB SQL reference implementations of the ingest queries."""

from hazemill.plans.sql import READINGS, format_each
from hazemill.schema import SENSOR_POLLUTANTS

EXPORT_TIMELINE = (
    "SELECT row_number() OVER (ORDER BY timestamp) AS seq, timestamp FROM readings"
)

UPSERT_LATE_READINGS = f"""
    SELECT reading_id, source, stationid, city, timestamp, pm2_5, loaded_on,
           min(loaded_on) OVER same AS first_loaded_on, count(*) OVER same AS deliveries
    FROM {READINGS} WINDOW same AS (PARTITION BY source, stationid, city, timestamp)
    QUALIFY row_number() OVER (same ORDER BY loaded_on DESC, reading_id DESC) = 1"""

ENRICH_WITH_STATIONS = """
    SELECT reading_id, timestamp, r.stationid, stationname, coalesce(r.city, s.city) AS city, state,
           status, s.stationid IS NOT NULL AS matched
    FROM readings r LEFT JOIN stations s ON r.stationid = s.stationid"""

REGISTRY_MATCH_COUNTS = f"""
    SELECT count(*) AS total_rows, count(*) FILTER (matched) AS matched_rows,
           count(*) - count(stationid) AS null_id_rows,
           count(DISTINCT stationname) AS station_names,
           count(DISTINCT stationid) FILTER (NOT matched) AS unlisted_ids,
           (SELECT count(*) FROM stations ANTI JOIN readings USING (stationid)) AS silent_stations
    FROM ({ENRICH_WITH_STATIONS})"""

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"

# DuckDB resolves an ambiguous local time to the later instant, so try one hour earlier first.
DECODED_MESSAGES = f"""(
    SELECT *, try_cast(if(regexp_full_match(time, '{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}'), time[:19], NULL)
                  AS TIMESTAMP) AS clock,
           timezone(valid_zone, clock) AS instant,
           CASE WHEN time[20:] = 'Z' THEN clock
                WHEN time[20:] != '' THEN clock - to_minutes(if(time[20] = '-', -1, 1) * (
                    try_cast(time[21:22] AS INT) * 60 + try_cast(time[24:25] AS INT)))
                WHEN timezone(valid_zone, instant - INTERVAL 1 HOUR) = clock
                    THEN timezone('UTC', instant - INTERVAL 1 HOUR)
                ELSE timezone('UTC', instant) END AS measured_at
    FROM (SELECT message_id, m.sensor_id, s.sensor_id IS NOT NULL AS listed, z.name AS valid_zone,
                 if(json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]'), payload, NULL)
                     AS body,
                 json_extract_string(body, '$.time') AS time
          FROM (SELECT DISTINCT * FROM mqtt_messages) m
          LEFT JOIN sensors s ON s.sensor_id = m.sensor_id
          LEFT JOIN pg_timezone_names() z ON z.name = time_zone))"""

STANDARDIZE_SENSOR_UNITS = f"""
    WITH items AS (
        SELECT *, unnest(elements) AS item, generate_subscripts(elements, 1)::INT AS item_no
        FROM (SELECT *, json_extract(body, '$.values[*]') AS elements FROM {DECODED_MESSAGES}
              WHERE measured_at IS NOT NULL))
    SELECT message_id, item_no, sensor_id, measured_at, pollutant, unit,
           try_cast(json_extract(item, '$.value')::VARCHAR AS DOUBLE) * factor AS concentration
    FROM (SELECT *, json_extract_string(item, '$.pollutant') AS pollutant,
                 json_extract_string(item, '$.unit') AS unit FROM items)
    LEFT JOIN unit_factors USING (pollutant, unit)"""

_POLLUTANTS = format_each("{0}", SENSOR_POLLUTANTS)
_FIRST_VALUE = "first(concentration ORDER BY item_no) FILTER (pollutant = '{0}') AS {0}"

VALIDATED_MESSAGES = f"""
    SELECT message_id, sensor_id,
           CASE WHEN body IS NULL THEN 'bad_json' WHEN NOT listed THEN 'unknown_sensor'
                WHEN measured_at IS NULL THEN 'bad_time'
                WHEN coalesce({_POLLUTANTS}) IS NULL THEN 'no_values' ELSE 'ok' END AS status,
           {format_each("if(status = 'ok', {0}, NULL) AS {0}", ("measured_at", *SENSOR_POLLUTANTS))}
    FROM {DECODED_MESSAGES} LEFT JOIN (
        SELECT message_id, {format_each(_FIRST_VALUE, SENSOR_POLLUTANTS)}
        FROM ({STANDARDIZE_SENSOR_UNITS}) GROUP BY message_id) USING (message_id)"""
