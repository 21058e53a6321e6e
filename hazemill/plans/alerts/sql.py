"""DuckDB reference SQL for the alert queries."""

from hazemill.plans.forecasts.sql import LATEST_RUNS
from hazemill.plans.sql import READINGS, STATION_HOURS


def _alert_level_sql(pollutant: str, value: str) -> str:
    return f"""(SELECT max(level) FROM alert_thresholds rule
                WHERE rule.pollutant = {pollutant} AND {value} >= rule.min_value)"""


def build_alerts_sql(hourly_table: str, key: str) -> str:
    """Build the alerts subquery from ``hourly_mean`` per key, ``pollutant`` and ``hour_start``."""
    return f"""(
        WITH RECURSIVE rises AS (
            SELECT *, lag(level, 1, 0) OVER (
                PARTITION BY {key}, pollutant ORDER BY hour_start) AS previous_level
            FROM (SELECT *, coalesce({_alert_level_sql("h.pollutant", "hourly_mean")}, 0) AS level
                  FROM {hourly_table} h)
            QUALIFY level > previous_level),
        linked AS (
            SELECT *, row_number() OVER series AS place, min(hour_start) OVER (
                series RANGE BETWEEN INTERVAL 6 HOUR FOLLOWING AND UNBOUNDED FOLLOWING) AS next_free
            FROM rises WINDOW series AS (PARTITION BY {key}, pollutant ORDER BY hour_start)),
        raised AS (
            SELECT * FROM linked WHERE place = 1
            UNION ALL SELECT linked.* FROM linked JOIN raised USING ({key}, pollutant)
            WHERE linked.hour_start = raised.next_free)
        SELECT * FROM raised)"""


_POLLUTANT_HOURS = f"""(
    SELECT stationid, pollutant, date_trunc('hour', timestamp) AS hour_start,
           round(avg(x), 6) AS hourly_mean
    FROM {READINGS} UNPIVOT (x FOR pollutant IN (pm2_5, pm10, no2, o3))
    WHERE stationid IS NOT NULL GROUP BY ALL)"""

THRESHOLD_ALERT_HISTORY = f"""
    SELECT stationid, pollutant, hour_start, hourly_mean, level, previous_level, label
    FROM {build_alerts_sql(_POLLUTANT_HOURS, "stationid")}
    JOIN alert_thresholds USING (pollutant, level)"""

EXCEEDANCE_EPISODES = f"""
    WITH exceeding AS (
        SELECT stationid, hour_start, round(pm2_5, 6) AS x,
               {_alert_level_sql("'pm2_5'", "round(pm2_5, 6)")} AS level FROM {STATION_HOURS})
    SELECT stationid, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
           count(*) AS n_hours, avg(x) AS mean_pm25, max(x) AS peak_pm25,
           first(hour_start ORDER BY x DESC, hour_start) AS peak_hour, max(level) AS peak_level
    FROM (SELECT *, hour_start - to_hours(row_number() OVER (
              PARTITION BY stationid ORDER BY hour_start)) AS run
          FROM exceeding WHERE level IS NOT NULL)
    GROUP BY stationid, run"""

FORECAST_THRESHOLD_WARNINGS = f"""
    SELECT model, stationid, issued_at, min(horizon) AS first_horizon,
           count(*)::INT AS hours_exceeding, max(q50) AS peak_q50,
           first(horizon ORDER BY q50 DESC, horizon) AS peak_horizon, max(level) AS peak_level
    FROM (SELECT *, {_alert_level_sql("'pm2_5'", "q50")} AS level FROM {LATEST_RUNS})
    WHERE level IS NOT NULL GROUP BY ALL"""

VERIFY_THRESHOLD_WARNINGS = f"""
    WITH issues AS (
        SELECT model, level, bool_or(q50 >= min_value) AS warns,
               bool_or(round(h.pm2_5, 6) >= min_value) AS exceeds
        FROM {LATEST_RUNS} f JOIN {STATION_HOURS} h ON h.stationid = f.stationid
            AND h.hour_start = date_trunc('hour', issued_at + to_hours(horizon))
        JOIN alert_thresholds ON pollutant = 'pm2_5'
        WHERE q50 IS NOT NULL GROUP BY model, level, f.stationid, issued_at)
    SELECT model, level, count(*) FILTER (warns AND exceeds) AS hits,
           count(*) FILTER (exceeds AND NOT warns) AS misses,
           count(*) FILTER (warns AND NOT exceeds) AS false_alarms,
           count(*) FILTER (NOT warns AND NOT exceeds) AS quiet,
           hits / nullif(hits + misses, 0) AS detection_rate,
           false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
    FROM issues GROUP BY model, level"""
