"""DuckDB reference SQL for the exact exploration queries."""

from hazemill.plans.calibration.sql import (
    CALIBRATION_ERROR_BOXES,
    CALIBRATION_ERROR_STATS,
)
from hazemill.plans.features.sql import NETWORK_LAG_ROLLING_FEATURES
from hazemill.plans.features.tabular import NETWORK_FEATURES
from hazemill.plans.ingest.sql import REGISTRY_MATCH_COUNTS
from hazemill.plans.sql import READINGS, STATION_HOURS, format_each, pearson
from hazemill.schema import MAIN_POLLUTANTS, MEASURES, POLLUTANTS, TEXT_COLUMNS

_UNION_ALL = " UNION ALL "
_QUARTILES = """min(x) AS min_value, quantile_cont(x, 0.25) AS p25, median(x) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value"""

_NUMERIC_READINGS = (
    f"(SELECT * REPLACE (epoch(timestamp) AS timestamp) FROM {READINGS})"
)

SUMMARY_STATISTICS = f"WITH numbers AS {_NUMERIC_READINGS} " + format_each(
    f"""SELECT '{{0}}' AS column_name, count(x) AS n, avg(x) AS mean, {_QUARTILES},
               if(column_name = 'timestamp', NULL, stddev_samp(x)) AS std
        FROM (SELECT {{0}} AS x FROM numbers)""",
    (*MEASURES, "timestamp"),
    _UNION_ALL,
)

LAG_ROLLING_SUMMARY = f"WITH features AS ({NETWORK_LAG_ROLLING_FEATURES}) " + format_each(
    f"""SELECT '{{0}}' AS feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
               {_QUARTILES}
        FROM (SELECT {{0}} AS x FROM features)""",
    NETWORK_FEATURES,
    _UNION_ALL,
)

TEXT_COLUMN_PROFILE = format_each(
    """SELECT '{0}' AS column_name, coalesce(sum(seen), 0)::BIGINT AS n,
              count(*) AS distinct_values, first({0} ORDER BY seen DESC, {0}) AS top_value,
              max(seen) AS top_count
       FROM (SELECT {0}, count(*) AS seen FROM readings WHERE {0} IS NOT NULL GROUP BY {0})""",
    TEXT_COLUMNS,
    _UNION_ALL,
)

POLLUTANT_MISSING_RATIOS = f"WITH clean AS {READINGS} " + format_each(
    """SELECT '{0}' AS pollutant, count(*) - count({0}) AS missing_rows,
              missing_rows / nullif(count(*), 0) AS missing_ratio FROM clean""",
    MAIN_POLLUTANTS,
    _UNION_ALL,
)

SOURCE_COVERAGE = """
    SELECT source, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS row_count,
           row_number() OVER (ORDER BY count(*) DESC, source)::INT AS size_rank
    FROM readings GROUP BY source"""

STATION_HOUR_COVERAGE = f"""
    SELECT stationid, row_count, count(hour_start) AS covered_hours, min(hour_start) AS first_hour,
           max(hour_start) AS last_hour,
           covered_hours / (date_diff('hour', first_hour, last_hour) + 1) AS completeness,
           count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS longest_gap_hours
    FROM (SELECT stationid, count(*) AS row_count FROM readings GROUP BY ALL)
    LEFT JOIN (SELECT *, date_diff('hour', lag(hour_start) OVER (
                   PARTITION BY stationid ORDER BY hour_start), hour_start) - 1 AS gap
               FROM {STATION_HOURS}) USING (stationid)
    WHERE stationid IS NOT NULL GROUP BY stationid, row_count"""

TOP_SOURCE_DAILY_MEANS = f"""
    SELECT date, days.source, {format_each("avg({0}) AS {0}", MAIN_POLLUTANTS)}
    FROM (SELECT source, unnest(generate_series(
              first_time::DATE, last_time::DATE, INTERVAL 1 DAY))::DATE AS date
          FROM ({SOURCE_COVERAGE}) WHERE size_rank = 1) days
    LEFT JOIN {READINGS} r ON r.source = days.source AND timestamp::DATE = date GROUP BY ALL"""

SEASONAL_PM25_PROFILE = f"WITH clean AS {READINGS} " + format_each(
    """SELECT '{0}' AS grain, {0}(timestamp)::INT AS slot, count(pm2_5) AS n,
              avg(pm2_5) AS mean_pm25 FROM clean GROUP BY ALL""",
    ("month", "hour"),
    _UNION_ALL,
)

DAILY_POLLUTANT_CORRELATION = f"""
    WITH days AS (
        SELECT {format_each("avg({0}) AS {0}", POLLUTANTS)} FROM {READINGS} GROUP BY timestamp::DATE)
    """ + _UNION_ALL.join(
    f"""SELECT '{a}' AS pollutant_a, '{b}' AS pollutant_b, count(*) AS n_days,
               {pearson(a, b)} AS correlation FROM days WHERE {a} + {b} IS NOT NULL"""
    for a in POLLUTANTS
    for b in POLLUTANTS
)

PM25_AUTOCORRELATION = f"""
    WITH hours AS {STATION_HOURS}
    SELECT a.stationid, lag_hours, count(*) AS n_pairs,
           {pearson("a.pm2_5", "b.pm2_5")} AS correlation
    FROM (SELECT *, unnest([1, 3, 6, 12, 24, 48, 168]) AS lag_hours FROM hours) a
    JOIN hours b ON b.stationid = a.stationid AND b.hour_start = a.hour_start - to_hours(lag_hours)
    GROUP BY ALL"""

WEEKLY_STATION_VS_NETWORK = f"""
    WITH busiest AS (
        SELECT stationid FROM readings WHERE stationid IS NOT NULL
        GROUP BY stationid ORDER BY count(*) DESC, stationid LIMIT 1)
    SELECT monday::DATE + 6 AS week_ending, (FROM busiest) AS stationid,
           avg(pm2_5) FILTER (r.stationid = (FROM busiest)) AS station_mean,
           median(pm2_5) AS network_median
    FROM (SELECT unnest(generate_series(
              date_trunc('week', min(timestamp)), max(timestamp), INTERVAL 7 DAY)) AS monday
          FROM readings)
    LEFT JOIN {READINGS} r ON date_trunc('week', timestamp) = monday GROUP BY monday"""

STATION_HISTORY_ROLLUP = f"WITH hours AS {STATION_HOURS} " + format_each(
    """SELECT stationid, '{0}' AS grain, date_trunc('{0}', hour_start)::DATE AS period_start,
              count(*) AS n_hours, avg(pm2_5) AS mean_pm25, min(pm2_5) AS min_pm25,
              max(pm2_5) AS max_pm25 FROM hours GROUP BY ALL""",
    ("day", "week", "month"),
    _UNION_ALL,
)

REPORT_TABLES = {
    "summary_statistics": SUMMARY_STATISTICS,
    "text_column_profile": TEXT_COLUMN_PROFILE,
    "source_coverage": SOURCE_COVERAGE,
    "top_source_daily_means": TOP_SOURCE_DAILY_MEANS,
    "pollutant_missing_ratios": POLLUTANT_MISSING_RATIOS,
    "registry_match_counts": REGISTRY_MATCH_COUNTS,
    "seasonal_pm25_profile": SEASONAL_PM25_PROFILE,
    "daily_pollutant_correlation": DAILY_POLLUTANT_CORRELATION,
    "weekly_station_vs_network": WEEKLY_STATION_VS_NETWORK,
    "calibration_error_stats": CALIBRATION_ERROR_STATS,
    "calibration_error_boxes": CALIBRATION_ERROR_BOXES,
    "lag_rolling_summary": LAG_ROLLING_SUMMARY,
}

EXPLORE_READINGS_REPORT = _UNION_ALL.join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in REPORT_TABLES.items()
)
