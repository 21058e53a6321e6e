"""DuckDB SQL fragments shared by the ``sql`` modules of the plan packages."""

from collections.abc import Iterable

from hazemill.schema import MEASURES, SENSOR_POLLUTANTS, WEATHER_FIELDS


def format_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Format the template with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def clean_table_sql(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that replaces NaN and infinity with null and deduplicates the rows."""
    finite_exprs = format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", columns)
    return f"(SELECT DISTINCT * REPLACE ({finite_exprs}) FROM {table})"


def with_group_keys(readings: str) -> str:
    """Build a subquery that adds ``date`` and fills a null station or city with 'unknown'."""
    return f"""(
        SELECT * REPLACE (coalesce(stationid, 'unknown') AS stationid,
                          coalesce(city, 'unknown') AS city), timestamp::DATE AS date
        FROM {readings})"""


def with_city_median_error(readings: str) -> str:
    """Build a subquery that adds the deviation from the city's daily median; needs group keys."""
    return f"""(
        SELECT *, pm2_5 - median(pm2_5) OVER (PARTITION BY city, date) AS error FROM {readings})"""


def station_bias_sql(readings: str) -> str:
    """Build a subquery that computes the mean PM2.5 bias per station."""
    return f"""(
        SELECT stationid, count(error) AS n, avg(error) AS mean_bias_pm25
        FROM {with_city_median_error(with_group_keys(readings))} GROUP BY stationid)"""


def corrected(readings: str) -> str:
    """Build a subquery that subtracts each station's bias from its readings."""
    return f"""(
        SELECT r.*, coalesce(b.mean_bias_pm25, 0) AS mean_bias_pm25,
               pm2_5 - coalesce(b.mean_bias_pm25, 0) AS pm2_5_corrected
        FROM {with_group_keys(readings)} r JOIN {station_bias_sql(readings)} b USING (stationid))"""


def calendar_split(time: str) -> str:
    """Build an expression that assigns a timestamp to the train, valid or test split."""
    return f"""CASE WHEN {time} <= TIMESTAMP '2022-12-31' THEN 'train'
        WHEN {time} <= TIMESTAMP '2023-12-31' THEN 'valid' ELSE 'test' END"""


def pearson(a: str, b: str) -> str:
    """Build a correlation expression for two non-null columns; null if either is constant."""
    return f"""CASE WHEN max({a}) - min({a}) > 1e-9 AND max({b}) - min({b}) > 1e-9
        THEN corr({a}, {b}) END"""


def with_weather(table: str, time: str, key: str, columns: Iterable[str]) -> str:
    """Build an as-of join to the city's latest weather observation in the preceding six hours."""
    return f"""
        SELECT r.*, {format_each("w.{0}", columns)}
        FROM {table} r LEFT JOIN {WEATHER} w ON r.city = w.city
            AND w.observed_at BETWEEN r.{time} - INTERVAL 6 HOUR AND r.{time}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY observed_at DESC, obs_id DESC) = 1"""


READINGS = clean_table_sql("readings", MEASURES)
SENSOR_FEED = clean_table_sql("sensor_feed", (*SENSOR_POLLUTANTS, "humidity"))
WEATHER = clean_table_sql("weather_obs", WEATHER_FIELDS)
MEASURED_READINGS = f"(SELECT * FROM {READINGS} WHERE pm2_5 IS NOT NULL)"

STATION_HOURS = f"""(
    SELECT stationid, date_trunc('hour', timestamp) AS hour_start,
           avg(pm2_5) AS pm2_5, count(*) AS n
    FROM {MEASURED_READINGS} WHERE stationid IS NOT NULL GROUP BY ALL)"""

ERROR_METRICS = """
    avg(abs(y - p)) AS mae, sqrt(avg((y - p) ** 2)) AS rmse,
    100 * avg(abs(y - p) / greatest(abs(y), 0.001)) AS mape, count(y - p) AS samples"""
