"""DuckDB SQL equivalents of the calibration queries."""

from hazemill.plans.ingest.sql import VALIDATED_MESSAGES
from hazemill.plans.sql import (
    ERROR_METRICS,
    SENSOR_FEED,
    MEASURED_READINGS,
    READINGS,
    STATION_HOURS,
    station_bias_sql,
    corrected,
    format_each,
    with_group_keys,
    with_city_median_error,
    with_weather,
)
from hazemill.schema import WEATHER_COVARIATES

APPLY_BIAS_CORRECTIONS = f"""
    SELECT reading_id, timestamp, date, stationid, city, pm2_5, mean_bias_pm25, pm2_5_corrected
    FROM {corrected(READINGS)}"""

CITY_DAY_MEDIANS = f"""
    SELECT city, date, count(pm2_5) AS n, median(pm2_5) AS city_median_pm25
    FROM {with_group_keys(READINGS)} GROUP BY ALL"""

STATION_BIAS_TABLE = f"SELECT * FROM {station_bias_sql(READINGS)}"

_WITH_LISTED_CITY = f"""(
    SELECT r.stationid, timestamp, pm2_5, coalesce(r.city, s.city) AS city,
           r.city IS NULL AND s.city IS NOT NULL AS filled
    FROM {READINGS} r LEFT JOIN stations s USING (stationid))"""

STATION_BIAS_BY_REGISTRY_CITY = f"""
    SELECT stationid, count(error) AS n, count(*) FILTER (filled) AS cities_filled,
           avg(error) AS mean_bias_pm25
    FROM {with_city_median_error(with_group_keys(_WITH_LISTED_CITY))} GROUP BY stationid"""

_POLISH_PASSES = ", ".join(
    f"""levels_{iteration} AS (
        SELECT city, date, median(pm2_5 - shift) AS level
        FROM measured JOIN offsets_{iteration - 1} USING (stationid) GROUP BY ALL),
    offsets_{iteration} AS (
        SELECT stationid, count(*) AS n, median(pm2_5 - level) AS shift
        FROM measured JOIN levels_{iteration} USING (city, date) GROUP BY ALL)"""
    for iteration in range(1, 6)
)

ITERATED_STATION_BIAS = f"""
    WITH measured AS {with_group_keys(MEASURED_READINGS)},
    offsets_0 AS (SELECT DISTINCT stationid, 0 AS shift FROM measured), {_POLISH_PASSES}
    SELECT stationid, a.n, a.shift AS first_offset, b.shift AS final_offset
    FROM offsets_1 a JOIN offsets_5 b USING (stationid)"""

HISTORY_BIAS = station_bias_sql(
    f"(SELECT * FROM {READINGS} WHERE loaded_on < DATE '2024-01-01')"
)

REFRESH_BIAS_AFTER_LOAD = f"""
    SELECT stationid, old.mean_bias_pm25 AS bias_before, new.mean_bias_pm25 AS bias_after, new_rows
    FROM {station_bias_sql(READINGS)} new LEFT JOIN {HISTORY_BIAS} old USING (stationid)
    JOIN (SELECT stationid, count(*) FILTER (loaded_on >= DATE '2024-01-01') AS new_rows
          FROM {with_group_keys(READINGS)} GROUP BY ALL) USING (stationid)"""

_CHART_READING_ERRORS = with_city_median_error(f"""(
    SELECT stationid, coalesce(city, 'Unknown') AS city, timestamp::DATE AS date, pm2_5
    FROM {READINGS})""")

CALIBRATION_ERROR_STATS = f"""
    SELECT stationid, count(error) AS n, avg(error) AS mean_error, stddev_samp(error) AS std_error,
           row_number() OVER (ORDER BY round(avg(error), 6) NULLS LAST, stationid) AS error_rank
    FROM {_CHART_READING_ERRORS} WHERE stationid IS NOT NULL GROUP BY stationid"""

CALIBRATION_ERROR_BOXES = f"""
    WITH boxed AS (
        SELECT stationid, error_rank::INT AS error_rank, n, error,
               quantile_cont(error, 0.25) OVER station AS q1, median(error) OVER station AS q2,
               quantile_cont(error, 0.75) OVER station AS q3
        FROM {_CHART_READING_ERRORS} JOIN ({CALIBRATION_ERROR_STATS}) USING (stationid)
        WHERE error_rank <= 5 AND error IS NOT NULL WINDOW station AS (PARTITION BY stationid))
    SELECT stationid, error_rank, n, q1, q2, q3,
           least(min(error) FILTER (NOT far), q1) AS whisker_low,
           greatest(max(error) FILTER (NOT far), q3) AS whisker_high,
           count(*) FILTER (far) AS outliers
    FROM (SELECT *, greatest(q1 - error, error - q3) > 1.5 * (q3 - q1) + 1e-9 AS far FROM boxed)
    GROUP BY stationid, error_rank, n, q1, q2, q3"""

MONTHLY_BIAS_DRIFT = f"""
    SELECT stationid, month_start, months.n, month_bias, mean_bias_pm25 AS overall_bias,
           month_bias - lag(month_bias) OVER (PARTITION BY stationid ORDER BY month_start) AS drift
    FROM (SELECT stationid, date_trunc('month', date)::DATE AS month_start, count(*) AS n,
                 avg(error) AS month_bias
          FROM {with_city_median_error(with_group_keys(MEASURED_READINGS))} GROUP BY ALL) months
    JOIN {station_bias_sql(MEASURED_READINGS)} USING (stationid)"""

FLAG_IQR_OUTLIERS = f"""
    SELECT reading_id, stationid, pm2_5,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           pm2_5 < lower_fence - 1e-9 OR pm2_5 > upper_fence + 1e-9 AS is_outlier,
           least(greatest(pm2_5, lower_fence), upper_fence) AS pm2_5_clipped
    FROM {with_group_keys(MEASURED_READINGS)} JOIN (
        SELECT stationid, quantile_cont(pm2_5, 0.25) AS q1, quantile_cont(pm2_5, 0.75) AS q3
        FROM {with_group_keys(MEASURED_READINGS)} GROUP BY ALL) USING (stationid)"""

STUCK_VALUE_RUNS = f"""
    SELECT stationid, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
           count(*) AS n_hours, x AS pm2_5
    FROM (SELECT *, row_number() OVER (PARTITION BY stationid ORDER BY hour_start)
                  - row_number() OVER (PARTITION BY stationid, x ORDER BY hour_start) AS run
          FROM (SELECT stationid, hour_start, round(pm2_5, 6) AS x FROM {STATION_HOURS}))
    GROUP BY stationid, x, run HAVING n_hours >= 6"""

COMPARE_BIAS_STRATEGIES = f"""
    WITH days AS (
        SELECT stationid, city, date, count(*) AS n, avg(pm2_5) AS x, avg(pm2_5 - error) AS y
        FROM {with_city_median_error(with_group_keys(MEASURED_READINGS))} GROUP BY ALL),
    learned AS (
        SELECT stationid, weighted_avg(x - y, n) AS mean_offset, median(x - y) AS median_offset,
               sum(n * y) / nullif(sum(n * x), 0) AS gain
        FROM days WHERE date < DATE '2023-12-31' GROUP BY stationid)
    SELECT strategy, {ERROR_METRICS}
    FROM (SELECT y, unnest(['none', 'mean_offset', 'median_offset', 'gain']) AS strategy,
                 unnest([x, x - coalesce(mean_offset, 0), x - coalesce(median_offset, 0),
                         x * coalesce(gain, 1)]) AS p
          FROM days LEFT JOIN learned USING (stationid) WHERE date >= DATE '2023-12-31')
    GROUP BY strategy"""

ALIGN_SENSORS_WITH_REFERENCE = f"""
    SELECT sensor_id, hour_start, stationid, sensor_pm25, pm2_5 AS reference_pm25, sensor_n,
           n AS reference_n, sensor_pm25 - pm2_5 AS difference
    FROM (SELECT sensor_id, date_trunc('hour', measured_at) AS hour_start,
                 avg(pm2_5) AS sensor_pm25, count(*) AS sensor_n
          FROM {SENSOR_FEED} WHERE pm2_5 IS NOT NULL GROUP BY ALL)
    JOIN sensors USING (sensor_id) JOIN {STATION_HOURS} USING (stationid, hour_start)"""

COLOCATION_LINEAR_CALIBRATION = f"""
    WITH pairs AS ({ALIGN_SENSORS_WITH_REFERENCE}), lines AS (
        SELECT sensor_id, regr_slope(reference_pm25, sensor_pm25) AS slope,
               regr_intercept(reference_pm25, sensor_pm25) AS intercept
        FROM pairs GROUP BY ALL HAVING max(sensor_pm25) - min(sensor_pm25) > 1e-9)
    SELECT sensor_id, stationid, count(*) AS n_hours, avg(difference) AS mean_bias,
           sqrt(avg(difference ** 2)) AS raw_rmse, slope, intercept,
           sqrt(avg((reference_pm25 - intercept - slope * sensor_pm25) ** 2)) AS fitted_rmse
    FROM pairs LEFT JOIN lines USING (sensor_id) GROUP BY ALL HAVING count(*) >= 24"""

_LINEAR_FIT_TEMPLATE = """if({0} IS NOT NULL AND count(x) OVER {0}_rows >= 24
              AND max(x) OVER {0}_rows - min(x) OVER {0}_rows > 1e-6,
              regr_intercept(reference_pm25, x) OVER {0}_rows
                  + regr_slope(reference_pm25, x) OVER {0}_rows * raw_pm25, NULL) AS by_{0}"""

_CALIBRATED_HOURS = f"""(
    WITH merged AS (
        SELECT sensor_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS n,
               avg(pm2_5) AS raw_pm25
        FROM (SELECT sensor_id, measured_at, pm2_5 FROM {SENSOR_FEED} UNION ALL
              SELECT sensor_id, measured_at, pm2_5 FROM ({VALIDATED_MESSAGES}))
        WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND pm2_5 IS NOT NULL GROUP BY ALL),
    paired AS (
        SELECT m.*, city, model, h.pm2_5 AS reference_pm25,
               if(h.pm2_5 IS NULL, NULL, raw_pm25) AS x
        FROM merged m LEFT JOIN sensors USING (sensor_id)
        LEFT JOIN {STATION_HOURS} h USING (stationid, hour_start))
    SELECT sensor_id, hour_start, city, n, raw_pm25, reference_pm25,
           CASE WHEN by_sensor_id IS NOT NULL THEN 'sensor'
                WHEN by_model IS NOT NULL THEN 'model' ELSE 'none' END AS basis,
           coalesce(by_sensor_id, by_model, raw_pm25) AS calibrated_pm25
    FROM (SELECT *, {format_each(_LINEAR_FIT_TEMPLATE, ("sensor_id", "model"))} FROM paired
          WINDOW sensor_id_rows AS (PARTITION BY sensor_id), model_rows AS (PARTITION BY model)))"""

PREPARE_SENSOR_DATASET = with_weather(
    _CALIBRATED_HOURS, "hour_start", "sensor_id, hour_start", WEATHER_COVARIATES
)
