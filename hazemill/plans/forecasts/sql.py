"""DuckDB reference SQL for the forecast queries."""

from hazemill.plans.features.sql import TIME_STEPS
from hazemill.plans.sql import (
    ERROR_METRICS,
    STATION_HOURS,
    calendar_split,
    clean_table_sql,
    format_each,
)
from hazemill.schema import QUANTILES

SEASONAL_NAIVE_FORECAST = f"""
    WITH hours AS {STATION_HOURS}
    SELECT h.stationid, h.hour_start, h.pm2_5 AS actual, d.pm2_5 AS predicted_24h,
           w.pm2_5 AS predicted_168h
    FROM hours h
    LEFT JOIN hours d ON d.stationid = h.stationid AND d.hour_start = h.hour_start - INTERVAL 1 DAY
    LEFT JOIN hours w ON w.stationid = h.stationid AND w.hour_start = h.hour_start - INTERVAL 7 DAY
    """

SEASONAL_NAIVE_METRICS = f"""
    SELECT period_hours, {calendar_split("hour_start")} AS split, {ERROR_METRICS}
    FROM (SELECT hour_start, actual AS y, unnest([24, 168]) AS period_hours,
                 unnest([predicted_24h, predicted_168h]) AS p
          FROM ({SEASONAL_NAIVE_FORECAST}))
    WHERE p IS NOT NULL GROUP BY ALL"""

_POOL_AGGREGATES = (
    f"count(*) AS size, quantile_cont(pm2_5, {list(QUANTILES.values())}) AS found"
)
_POOLED_QUANTILES = ", ".join(
    f"coalesce(a.found, b.found, (SELECT found FROM network))[{i}] AS {name}"
    for i, name in enumerate(QUANTILES, start=1)
)

SEASONAL_QUANTILE_FORECAST = f"""
    WITH hours AS (SELECT *, isodow(hour_start) * 24 + hour(hour_start) AS slot
                   FROM {STATION_HOURS}),
    history AS (SELECT * FROM hours WHERE hour_start <= TIMESTAMP '2023-12-31'),
    network AS (SELECT {_POOL_AGGREGATES} FROM history)
    SELECT stationid, hour_start, pm2_5 AS actual,
           CASE WHEN a.size > 0 THEN 'slot' WHEN b.size > 0 THEN 'station' ELSE 'network' END
               AS basis,
           coalesce(a.size, b.size, (SELECT size FROM network)) AS pool_size, {_POOLED_QUANTILES}
    FROM hours
    LEFT JOIN (SELECT stationid, slot, {_POOL_AGGREGATES} FROM history GROUP BY ALL HAVING size >= 3) a
        USING (stationid, slot)
    LEFT JOIN (SELECT stationid, {_POOL_AGGREGATES} FROM history GROUP BY ALL HAVING size >= 3) b
        USING (stationid)
    WHERE hour_start > TIMESTAMP '2023-12-31'"""

LAST_WINDOW_MEDIAN_SCORES = f"""
    WITH steps AS ({TIME_STEPS})
    SELECT station_id, {ERROR_METRICS}
    FROM (SELECT t.station_id, t.time_idx, t.corrected AS y,
                 coalesce(median(h.corrected) FILTER ((t.time_idx - h.time_idx) % 24 = 0),
                          median(h.corrected)) AS p
          FROM steps t JOIN steps h USING (station_id)
          WHERE t.time_idx >= t.last_idx - 23 AND h.time_idx < h.last_idx - 23 GROUP BY ALL)
    GROUP BY station_id"""

LATEST_RUNS = f"""(
    SELECT *, date_trunc('hour', issued_at + to_hours(horizon)) AS hour_start
    FROM {clean_table_sql("served_forecasts", (*QUANTILES, "latency_ms"))}
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model, stationid, issued_at, horizon)
    )"""

_FORECASTS_WITH_ACTUALS = f"""(
    SELECT f.*, round(pm2_5, 6) AS y
    FROM {LATEST_RUNS} f LEFT JOIN {STATION_HOURS} USING (stationid, hour_start))"""
_PINBALL_LOSS_SUM = " + ".join(
    f"greatest({level} * (y - {name}), ({level} - 1) * (y - {name}))"
    for name, level in QUANTILES.items()
)
_SCORED_FORECASTS = f"(SELECT *, 2 * ({_PINBALL_LOSS_SUM}) / 7 AS score FROM {_FORECASTS_WITH_ACTUALS} WHERE score IS NOT NULL)"

FORECAST_POINT_METRICS = f"""
    SELECT model, horizon, {ERROR_METRICS} FROM (SELECT *, q50 AS p FROM {_FORECASTS_WITH_ACTUALS})
    WHERE y - p IS NOT NULL GROUP BY ALL"""

FORECAST_PINBALL_LOSS = f"""
    SELECT model, (a * 100)::INT AS quantile_pct,
           avg(greatest(a * (y - p), (a - 1) * (y - p))) AS pinball_loss,
           avg((y <= p)::INT) AS share_below, count(*) AS samples
    FROM (SELECT model, y, unnest({list(QUANTILES.values())}) AS a,
                 unnest([{format_each("{0}", QUANTILES)}]) AS p FROM {_FORECASTS_WITH_ACTUALS})
    WHERE y - p IS NOT NULL GROUP BY ALL"""

FORECAST_COVERAGE_CRPS = f"""
    SELECT model, horizon, count(*) AS samples, avg((y BETWEEN q25 AND q75)::INT) AS coverage_50,
           avg((y BETWEEN q10 AND q90)::INT) AS coverage_80,
           avg((y BETWEEN q02 AND q98)::INT) AS coverage_96, avg(q90 - q10) AS width_80,
           avg(score) AS crps
    FROM {_SCORED_FORECASTS} GROUP BY ALL"""

CRPS_SKILL_OVER_BASELINE = f"""
    WITH scored AS {_SCORED_FORECASTS}
    SELECT m.model, stationid, count(*) AS n_pairs, avg(m.score) AS crps,
           avg(b.score) AS baseline_crps, 1 - crps / nullif(baseline_crps, 0) AS skill
    FROM scored m JOIN scored b USING (stationid, issued_at, horizon)
    WHERE m.model != 'baseline' AND b.model = 'baseline' GROUP BY m.model, stationid"""

FORECAST_SKILL_OVER_NAIVE = f"""
    SELECT model, horizon, count(*) AS samples, avg(abs(actual - q50)) AS mae,
           avg(abs(actual - predicted_24h)) AS naive_mae, 1 - mae / nullif(naive_mae, 0) AS skill
    FROM {LATEST_RUNS} JOIN ({SEASONAL_NAIVE_FORECAST}) USING (stationid, hour_start)
    WHERE q50 + predicted_24h IS NOT NULL GROUP BY model, horizon"""

STATION_ACCURACY_TARGETS = f"""
    SELECT model, stationid, count(y - q50) AS samples,
           100 * avg(abs(y - q50) / greatest(abs(y), 0.001)) AS mape, mape < 5 AS meets_mape,
           avg((latency_ms < 150)::INT) AS fast_share
    FROM {_FORECASTS_WITH_ACTUALS} GROUP BY model, stationid"""

CALIBRATE_FORECAST_INTERVALS = f"""
    WITH bands AS (SELECT * FROM {_FORECASTS_WITH_ACTUALS} WHERE q10 + q90 IS NOT NULL), margins AS (
        SELECT model,
               list_sort(list(greatest(q10 - y, y - q90)))[(4 * (count(*) + 1) + 4) // 5] AS margin
        FROM bands WHERE y IS NOT NULL AND issued_at <= TIMESTAMP '2023-12-31' GROUP BY model)
    SELECT forecast_id, model, y, margin, q10 - margin AS lower_bound, q90 + margin AS upper_bound
    FROM bands LEFT JOIN margins USING (model) WHERE issued_at > TIMESTAMP '2023-12-31'"""

FORECAST_BANDS_WITH_FALLBACK = f"""
    SELECT stationid, hour_start AS target_hour, forecast_id, issued_at,
           model = 'baseline' AS is_fallback, q10, q50, q90, y
    FROM {_FORECASTS_WITH_ACTUALS} WHERE model IN ('sequence', 'baseline') AND q10 + q50 + q90 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stationid, hour_start
                               ORDER BY is_fallback, issued_at DESC, forecast_id DESC) = 1"""
