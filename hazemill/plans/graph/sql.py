"""Brute-force DuckDB SQL reference implementations of the graph queries, for small tables."""

from hazemill.plans.sql import STATION_HOURS, pearson

_HAS_VALID_COORDINATES = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)
_GEOLOCATED_STATIONS = f"(SELECT * FROM stations WHERE {_HAS_VALID_COORDINATES})"
_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * sin(radians(b.longitude - a.longitude) / 2) ** 2)))"""
DISTANCES = f"""(
    SELECT a.stationid AS src, b.stationid AS dst, {_HAVERSINE_KM} AS dist_km
    FROM {_GEOLOCATED_STATIONS} a JOIN {_GEOLOCATED_STATIONS} b ON a.stationid != b.stationid)"""

STATION_KNN_GRAPH = f"""
    SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY dist_km, dst)::INT
               AS neighbor_rank, dist_km
    FROM {DISTANCES} QUALIFY neighbor_rank <= 5"""

STATION_CORRELATION_GRAPH = f"""
    WITH hours AS {STATION_HOURS}
    SELECT src, dst, dist_km, count(*) AS n_hours, {pearson("a.pm2_5", "b.pm2_5")} AS correlation
    FROM {DISTANCES} JOIN hours a ON a.stationid = src
    JOIN hours b ON b.stationid = dst AND b.hour_start = a.hour_start
    WHERE src < dst AND dist_km <= 100
    GROUP BY src, dst, dist_km HAVING n_hours >= 48 AND correlation >= 0.6"""

NEAREST_REFERENCE_STATION = f"""
    SELECT sensor_id, nearest_stationid, dist_km FROM sensors LEFT JOIN (
        SELECT sensor_id, b.stationid AS nearest_stationid, {_HAVERSINE_KM} AS dist_km
        FROM (SELECT * FROM sensors WHERE {_HAS_VALID_COORDINATES}) a
        JOIN {_GEOLOCATED_STATIONS} b ON b.status IS DISTINCT FROM 'Inactive'
        QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY dist_km, b.stationid) = 1
    ) USING (sensor_id)"""

NEIGHBOR_PM25_FEATURES = f"""
    WITH hours AS {STATION_HOURS}
    SELECT own.stationid, own.hour_start, own.pm2_5, count(other.pm2_5)::INT AS n_neighbors,
           weighted_avg(other.pm2_5, 1 / (1 + dist_km)) AS neighbor_pm25
    FROM hours own LEFT JOIN ({STATION_KNN_GRAPH}) ON src = own.stationid
    LEFT JOIN hours other ON other.stationid = dst AND other.hour_start = own.hour_start
    GROUP BY ALL"""

STATION_GRAPH_COMPONENTS = f"""
    WITH RECURSIVE edges AS ({STATION_KNN_GRAPH}),
    links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
    reached AS (
        SELECT stationid, stationid AS other FROM stations
        UNION SELECT stationid, dst FROM reached JOIN links ON src = other)
    SELECT stationid, min(other) AS component, count(*) AS component_size
    FROM reached GROUP BY stationid"""

STATION_GRAPH_NEIGHBORHOODS = f"""
    WITH RECURSIVE edges AS ({STATION_KNN_GRAPH}), paths AS (
        SELECT src, dst, 1 AS hops, dist_km AS path_km FROM edges
        UNION ALL SELECT p.src, e.dst, hops + 1, path_km + dist_km
        FROM paths p JOIN edges e ON e.src = p.dst WHERE hops < 3)
    SELECT src, dst, min(hops) AS hops, min(path_km) AS path_km
    FROM paths WHERE src != dst GROUP BY ALL"""
