"""Test spatial joins and graph algorithms against brute-force results."""

import numpy as np
import pytest

from hazemill.operators.graphs import connected_components, bounded_shortest_paths
from hazemill.plans.graph import queries, sql
from hazemill.sources.tables import read_table
from tests.comparing import assert_tables_equal, run_sql
from tests.tables import append_table_file, create_df, values


@pytest.fixture(scope="module")
def awkward_map(spark, tmp_path_factory):
    """Write spatial edge cases: an antimeridian cluster and duplicate, polar and remote points."""
    rng = np.random.default_rng(5)
    city = np.column_stack(
        [rng.normal(34, 0.05, 150), rng.normal(0, 0.05, 150) % 360 - 180]
    )
    polar = rng.uniform([89.5, -180], [90, 180], (40, 2))
    remote = rng.uniform([-90, -180], [90, 180], (60, 2))
    points = [
        *city,
        *polar,
        *remote,
        *[(10.0, 20.0)] * 50,
        (-90, 180),
        (None, 5),
        (999, 999),
    ]
    locations = [
        dict(zip(("latitude", "longitude"), point, strict=True)) for point in points
    ]
    stations = [
        location
        | {"stationid": f"S{i:03d}", "status": "Inactive" if i % 7 == 0 else None}
        for i, location in zip(rng.permutation(len(points)), locations, strict=True)
    ]
    sensors = [location | {"sensor_id": i} for i, location in enumerate(locations)]
    data_dir = tmp_path_factory.mktemp("map")
    append_table_file(data_dir, "sensors", sensors)
    return append_table_file(data_dir, "stations", stations)


def test_connected_components_converge_on_long_path(spark):
    path = np.random.default_rng(6).permutation(200).tolist()
    edges = [*zip(path, path[1:], strict=False), (300, 301), (302, 301), (400, 400)]
    components = dict(
        connected_components(create_df(spark, "src int, dst int", edges)).collect()
    )
    assert components == dict.fromkeys(range(1, 200), 0) | {301: 300, 302: 300}


def test_shortest_path_minimizes_distance_rather_than_hops(spark):
    edges = [("a", "b", 1), ("b", "c", 1), ("a", "c", 5), ("c", "d", 1), ("d", "a", 1)]
    paths = bounded_shortest_paths(
        create_df(spark, "src string, dst string, km double", edges), "km", 2
    )
    result = values(paths.filter("src = 'a'"), "dst", "hops", "km")
    assert result == [("b", 1, 1), ("c", 1, 2), ("d", 2, 6)]


def test_correlation_graph_matches_reference_sql(spark, medium_tables):
    expected = run_sql(sql.STATION_CORRELATION_GRAPH, medium_tables)
    assert expected.num_rows
    assert_tables_equal(
        queries.station_correlation_graph(spark, medium_tables), expected
    )
