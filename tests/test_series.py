"""Tests comparing order-dependent operators with pandas on data skewed by station and timestamp."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazemill.functions.clock import hours
from hazemill.operators import cuts, series
from hazemill.operators.asof import asof_join
from hazemill.operators.grids import forward_fill_gaps
from hazemill.operators.rolling import trailing_day_stats
from hazemill.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.tables import at, create_df, values

ORDER = ["time", "id"]
SERIES_SCHEMA = "id bigint, station string, time timestamp_ntz, x double"


def make_skewed_data(seed: int, size: int = 900) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    quarter_hours = np.where(rng.random(size) < 0.3, 200, rng.integers(0, 500, size))
    stations = rng.choice(
        ["hot", "b", "c", "silent", None], size, p=[0.5, 0.2, 0.1, 0.1, 0.1]
    )
    is_outage = (
        (quarter_hours < 60)
        | ((quarter_hours > 250) & (quarter_hours < 420))
        | (stations == "silent")
    )
    x = np.where(is_outage | (rng.random(size) < 0.2), np.nan, rng.normal(50, 20, size))
    ids = rng.permutation(size)
    times = [at(quarter_hour / 4) for quarter_hour in quarter_hours]
    return pd.DataFrame({"id": ids, "station": stations, "time": times, "x": x})


def to_spark_df(spark, pdf: pd.DataFrame):
    return create_df(
        spark, SERIES_SCHEMA, pdf.replace({np.nan: None}).to_dict("records")
    )


def assert_column_close(df, column: str, pdf: pd.DataFrame, expected) -> None:
    values_by_id = dict(df.select("id", column).collect())
    assert len(values_by_id) == df.count() == len(pdf)
    actual = np.array([values_by_id[row_id] for row_id in pdf["id"]], dtype=float)
    np.testing.assert_allclose(actual, np.asarray(expected, dtype=float), atol=1e-8)


@pytest.fixture(scope="module")
def table():
    return make_skewed_data(1).sort_values(ORDER, ignore_index=True)


@pytest.fixture(scope="module")
def rows(spark):
    return to_spark_df(spark, make_skewed_data(1))


def test_splits_skewed_groups_into_small_blocks(rows, tight_limits):
    partitioned = series.group_series(rows, ORDER, ["station"])
    assert max(values(partitioned.rows.groupBy(series.BLOCK).count(), "count")) <= 60


def test_splits_over_10k_large_groups_and_skips_partial_aggregates_for_small_groups(
    spark, settings
):
    settings({MAX_GROUP_ROWS: "10"})
    num_large_groups, group_size = 12_000, 36
    df = spark.range(num_large_groups * group_size + 100_000).selectExpr(
        "id",
        f"IF(id < {num_large_groups * group_size}, id % {num_large_groups}, id) AS station",
    )
    partitioned = series.group_series(df, ["id"], ["station"])
    assert partitioned.blocks > 2**15
    partial_counts = partitioned.pieces(F.count("*").alias("size")).cache()
    assert partial_counts.agg(F.max("station")).first()[0] == num_large_groups - 1
    assert (
        partial_counts.groupBy(series.BLOCK)
        .sum("size")
        .agg(F.max("sum(size)"))
        .first()[0]
        <= 30
    )
    summed = series.running_sum(partitioned, "n", F.lit(1)).rows
    assert (
        summed.where(
            f"n = IF(station < {num_large_groups}, id DIV {num_large_groups} + 1, 1)"
        ).count()
        == df.count()
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_partitioning_with_multilevel_boundary_pages(
    rows, table, settings, monkeypatch, broadcast_bytes
):
    settings({MAX_GROUP_ROWS: "10", MAX_BROADCAST_BYTES: broadcast_bytes})
    monkeypatch.setattr(cuts, "PAGE_CUTS", 8)
    monkeypatch.setattr(cuts, "_SAMPLES_PER_BLOCK", 1)
    numbered, row_count = series.number_rows(
        series.partition_series(rows, ORDER, reach=2), "seq"
    )
    actual = series.with_lookback_features(
        numbered, lambda window: {"lag": F.lag("x", 2).over(window)}
    )
    actual = actual.result().cache()
    assert row_count == len(table) and numbered.blocks > 8 * 9
    assert_column_close(actual, "seq", table, table.index + 1)
    assert_column_close(actual, "lag", table, table["x"].shift(2))


def test_does_not_split_groups_that_fit_in_one_task(rows):
    assert series.group_series(rows, ORDER, ["station"]).blocks == 1


def test_row_numbers_are_contiguous(rows, table, any_limits):
    assert_column_close(
        series.with_row_number(rows, ORDER, "seq"), "seq", table, table.index + 1
    )


@pytest.mark.parametrize("groups", [[], ["station"]])
def test_lag_crosses_block_boundaries(rows, table, tight_limits, groups):
    partitioned = series.partition_series(rows, ORDER, groups, reach=24)
    lagged = series.with_lookback_features(
        partitioned, lambda window: {"lag": F.lag("x", 24).over(window)}
    )
    column = table.groupby(groups, dropna=False)["x"] if groups else table["x"]
    assert_column_close(lagged.result(), "lag", table, column.shift(24))


def test_fills_gaps_across_all_null_blocks(rows, table, any_limits):
    filled = series.fill_gaps(series.group_series(rows, ORDER, ["station"]), ["x"])
    by_station = table.groupby("station", dropna=False)["x"]
    expected = by_station.transform(lambda x: x.ffill().bfill().fillna(0))
    assert_column_close(filled.result(), "x", table, expected)


@pytest.mark.parametrize("groups", [[], ["station"]])
def test_trailing_day_stats_match_pandas_rolling_window(
    rows, table, any_limits, groups
):
    actual = trailing_day_stats(rows, "x", *ORDER, groups).cache()
    keys = table["station"].fillna("") if groups else np.zeros(len(table))
    grouped = table.set_index("time").groupby(np.asarray(keys))["x"]
    for statistic in ("mean", "std"):
        expected = grouped.transform(
            lambda x, name=statistic: x.rolling("24h").agg(name)
        )
        assert_column_close(actual, f"rolling_{statistic}_24", table, expected)


def test_trailing_day_window_excludes_start_and_breaks_ties_by_id(spark):
    data = [
        (1, "a", at(0), 1),
        (2, "a", at(0), 2),
        (3, "a", at(12), 4),
        (4, "a", at(24), 8),
    ]
    actual = trailing_day_stats(
        create_df(spark, SERIES_SCHEMA, data), "x", *ORDER
    ).orderBy("id")
    assert [row.rolling_mean_24 for row in actual.collect()] == pytest.approx(
        [1, 1.5, 7 / 3, 6]
    )


def test_rolling_std_of_constant_values_is_zero_after_spike_leaves_window(
    spark, tight_limits
):
    data = [(n, "a", at(n / 8), 1e9 if n == 0 else 77.7) for n in range(500)]
    actual = trailing_day_stats(
        create_df(spark, SERIES_SCHEMA, data), "x", *ORDER
    ).where("id >= 192")
    assert max(values(actual, "rolling_std_24")) < 1e-9


def test_asof_join_matches_latest_observation_within_tolerance(
    spark, rows, table, any_limits
):
    observations_pdf = make_skewed_data(2, size=120).rename(
        columns={"id": "obs", "time": "seen_at", "x": "y"}
    )
    observations_df = to_spark_df(spark, make_skewed_data(2, size=120)).toDF(
        *observations_pdf.columns
    )
    joined = asof_join(
        rows, observations_df, "station", ("time", "id"), ("seen_at", "obs"), hours(6)
    )
    expected = pd.merge_asof(
        table.fillna({"station": "none"}),
        observations_pdf.dropna(subset="station").sort_values(["seen_at", "obs"]),
        left_on="time",
        right_on="seen_at",
        by="station",
        tolerance=pd.Timedelta(hours=6),
    )
    assert_column_close(joined, "obs", table, expected["obs"])
    assert_column_close(joined, "y", table, expected["y"])


def test_forward_fills_only_short_gaps(spark):
    df = create_df(
        spark, "key string, step bigint, x int", [("a", 0, 1), ("a", 3, 2), ("a", 7, 3)]
    )
    actual = values(forward_fill_gaps(df, "key", "step", 2), "step", "x", "hours_stale")
    assert actual == [(0, 1, 0), (1, 1, 1), (2, 1, 2), (3, 2, 0), (7, 3, 0)]
