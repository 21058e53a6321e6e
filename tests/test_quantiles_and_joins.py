"""Tests comparing exact quantiles with NumPy and lookup joins with plain Spark joins."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemill.operators import joins, quantiles
from tests.comparing import assert_tables_equal
from tests.tables import create_df, values

QUANTILE_LEVELS = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "spread": list(rng.normal(size=400)),
        "repeating": list(rng.integers(0, 3, 300).astype(float)),
        None: list(rng.normal(size=90)),
        "single": [4.0],
        "pair": [1.0, 2.0],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    non_null_rows = [(key, x) for key, samples in groups.items() for x in samples]
    null_rows = [("spread", None), ("empty", None), *[("large and empty", None)] * 60]
    return create_df(spark, "key string, x double", non_null_rows + null_rows)


def test_quantiles_are_exact(rows, groups, any_limits):
    actual = {
        r[0]: r[1:]
        for r in quantiles.exact_quantiles(
            rows, ["key"], "x", QUANTILE_LEVELS
        ).collect()
    }
    assert (
        actual.pop("empty")
        == actual.pop("large and empty")
        == (0, None, None, None, None)
    )
    assert actual == {
        key: pytest.approx((len(x), *np.quantile(x, list(QUANTILE_LEVELS.values()))))
        for key, x in groups.items()
    }


def test_join_fallback_for_many_oversized_groups_gives_same_quantiles(
    rows, tight_limits, monkeypatch
):
    expected = quantiles.exact_quantiles(rows, ["key"], "x", QUANTILE_LEVELS)
    monkeypatch.setattr("hazemill.operators.groups._MAX_LISTED_GROUPS", 1)
    assert_tables_equal(
        quantiles.exact_quantiles(rows, ["key"], "x", QUANTILE_LEVELS), expected
    )


def test_describe_is_numerically_stable_and_includes_all_null_columns(spark):
    data = [(1e12 + n, None, 5 if n == 0 else None) for n in range(5)]
    df = create_df(spark, "large double, empty double, once double", data)
    empty_stats, large_stats, once_stats = values(
        quantiles.describe(df, df.columns, "name")
    )
    assert empty_stats == ("empty", 0, *[None] * 7)
    assert large_stats[1:] == pytest.approx(
        (5, 1e12 + 2, *(1e12 + n for n in range(5)), 2.5**0.5), 1e-14
    )
    assert once_stats == ("once", 1, *[5] * 6, None)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_matches_plain_join(spark, rows, any_limits, how):
    tags = [("spread", 1), ("spread", 2), ("pair", 3), (None, 4), ("unused", 5)]
    lookup = create_df(spark, "key string, tag int", tags)
    assert_tables_equal(
        joins.join_lookup(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


@pytest.mark.parametrize(
    "partitions, more", [(32, []), (1, ["id"])], ids=["alike", "together"]
)
def test_large_lookup_join_distributes_skewed_key_across_partitions(
    spark, tight_limits, settings, partitions, more
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    facts = spark.range(4000, numPartitions=partitions).selectExpr(
        "id < 0 AS key", *more
    )
    joined = joins.join_lookup(
        facts, create_df(spark, "key boolean, tag int", [(False, 1)]), ["key"]
    )
    partition_sizes = values(joined.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 4000 / 3


def test_broadcast_threshold_uses_bytes_not_row_count(spark, settings):
    settings({"spark.hazemill.maxBroadcastBytes": "1000"})
    assert joins.fits_broadcast(create_df(spark, "text string", [("short",)] * 10))
    assert not joins.fits_broadcast(create_df(spark, "text string", [("long" * 300,)]))


def test_collect_config_rows_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most 1000 rules"):
        joins.collect_config_rows(spark.range(1001), "rules")


def test_describe_ranks_only_values_near_quartiles(spark, monkeypatch):
    rng = np.random.default_rng(5)
    columns = np.array([rng.normal(0, 50, 3000), rng.lognormal(3, 1, 3000)])
    original_rank_tallies = quantiles.rank_tallies
    ranked_counts = []

    def spy_rank_tallies(value_counts, keys):
        ranked_counts.append(value_counts.count())
        return original_rank_tallies(value_counts, keys)

    monkeypatch.setattr(quantiles, "rank_tallies", spy_rank_tallies)
    columns = np.hstack([columns * (1 + step * 1e-7) for step in range(4)])[:, :-2]
    df = spark.createDataFrame(columns.T, ["signed", "skewed"])
    actual = values(quantiles.describe(df, df.columns, "name"))
    for (_, *stats), column in zip(actual, columns, strict=True):
        quartiles = np.quantile(column, [0, 0.25, 0.5, 0.75, 1])
        assert stats == pytest.approx(
            [len(column), column.mean(), *quartiles, column.std(ddof=1)], rel=1e-11
        )
    assert sum(ranked_counts) < columns.size / 5
