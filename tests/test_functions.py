"""Test column expressions on edge-case values, and code shipped to executors."""

import math
import subprocess
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hazemill.functions import clock, stats
from hazemill.functions.values import (
    clip_symmetric,
    to_log_scale,
    from_log_scale,
    parse_number,
)
from tests.tables import at, create_df


def evaluate(spark, data_type, inputs, expression):
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_parses_only_finite_decimal_numbers(spark):
    valid = {" 1.5 ": 1.5, "-.5": -0.5, "7.": 7.0, "+1E2": 100.0}
    invalid = [
        "abc",
        "NA",
        "inf",
        "NaN",
        "1e999",
        "1,204.5",
        "1d",
        "0x1p3",
        "1 2",
        "",
        None,
    ]
    result = evaluate(spark, "string", [*valid, *invalid], parse_number)
    assert result == [*valid.values(), *[None] * len(invalid)]


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-01-02T03:04:05": datetime(2024, 1, 2, 3, 4, 5),
    }
    invalid = [
        "2023-02-29",
        "2024-01-02 24:00",
        "2024-1-2",
        "2024-01-02 03:04:60",
        "2024",
        None,
    ]
    result = evaluate(spark, "string", [*valid, *invalid], clock.parse_time)
    assert result == [*valid.values(), *[None] * len(invalid)]


def test_time_functions_ignore_dst_and_support_pre_epoch_timestamps(spark):
    timestamps = [at(26.5), datetime(1969, 12, 31, 23, 59, 59, 999_999)]

    def evaluate_on_timestamps(expression):
        return evaluate(spark, "timestamp_ntz", timestamps, expression)

    hour_starts = evaluate_on_timestamps(
        lambda x: clock.hour_start(clock.epoch_hour(x))
    )
    assert hour_starts == [at(26), datetime(1969, 12, 31, 23)]
    assert (
        evaluate_on_timestamps(lambda x: clock.from_epoch_micros(clock.epoch_micros(x)))
        == timestamps
    )
    assert (
        evaluate_on_timestamps(
            lambda x: clock.hours_since(clock.timestamp_literal("2024-03-09 00:45"), x)
        )[0]
        == 25
    )


def test_log_scale_round_trips_and_clipping_preserves_null(spark):
    concentrations = [-6.0, 0.0, 3.5, 1000.0]
    restored = evaluate(
        spark, "double", concentrations, lambda x: from_log_scale(to_log_scale(x))
    )
    assert restored == pytest.approx(concentrations)
    assert evaluate(
        spark, "double", [-3.0, 0.5, None], lambda x: clip_symmetric(x, 1)
    ) == [-1, 0.5, None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, None), (4, 7)], pytest.approx(0.99717646)),
        ([(1, 5), (2, 5), (3, 5)], None),
        ([(1, 0.1 + 0.2), (2, 0.3), (3, 0.3)], None),
        ([(1, 2)], None),
    ],
)
def test_correlation_skips_incomplete_pairs_and_is_null_for_constants(
    spark, pairs, expected
):
    df = create_df(spark, "a double, b double", pairs)
    assert df.agg(stats.pearson("a", "b")).first()[0] == expected


def test_error_metrics_stay_finite_for_zero_readings(spark):
    df = create_df(spark, "y double, p double", [(10, 13), (0, 4), (None, 1)])
    metrics = df.agg(*stats.error_metrics("y", "p")).first()
    assert tuple(metrics) == pytest.approx((3.5, math.sqrt(12.5), 50 * (0.3 + 4000), 2))
