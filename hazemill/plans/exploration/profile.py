"""What the reading table holds: distributions, missing values and coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_micros, from_epoch_micros, hour_start
from hazemill.functions.values import quoted
from hazemill.operators.grids import fill_missing_labels
from hazemill.operators.quantiles import describe
from hazemill.operators.series import with_row_number
from hazemill.plans.exploration import totals
from hazemill.plans.features.tabular import (
    NETWORK_DAY,
    NETWORK_FEATURES,
    feature_columns,
    network_lags,
    with_network_day,
)
from hazemill.plans.hourly import group_by_station_hour, station_window
from hazemill.schema import MAIN_POLLUTANTS, MEASURES, TARGET
from hazemill.sources.raw_csv import TIME_PARTS
from hazemill.sources.scratch import materialize, spool

# String columns that are row identifiers or duplicate the timestamp.
_EXCLUDED_COLUMNS = {"reading_id", "raw_timestamp", "hour", *TIME_PARTS}

# Maps each statistic label to its summary column, in display order.
_SUMMARY_STAT_COLUMNS = {
    "count": "n",
    "mean": "mean",
    "min": "min_value",
    "25%": "p25",
    "50%": "p50",
    "75%": "p75",
    "max": "max_value",
    "std": "std",
}


def summarize(readings: DataFrame) -> DataFrame:
    """Compute count, moments and exact quartiles of numeric columns and time (epoch seconds)."""
    numeric_readings = readings.withColumn("timestamp", epoch_micros("timestamp") / 1e6)
    stddev = F.when(F.col("column_name") != "timestamp", F.col("std"))
    columns = list(dict.fromkeys([*MEASURES, *feature_columns(readings), "timestamp"]))
    return describe(numeric_readings, columns, "column_name").withColumn("std", stddev)


def format_summary(summary: DataFrame) -> DataFrame:
    """Format the summary as strings, pivoted to one row per statistic and column per measure."""
    summary = materialize(summary)
    column_names = {name for (name,) in summary.select("column_name").collect()}
    extra_columns = column_names - {*MEASURES, "timestamp"}
    ordered_columns = [*MEASURES, *sorted(extra_columns), "timestamp"]
    stat_value = F.col("figure")
    as_timestamp = from_epoch_micros(F.round(stat_value * 1e6).cast("bigint"))
    formatted_value = (
        F.when(F.col("line") == 0, stat_value.cast("bigint").cast("string"))
        .when(F.col("column_name") == "timestamp", as_timestamp.cast("string"))
        .otherwise(stat_value.cast("string"))
    )
    exploded_stats = F.posexplode(F.array(*_SUMMARY_STAT_COLUMNS.values())).alias(
        "line", "figure"
    )
    return (
        summary.select("column_name", exploded_stats)
        .groupBy("line")
        .pivot("column_name", ordered_columns)
        .agg(F.max(formatted_value))
        .orderBy("line")
        .withColumn("line", F.get(F.lit(list(_SUMMARY_STAT_COLUMNS)), "line"))
        .withColumnRenamed("line", "statistic")
    )


def summarize_features(readings: DataFrame) -> DataFrame:
    """Compute count, moments and exact quartiles of each network lag and rolling feature."""
    # Features are summarized independently, so the lag columns can skip the rolling-window sorts.
    lags = network_lags(readings)
    rolling = spool(with_network_day(lags).select(*NETWORK_DAY))
    features = lags.unionByName(rolling, allowMissingColumns=True)
    summary = describe(features, NETWORK_FEATURES, "feature")
    return summary.select(
        "feature", "n", "mean", "std", "min_value", "p25", "p50", "p75", "max_value"
    )


def get_text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns to profile."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in _EXCLUDED_COLUMNS
    ]


def profile_text(subtotals: DataFrame) -> DataFrame:
    """Compute the non-null count, distinct count and mode of each string column."""
    text_columns = get_text_columns(subtotals)
    frequencies = (
        subtotals.unpivot(
            "_rows", list(map(quoted, text_columns)), "column_name", "value"
        )
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(totals.row_count().alias("count"))
    )
    profile = frequencies.groupBy("column_name").agg(
        F.sum("count").alias("n"),
        F.count("*").alias("distinct_values"),
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
        F.max("count").alias("top_count"),
    )
    full_profile = fill_missing_labels(profile, "column_name", text_columns)
    return full_profile.fillna(0, ["n", "distinct_values"])


def missing_ratios(subtotals: DataFrame) -> DataFrame:
    """Compute the null count and null ratio of each main pollutant."""
    null_counts = {
        name: totals.row_count() - totals.non_null_count(name)
        for name in MAIN_POLLUTANTS
    }
    pollutant_stats = [
        F.struct(
            F.lit(name).alias("pollutant"),
            count.alias("missing_rows"),
            F.try_divide(count, totals.row_count()).alias("missing_ratio"),
        )
        for name, count in null_counts.items()
    ]
    return subtotals.agg(F.array(*pollutant_stats).alias("lines")).select(
        F.inline("lines")
    )


def source_spans(subtotals: DataFrame) -> DataFrame:
    """Compute each source's time range and row count, ranked by descending row count."""
    spans = subtotals.groupBy("source").agg(
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        totals.row_count().alias("row_count"),
    )
    spans_with_sort_key = materialize(spans.withColumn("_fewer", -F.col("row_count")))
    ranked = with_row_number(spans_with_sort_key, ["_fewer", "source"], "size_rank")
    return ranked.select(*spans.columns, F.col("size_rank").cast("int"))


def compute_hourly_coverage(readings: DataFrame) -> DataFrame:
    """Compute hourly coverage and gaps per station, between its first and last PM2.5 values."""
    hourly_counts = group_by_station_hour(readings).agg(
        F.count("*").alias("rows"), F.count(TARGET).alias("measured")
    )
    covered_hour = F.when(F.col("measured") > 0, F.col("hour_no"))
    preceding_window = station_window().rowsBetween(Window.unboundedPreceding, -1)
    first_hour = F.min(covered_hour)
    last_hour = F.max(covered_hour)
    return (
        hourly_counts.withColumn(
            "gap", covered_hour - F.max(covered_hour).over(preceding_window) - 1
        )
        .groupBy("stationid")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count(covered_hour).alias("covered_hours"),
            hour_start(first_hour).alias("first_hour"),
            hour_start(last_hour).alias("last_hour"),
            (F.count(covered_hour) / (last_hour - first_hour + 1)).alias(
                "completeness"
            ),
            F.count_if(F.col("gap") > 0).alias("gap_count"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_hours"),
        )
    )
