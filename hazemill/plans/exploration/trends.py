"""Daily, weekly and seasonal pollution trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import (
    to_calendar_date,
    hour_start,
    month_start_date,
    week_start_date,
)
from hazemill.functions.stats import pearson
from hazemill.operators.grids import fill_missing_dates, fill_missing_labels
from hazemill.operators.groups import find_skewed_groups
from hazemill.operators.quantiles import exact_quantiles
from hazemill.plans.exploration import totals
from hazemill.plans.hourly import station_hours, value_at_offset
from hazemill.schema import MAIN_POLLUTANTS, POLLUTANTS, TARGET
from hazemill.sources.scratch import materialize

CANDIDATE_LAG_HOURS = (1, 3, 6, 12, 24, 48, 168)


def most_frequent_value(subtotals: DataFrame, column: str) -> Column:
    """Return a text column's most frequent value as a literal, choosing the smallest on ties."""
    counts = (
        subtotals.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(totals.row_count().alias("count"))
    )
    top_row = counts.orderBy(F.desc("count"), column).first()
    return F.lit(top_row[column] if top_row else None).cast("string")


def daily_means(subtotals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean of each column per calendar date."""
    return subtotals.groupBy("date").agg(
        *(totals.mean(name).alias(name) for name in columns)
    )


def top_source_trend(subtotals: DataFrame) -> DataFrame:
    """Return daily means for the source with the most rows, including dates with no readings."""
    top_source = most_frequent_value(subtotals, "source")
    means = daily_means(
        subtotals.filter(F.col("source") == top_source), MAIN_POLLUTANTS
    )
    return fill_missing_dates(means, "date").select(
        "date", top_source.alias("source"), *MAIN_POLLUTANTS
    )


def seasonal_profile(subtotals: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by month of year and by hour of day."""
    with_month = subtotals.withColumn("month", F.month("date"))
    subtotal_columns = [f"_n_{TARGET}", f"_sum_{TARGET}"]
    return (
        with_month.unpivot(subtotal_columns, ["month", "hour"], "grain", "slot")
        .groupBy("grain", "slot")
        .agg(
            totals.non_null_count(TARGET).alias("n"),
            totals.mean(TARGET).alias("mean_pm25"),
        )
    )


def pollutant_correlations(subtotals: DataFrame) -> DataFrame:
    """Compute the correlation matrix of daily pollutant means, with one row per ordered pair."""
    means_by_pollutant = F.map_from_arrays(
        F.lit(list(POLLUTANTS)), F.array(*POLLUTANTS)
    )
    correlations = (
        daily_means(subtotals, POLLUTANTS)
        .select(*POLLUTANTS, F.explode(means_by_pollutant).alias("pollutant_a", "a"))
        .select(
            "pollutant_a", "a", F.explode(means_by_pollutant).alias("pollutant_b", "b")
        )
        .groupBy(F.concat_ws(" ", "pollutant_a", "pollutant_b").alias("pair"))
        .agg(
            F.regr_count("a", "b").alias("n_days"),
            pearson("a", "b").alias("correlation"),
        )
    )
    pairs = [f"{a} {b}" for a in POLLUTANTS for b in POLLUTANTS]
    return fill_missing_labels(correlations, "pair", pairs).select(
        F.substring_index("pair", " ", 1).alias("pollutant_a"),
        F.substring_index("pair", " ", -1).alias("pollutant_b"),
        F.coalesce("n_days", F.lit(0)).alias("n_days"),
        "correlation",
    )


def compute_autocorrelations(
    readings: DataFrame, lags: Sequence[int] = CANDIDATE_LAG_HOURS
) -> DataFrame:
    """Compute the autocorrelation of hourly PM2.5 per station and lag (in hours)."""
    lagged_values = F.map_from_arrays(
        F.lit(list(lags)), F.array(*(value_at_offset(TARGET, -lag) for lag in lags))
    )
    return (
        station_hours(readings)
        .withColumn("earlier", lagged_values)
        .select("stationid", TARGET, F.explode("earlier").alias("lag_hours", "before"))
        .filter(F.isnotnull("before"))
        .groupBy("stationid", "lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            pearson(TARGET, "before").alias("correlation"),
        )
    )


def top_station_vs_network(
    readings: DataFrame, subtotals: DataFrame | None = None
) -> DataFrame:
    """Compare weekly mean PM2.5 at the station with the most readings to the network median.

    Weeks end on Sunday.
    """
    if subtotals is None:
        subtotals = materialize(
            totals.compute_subtotals(readings, ["stationid", "date"], [TARGET])
        )
    top_station = most_frequent_value(subtotals, "stationid")
    readings_with_week, subtotals_with_week = (
        df.withColumn("week_ending", F.date_add(week_start_date(time_column), 6))
        for df, time_column in ((readings, "timestamp"), (subtotals, "date"))
    )
    station_weeks = subtotals_with_week.filter(
        F.col("stationid") == top_station
    ).groupBy("week_ending")
    means = station_weeks.agg(totals.mean(TARGET).alias("station_mean"))
    skewed_weeks = find_skewed_groups(
        subtotals_with_week, ["week_ending"], counted="_rows"
    )
    medians = exact_quantiles(
        readings_with_week,
        ["week_ending"],
        TARGET,
        {"network_median": 0.5},
        skewed_weeks,
    )
    weekly_stats = fill_missing_dates(
        medians.join(means, "week_ending", "left"), "week_ending", step_days=7
    )
    return weekly_stats.select(
        "week_ending", top_station.alias("stationid"), "station_mean", "network_median"
    )


def roll_up_history(readings: DataFrame) -> DataFrame:
    """Aggregate each station's PM2.5 by day, week and month, weighting observed hours equally."""
    daily_stats = (
        station_hours(readings)
        .groupBy("stationid", to_calendar_date(hour_start()).alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.sum(TARGET).alias("total"),
            F.min(TARGET).alias("low"),
            F.max(TARGET).alias("high"),
        )
        .withColumns({"week": week_start_date("day"), "month": month_start_date("day")})
    )
    id_columns = ["stationid", "hours", "total", "low", "high"]
    return (
        daily_stats.unpivot(
            id_columns, ["day", "week", "month"], "grain", "period_start"
        )
        .groupBy("stationid", "grain", "period_start")
        .agg(
            F.sum("hours").alias("n_hours"),
            (F.sum("total") / F.sum("hours")).alias("mean_pm25"),
            F.min("low").alias("min_pm25"),
            F.max("high").alias("max_pm25"),
        )
    )
