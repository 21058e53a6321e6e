"""Exploration job that builds all chart tables in one run, mostly from two shared aggregates."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.plans.calibration import diagnostics
from hazemill.plans.exploration import profile, totals, trends
from hazemill.plans.ingest.registry import match_counts
from hazemill.schema import TARGET
from hazemill.session import run_concurrently
from hazemill.sources.scratch import job_scratch, spool
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import read_readings, read_registry


@job_scratch()
def publish_reports(
    spark: SparkSession,
    data_path: str,
    report_folder: str,
    registry_path: str | None = None,
) -> DataFrame:
    """Write each exploration table to its own folder and return their row counts.

    The registry may be Parquet or CSV. Its report is skipped if ``registry_path`` is None.
    """
    readings = read_readings(spark, data_path)
    hourly_totals, daily_totals = run_concurrently(
        spark,
        spool,
        [
            totals.compute_subtotals(readings, ["source", "date", "hour"]),
            totals.compute_subtotals(
                readings, [*profile.get_text_columns(readings), "date"], [TARGET]
            ),
        ],
    )
    errors, ranking = diagnostics.compute_errors_and_ranking(readings, daily_totals)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "lag_rolling_summary": partial(profile.summarize_features, readings),
        "summary_statistics": partial(profile.summarize, readings),
        "weekly_station_vs_network": partial(
            trends.top_station_vs_network, readings, daily_totals
        ),
        "calibration_error_boxes": partial(diagnostics.error_boxes, errors, ranking),
        "calibration_error_stats": lambda: ranking,
        "text_column_profile": partial(profile.profile_text, daily_totals),
        "source_coverage": partial(profile.source_spans, hourly_totals),
        "pollutant_missing_ratios": partial(profile.missing_ratios, hourly_totals),
        "top_source_daily_means": partial(trends.top_source_trend, hourly_totals),
        "seasonal_pm25_profile": partial(trends.seasonal_profile, hourly_totals),
        "daily_pollutant_correlation": partial(
            trends.pollutant_correlations, hourly_totals
        ),
    }
    if registry_path is not None:
        registry = read_registry(spark, registry_path)
        report_builders["registry_match_counts"] = partial(
            match_counts, daily_totals, registry
        )

    def publish_report(name: str) -> DataFrame:
        report_df = write_table(report_builders[name](), f"{report_folder}/{name}")
        return report_df.agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, publish_report, report_builders)
    )
