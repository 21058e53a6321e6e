"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazemill.models import baseline, sequence, sequence_search, sweep
from hazemill.models.sequence_search import Space
from hazemill.models.window_regression import Settings
from hazemill.plans.calibration.bias import correct_table
from hazemill.plans.exploration.report import publish_reports
from hazemill.plans.ingest import audit, combine, legacy
from hazemill.plans.ingest.combine import IngestOptions
from hazemill.plans.ingest.refresh import refresh_corrected
from hazemill.schema import CORRECTED_TARGET
from hazemill.session import build_session
from hazemill.sources.raw_csv import RawFormat, read_raw_files
from hazemill.sources.sinks import write_table
from hazemill.sources.tables import read_with_schema, read_readings
from hazemill.streaming import gateway, raw_files
from hazemill.streaming.runner import Run

QUERY_PACKAGES = (
    "plans.ingest",
    "plans.exploration",
    "plans.calibration",
    "plans.features",
    "plans.graph",
    "plans.forecasts",
    "plans.alerts",
    "models",
    "streaming",
)


def prepare(
    spark: SparkSession,
    raw: str,
    processed: str,
    interim: str,
    keep_sites: bool = False,
    time_pattern: Sequence[str] = (),
    quoted_line_breaks: bool = False,
) -> None:
    """Combine a folder of raw CSV files into one reading table."""
    options = IngestOptions(
        keep_sites, RawFormat(tuple(time_pattern), quoted_line_breaks)
    )
    combine.prepare(spark, raw, processed, interim, options)


def import_tables(
    spark: SparkSession,
    table: str,
    combined: str,
    quarantine: str,
    also: Sequence[str] = (),
) -> None:
    """Combine Parquet reading tables of other tools, and quarantine rows without a valid time."""
    legacy.import_tables(spark, [table, *also], combined, quarantine)


def audit_raw(
    spark: SparkSession,
    raw: str,
    reports: str,
    time_pattern: Sequence[str] = (),
    quoted_line_breaks: bool = False,
) -> None:
    """Catalog the raw CSV files and list the lines that prepare drops."""
    raw_data = read_raw_files(spark, raw, RawFormat(time_pattern, quoted_line_breaks))
    audit.write_catalog(raw_data, f"{reports}/catalog")
    audit.quarantine_dropped_lines(raw_data, f"{reports}/dropped_lines")


def correct(spark: SparkSession, data: str, corrected: str, bias: str) -> None:
    """Write the station bias table and the corrected readings."""
    correct_table(spark, data, corrected, bias)


def refresh(
    spark: SparkSession,
    raw: str,
    processed: str,
    interim: str,
    keep_sites: bool = False,
    time_pattern: Sequence[str] = (),
    quoted_line_breaks: bool = False,
) -> None:
    """Run prepare and correct, skipping any stage that is up to date."""
    options = IngestOptions(
        keep_sites, RawFormat(tuple(time_pattern), quoted_line_breaks)
    )
    refresh_corrected(spark, raw, processed, interim, options)


def explore(
    spark: SparkSession, data: str, reports: str, registry: str | None = None
) -> None:
    """Write the report tables for the exploration charts."""
    publish_reports(spark, data, reports, registry).show(truncate=False)


def train_baseline(
    spark: SparkSession,
    data: str,
    model: str,
    reports: str,
    trees: int = baseline.FULL_SIZE.trees,
    depth: int = baseline.FULL_SIZE.depth,
    rate: float = baseline.FULL_SIZE.rate,
) -> None:
    """Fit, save and evaluate the boosted-tree baseline."""
    baseline.train_baseline(
        spark, data, model, reports, baseline.Boosting(trees, depth, rate)
    )


def score_baseline(
    spark: SparkSession, data: str, model: str, predictions: str
) -> None:
    """Apply a saved baseline model to a reading table."""
    write_table(baseline.score_baseline(spark, data, model), predictions)


def tune(
    spark: SparkSession,
    data: str,
    model: str,
    reports: str,
    trials: int = sweep.TRIALS,
    seconds: int = sweep.TIME_LIMIT_SECONDS,
) -> None:
    """Tune the per-station model's hyperparameters, then refit and evaluate the best model."""
    sweep.tune(spark, data, model, reports, trials, seconds)


def train_sequence(
    spark: SparkSession,
    corrected: str,
    model: str,
    reports: str,
    history_hours: int = Settings.history,
    forecast_hours: int = Settings.forecast,
    penalty: float = Settings.penalty,
    max_departure: float = Settings.max_departure,
) -> None:
    """Fit, save and evaluate the quantile model on bias-corrected readings."""
    settings = Settings(history_hours, forecast_hours, penalty, max_departure)
    sequence.train_sequence(spark, corrected, model, reports, settings)


def tune_sequence(
    spark: SparkSession,
    corrected: str,
    model: str,
    reports: str,
    trials: int = sweep.TRIALS,
    seconds: int = sweep.TIME_LIMIT_SECONDS,
    history_hours: tuple[int, int] = Space.history,
    penalty: tuple[float, float] = Space.penalty,
    max_departure: tuple[float, float] = Space.max_departure,
) -> None:
    """Tune the quantile model within the given bounds, then refit and evaluate the best model."""
    space = Space(history_hours, penalty, max_departure)
    sequence_search.tune_sequence(
        spark, corrected, model, reports, space, trials, seconds
    )


def forecast(spark: SparkSession, corrected: str, model: str, forecasts: str) -> None:
    """Forecast the hours after each station's latest reading with a saved quantile model."""
    readings_df = read_readings(spark, corrected, CORRECTED_TARGET)
    write_table(sequence.forecast_ahead(readings_df, model), forecasts)


def follow_files(
    spark: SparkSession,
    landing: str,
    output: str,
    restart: str,
    every: str | None = None,
    time_pattern: Sequence[str] = (),
    quoted_line_breaks: bool = False,
) -> None:
    """Ingest raw CSV files as they arrive in a landing directory."""
    raw_format = RawFormat(time_pattern, quoted_line_breaks)
    raw_files.ingest_files(spark, landing, output, Run(restart, every), raw_format)


def follow_messages(
    spark: SparkSession,
    messages: str,
    sensors: str,
    units: str,
    output: str,
    restart: str,
    every: str | None = None,
) -> None:
    """Validate and standardize raw device messages as they arrive."""
    lookups = read_with_schema(spark, sensors, "sensors"), read_with_schema(
        spark, units, "unit_factors"
    )
    gateway.ingest_messages(messages, *lookups, output, Run(restart, every))


def query(
    spark: SparkSession,
    name: str,
    tables: str,
    result: str | None = None,
    output: str | None = None,
) -> None:
    """Run a named query and show its rows or save them to --result.

    Files written by the query itself are kept only if --output is set.
    """
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query named {name}; 'hazemill list' shows them all"
        )
    if output and "output" not in inspect.signature(queries[name]).parameters:
        raise ValueError(
            f"{name} writes nothing of its own; save its rows with --result"
        )
    result_df = queries[name](spark, tables, **({"output": output} if output else {}))
    if result:
        write_table(result_df, result)
    else:
        result_df.show()


_COMMANDS = (
    prepare,
    import_tables,
    audit_raw,
    correct,
    refresh,
    explore,
    train_baseline,
    score_baseline,
    tune,
    train_sequence,
    tune_sequence,
    forecast,
    follow_files,
    follow_messages,
    query,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"hazemill.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand. On invalid input, exit with an error message instead of a traceback."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, function in discover_queries().items():
            print(f"{name:32}{function.__doc__}")
        return
    try:
        command(spark or build_session(f"hazemill {command.__name__}"), **args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"hazemill: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required parameters to positionals and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="hazemill", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif default is None:
                subparser.add_argument(flag)
            elif default is False:
                subparser.add_argument(flag, action="store_true")
            elif default == ():
                subparser.add_argument(
                    flag, action="append", default=[], help="(may be repeated)"
                )
            elif isinstance(default, tuple):
                arg_type = type(default[0])
                subparser.add_argument(
                    flag, type=arg_type, nargs=2, default=default, help=str(default)
                )
            else:
                subparser.add_argument(
                    flag, type=type(default), default=default, help=f"({default})"
                )
    return parser
