"""Read a folder of CSV files with different schemas in one scan, using each file's own header.

Spark's CSV reader applies one schema to all files and does not expose line numbers, so the files
are scanned as text, in input splits, and each line is parsed with ``from_csv``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.clock import parse_time, parse_time_as
from hazemill.functions.values import canonical_header, evaluate_once, case_when
from hazemill.operators.joins import join_lookup
from hazemill.sources.raw_lines import number_lines, scan_lines
from hazemill.sources.scratch import materialize
from hazemill.sources.sinks import CSV_DIALECT

# Supported timestamp layouts, in priority order, and the columns each one requires.
TIME_LAYOUTS = {
    "date_time": ("date", "time"),
    "datetime": ("datetime",),
    "date": ("date",),
    "timestamp": ("timestamp",),
}
NO_TIME_LAYOUT = "none"
TIME_PARTS = tuple(
    dict.fromkeys(part for parts in TIME_LAYOUTS.values() for part in parts)
)


@dataclass(frozen=True)
class RawFormat:
    """Parsing options for files with non-ISO timestamps or multiline records.

    ``time_patterns`` are Spark datetime patterns, tried in order on non-ISO timestamps.
    With ``quoted_line_breaks``, a quoted field may span lines; its line breaks are normalized to LF.
    """

    time_patterns: Sequence[str] = ()
    quoted_line_breaks: bool = False


DEFAULT_FORMAT = RawFormat()


@dataclass(frozen=True)
class RawFiles:
    """The numbered ``lines`` of a set of CSV files and the ``headers`` that describe each file.

    Each line is parsed with the smallest field count in ``widths`` that covers its file's columns.
    """

    lines: DataFrame
    headers: DataFrame
    widths: Sequence[int]
    time_patterns: Sequence[str] = ()

    def timed_headers(self) -> DataFrame:
        """Return the headers of files with a time column; all other files are metadata."""
        return self.headers.filter(F.col("time_layout") != NO_TIME_LAYOUT)

    def records(self, column_mapping: Mapping[str, str]) -> DataFrame:
        """Parse the data rows of files with a time column into ``timestamp`` and string fields.

        ``column_mapping`` maps output column names to canonical header names. Invalid timestamps,
        empty fields and fields missing from the file or line become null.
        """
        field_names = list(dict.fromkeys([*TIME_PARTS, *column_mapping.values()]))
        field_indices = F.transform(
            F.lit(field_names),
            lambda name: (F.array_position("column_names", name) - 1).cast("int"),
        )
        layouts = (
            self.timed_headers()
            .withColumn("places", field_indices)
            .drop("column_names")
        )

        def get_field(name: str) -> Column:
            return F.get("fields", F.col("places")[field_names.index(name)])

        def concat_fields(parts: tuple[str, ...]) -> Column:
            return reduce(
                lambda acc, col: F.concat(acc, F.lit(" "), col), map(get_field, parts)
            )

        raw_time = case_when(
            (F.col("time_layout") == name, concat_fields(parts))
            for name, parts in TIME_LAYOUTS.items()
        )
        timestamp = F.coalesce(
            parse_time(raw_time),
            *(parse_time_as(raw_time, p) for p in self.time_patterns),
        )
        return self._parsed(self.lines.filter("line_no > 1"), layouts).select(
            *self.lines.columns,
            evaluate_once(timestamp).alias("timestamp"),
            *(
                get_field(header_name).alias(name)
                for name, header_name in column_mapping.items()
            ),
        )

    def metadata_lines(self) -> DataFrame:
        """Return all metadata file lines with aligned ``column_names`` and ``fields`` arrays."""
        metadata_headers = self.headers.filter(
            F.col("time_layout") == NO_TIME_LAYOUT
        ).drop("time_layout")
        parsed = self._parsed(self.lines, metadata_headers)
        return parsed.withColumn("fields", F.slice("fields", 1, F.size("column_names")))

    def _parsed(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        return _with_fields(
            join_lookup(lines, headers, ["file_name"], "inner"), self.widths
        )


def read_raw_files(
    spark: SparkSession, folder: str, raw_format: RawFormat = DEFAULT_FORMAT
) -> RawFiles:
    """Read the ``*.csv`` files in a folder."""
    return index_lines(scan_lines(spark, folder), raw_format)


def index_lines(
    scanned_lines: DataFrame, raw_format: RawFormat = DEFAULT_FORMAT
) -> RawFiles:
    """Assign per-file line numbers to the direct output of a scan and parse the headers."""
    lines, header_lines = number_lines(scanned_lines, raw_format.quoted_line_breaks)
    unquoted = F.regexp_replace("line", '"[^"]*"', "")
    header_lines = header_lines.withColumn("width", F.size(F.split(unquoted, ",")))
    width_buckets = (
        header_lines.groupBy(F.ceil(F.log2("width"))).agg(F.max("width")).collect()
    )
    widths = sorted(width for _, width in width_buckets) or [1]
    names = F.transform(F.slice("fields", 1, F.col("width")), canonical_header)
    parsed = _with_fields(header_lines, widths).select(
        "file_name", "width", names.alias("column_names")
    )
    headers = materialize(parsed.withColumn("time_layout", _detect_time_layout()))
    return RawFiles(lines, headers, widths, raw_format.time_patterns)


def stem() -> Column:
    """Return ``file_name`` without the ``.csv`` extension."""
    return F.left("file_name", F.length("file_name") - len(".csv"))


def _with_fields(lines: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Add a ``fields`` array with at least the first ``width`` CSV fields of ``line``."""

    def parse_fields(width: int) -> Column:
        names = [f"field_{i}" for i in range(width)]
        record = F.from_csv(
            "line", ", ".join(f"{name} string" for name in names), CSV_DIALECT
        )
        # Bind the record to a lambda argument so the line is parsed once, not once per field.
        return F.transform(
            F.array(record), lambda row: F.array(*(row[name] for name in names))
        )[0]

    fields = case_when(
        (F.col("width") <= width, parse_fields(width)) for width in widths
    )
    return lines.withColumn("fields", evaluate_once(fields))


def _detect_time_layout() -> Column:
    def has_columns(names: tuple[str, ...]) -> Column:
        return F.size(F.array_except(F.lit(list(names)), "column_names")) == 0

    matched_layout = case_when(
        (has_columns(parts), name) for name, parts in TIME_LAYOUTS.items()
    )
    return matched_layout.otherwise(NO_TIME_LAYOUT)
