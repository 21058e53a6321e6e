"""Read a folder's ``*.csv`` files in input splits as numbered lines or records.

A very large file may be stored as a folder of the same name containing consecutive part files.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemill.operators.groups import repartition_across_cores
from hazemill.operators.joins import join_lookup
from hazemill.operators.series import group_series, running_max, running_sum
from hazemill.session import run_concurrently, max_group_rows, enable_pickle_by_value
from hazemill.sources import files
from hazemill.sources.scratch import new_scratch_path, materialize, spool
from hazemill.sources.tables import ANY_FILE_AGE_OPTIONS

# Spark's readers skip these files as hidden, so they are copied under prefixed names.
HIDDEN_FILES = "{[_.]*.csv,.csv}"
_PREFIX = "copy-of-"

_SPLIT = ["file_name", "part", "offset"]

# Approximate number of lines in a full 128 MB input split.
_LINES_PER_SPLIT = 1_000_000

# Matches a line that ends inside a quoted field when parsed from the start of a field.
_ENDS_QUOTED = r'(?s)\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a folder's CSV files as text lines, for use with ``number_lines``."""
    copies = new_scratch_path(spark, "hidden-files")
    prefix_by_folder = {folder: ""} | (
        {copies: _PREFIX} if copy_hidden(spark, folder, copies) else {}
    )
    scans = (
        _with_file_metadata(
            spark.read.text(path, recursiveFileLookup=True), path, prefix
        )
        for path, prefix in prefix_by_folder.items()
    )
    return reduce(DataFrame.union, scans)


def stream_lines(spark: SparkSession, folder: str, copies: str) -> DataFrame:
    """Stream lines like ``scan_lines``. Refresh ``copies`` with ``copy_hidden`` while it runs."""
    copy_hidden(spark, folder, copies)
    files.make_folder(spark, copies)
    reader = spark.readStream.options(recursiveFileLookup=True, **ANY_FILE_AGE_OPTIONS)
    visible_lines = _with_file_metadata(reader.text(folder), folder, "")
    return visible_lines.union(
        _with_file_metadata(reader.text(copies), copies, _PREFIX)
    )


def copy_hidden(spark: SparkSession, folder: str, copies: str) -> bool:
    """Copy hidden CSV files not yet in ``copies``; return whether any hidden CSV files exist."""
    files.require_exists(spark, folder, "raw folder")
    hidden_files = files.list_matching(spark, folder, HIDDEN_FILES)

    def copy_if_missing(name: str) -> None:
        if not files.exists(spark, f"{copies}/{_PREFIX}{name}"):
            files.copy_atomically(spark, f"{folder}/{name}", copies, _PREFIX + name)

    run_concurrently(spark, copy_if_missing, hidden_files, files.PARALLEL_CALLS)
    return bool(hidden_files)


def number_lines(
    scanned_lines: DataFrame, quoted_line_breaks: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return all lines (``file_name``, ``line_no``, ``line``) and the first line of each file.

    A line number is the position within the split plus the line count of the file's earlier splits,
    which avoids sorting or copying the text. With ``quoted_line_breaks``, multiline records are
    merged while the lines are still in file order.
    """
    indexed_lines = _with_fixed_splits(scanned_lines).withColumn(
        "place", F.monotonically_increasing_id()
    )
    splits = indexed_lines.groupBy(_SPLIT).agg(
        F.count("*").alias("size"),
        F.max("place").alias("last"),
        F.min_by(F.when(F.col("offset") == 0, F.col("line")), "place").alias("line"),
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("part", "offset")
    )
    splits = materialize(splits.withColumn("end", cumulative_count))
    line_offsets = splits.selectExpr(*_SPLIT, "end - last AS shift")
    lines = join_lookup(indexed_lines, line_offsets, _SPLIT, "inner").select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )
    header_lines = splits.filter("end = size").select("file_name", "line")
    if quoted_line_breaks:
        lines = join_quoted_lines(lines)
        header_lines = materialize(lines.filter("line_no = 1"))
    return (
        _repartition_if_needed(lines, splits.agg(F.sum("size")).first()[0] or 0),
        header_lines,
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge each record with quoted line breaks into one row, keeping its first line number.

    Each line preserves, toggles or resets the quote state (open or closed). The state after a line
    follows from the last reset and the toggles since, so files need not be read sequentially.
    Records that can be resolved within a partition are merged there; only the rest are shuffled.
    """
    line = F.col("line")
    opens_quote, stays_open = (
        text.rlike(_ENDS_QUOTED) for text in (line, F.concat(F.lit('"'), line))
    )
    flagged_lines = lines.withColumns(
        {"opens": opens_quote.cast("int"), "stays": stays_open.cast("int")}
    )
    flagged_lines = flagged_lines.withColumn("whole", F.lit(False))
    enable_pickle_by_value()
    merge_lines = partial(
        _join_within_partition, max_lines=max_group_rows(lines.sparkSession)
    )
    df = spool(flagged_lines.mapInArrow(merge_lines, flagged_lines.schema))
    complete = df.filter("whole").select(lines.columns)
    unresolved = df.filter("NOT whole")
    return (
        complete
        if unresolved.isEmpty()
        else complete.unionByName(_join_across_partitions(spool(unresolved)))
    )


def _join_within_partition(
    batches: Iterator[pa.RecordBatch], max_lines: int
) -> Iterator[pa.RecordBatch]:
    """Merge records whose boundaries can be inferred from adjacent lines and flag them ``whole``."""
    # Quote state carried over from the previous batch: 1 = open, 0 = closed, -1 = unknown.
    carried_state = {}
    for batch in filter(len, batches):
        file_names = batch["file_name"]
        row_indices = np.arange(len(batch))
        line_nos, opens_quote, stays_open = (
            batch[name].to_numpy() for name in ("line_no", "opens", "stays")
        )
        same_file = pc.equal(file_names[1:], file_names[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_consecutive = np.append(False, same_file & (np.diff(line_nos) == 1))
        state_before = np.where(line_nos == 1, 0, -1)
        state_before[0] = carried_state.get(
            (file_names[0].as_py(), line_nos[0]), state_before[0]
        )

        is_reset = (state_before >= 0) | (opens_quote == stays_open)
        toggles = np.cumsum(opens_quote > stays_open)
        parity_offsets = np.where(state_before == 1, stays_open, opens_quote) + toggles
        segment_starts = np.maximum.accumulate(
            np.where(is_reset | ~is_consecutive, row_indices, 0)
        )
        state_after = np.where(
            is_reset[segment_starts], (parity_offsets[segment_starts] + toggles) % 2, -1
        )
        state_before = np.where(is_consecutive, np.roll(state_after, 1), state_before)
        carried_state = {(file_names[-1].as_py(), line_nos[-1] + 1): state_after[-1]}

        starts = np.flatnonzero((state_before == 0) | ~is_consecutive)
        sizes = np.diff(starts, append=len(batch))
        is_complete = (
            (state_before[starts] == 0)
            & (state_after[starts + sizes - 1] == 0)
            & (sizes <= max_lines)
        )
        complete_mask = np.repeat(is_complete, sizes)
        output_indices = np.flatnonzero((state_before == 0) | ~complete_mask)
        record_lines = pa.ListArray.from_arrays(
            np.append(output_indices, len(batch)), batch["line"]
        )
        text = pc.binary_join(record_lines, pa.scalar("\n", batch["line"].type))
        columns = dict(zip(batch.column_names, batch.take(output_indices).columns))
        yield pa.record_batch(
            columns | {"line": text, "whole": complete_mask[output_indices]}
        )


def _join_across_partitions(flagged_lines: DataFrame) -> DataFrame:
    """Merge lines across partitions. Complete records preserve quote state and may be omitted."""
    line = F.col("line")
    line_no = F.col("line_no")
    columns = ["file_name", "line_no", "line"]
    series = group_series(flagged_lines, ["line_no"], ["file_name"])
    series = running_sum(series, "flips", F.expr("int(opens > stays)"))
    reset_state = F.struct(line_no, F.expr("flips + opens").alias("phase"))
    series = running_max(
        series, "settled", F.when(F.expr("opens = stays"), reset_state)
    )
    is_open = (F.col("flips") + F.nvl("settled.phase", F.lit(0))) % 2
    df = running_sum(series, "ended", 1 - is_open).rows

    spark = flagged_lines.sparkSession
    record_keys = ["file_name", "record"]
    df = spool(df.select(*columns, is_open.alias("open"), F.col("ended")))
    df = df.withColumn("record", F.col("ended") + F.col("open"))
    is_unclosed = (F.min("open") == 1) | (F.count("*") > max_group_rows(spark))
    spans = df.groupBy(record_keys).agg(
        F.min(line_no).alias("start"), is_unclosed.alias("endless")
    )
    if unclosed := spans.filter("endless").first():
        raise ValueError(
            f"A quote in line {unclosed.start} of {unclosed.file_name} is not closed"
        )
    record_lines = F.sort_array(F.collect_list(F.struct(line_no, line)))["line"]
    records = df.groupBy(record_keys).agg(
        F.min(line_no), F.array_join(record_lines, "\n")
    )
    return spool(records.drop("record").toDF(*columns))


def _with_file_metadata(text: DataFrame, folder: str, prefix: str) -> DataFrame:
    """Tag each line with its input split and the top-level entry of ``folder`` it came from."""
    # This runs per line, where regex extraction would cost several times as much as the read.
    path = F.concat("_metadata.file_path", F.lit("/"))
    num_segments = files.depth(text.sparkSession, folder) + 2
    has_host = F.substring_index(path, "/", 2).endswith("/")
    with_host, without_host = (
        F.substring_index(path, "/", count)
        for count in (num_segments + 2, num_segments)
    )
    entry = F.substring_index(
        F.when(has_host, with_host).otherwise(without_host), "/", -1
    )
    # Paths are percent-encoded, but a plus sign is literal and must not be decoded as a space.
    decoded = F.url_decode(F.replace(entry, F.lit("+"), F.lit("%2B")))
    name = F.when(entry.contains("%"), decoded).otherwise(entry)
    return text.filter(entry.rlike(r"^[^_.].*\.csv\z")).select(
        F.substr(name, F.lit(len(prefix) + 1)).alias("file_name"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line"),
    )


def _with_fixed_splits(scanned_lines: DataFrame) -> DataFrame:
    """Plan the scan once; replanning would recompute its splits from the current executors."""
    spark = scanned_lines.sparkSession
    jdf = scanned_lines._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _repartition_if_needed(lines: DataFrame, count: int) -> DataFrame:
    """Repartition before the expensive parsing step if there are too few splits to use all cores."""
    spark = lines.sparkSession
    if (
        max_group_rows(spark)
        < count
        < spark.sparkContext.defaultParallelism * _LINES_PER_SPLIT
    ):
        return repartition_across_cores(lines, "file_name", "line_no")
    return lines
