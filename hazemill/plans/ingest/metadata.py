"""Raw files without a time column, such as site lists, saved as metadata instead of rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.session import run_concurrently, max_group_rows
from hazemill.sources import files
from hazemill.sources.raw_csv import RawFiles, stem


def extract_metadata_fields(raw: RawFiles) -> DataFrame:
    """Unpivot metadata files to one row per non-empty data line and header column."""
    lines = raw.metadata_lines().filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return lines.select(
        "*", F.posexplode("column_names").alias("place", "column_name")
    ).select(
        stem().alias("stem"),
        "line_no",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.get("fields", "place").alias("field_value"),
    )


def write_metadata(raw: RawFiles, folder: str) -> None:
    """Write each metadata file as ``STEM_metadata.csv`` with its canonical header.

    One Spark job writes all files. Each output is a folder of part files, each with a header row.
    """
    spark = raw.lines.sparkSession
    files.require_replaceable(spark, folder, "*_metadata.csv,stem=*")
    lines_per_part = max_group_rows(spark)
    line_index = F.col("line_no") - 1
    header = _to_csv_line("column_names")
    record = F.when(F.col("line") != "", _to_csv_line("fields")).otherwise("")
    text = (
        F.when(line_index == 0, header)
        .when(line_index % lines_per_part == 0, F.concat_ws("\n", header, record))
        .otherwise(record)
    )
    (
        raw.metadata_lines()
        .select(stem().alias("stem"), "line_no", text.alias("text"))
        .repartition("stem", F.floor(line_index / lines_per_part))
        .sortWithinPartitions("stem", "line_no")
        .drop("line_no")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=lines_per_part, partitionOverwriteMode="static")
        .partitionBy("stem")
        .text(folder)
    )
    partition_paths = files.list_partition_folders(spark, folder, "stem")

    def rename_partition(name: str) -> None:
        files.rename(spark, partition_paths[name], f"{folder}/{name}_metadata.csv")

    run_concurrently(spark, rename_partition, partition_paths, files.PARALLEL_CALLS)


def _to_csv_line(fields: str) -> Column:
    def escape_field(field: Column) -> Column:
        quote = F.lit('"')
        quoted_field = F.concat(quote, F.replace(field, quote, F.lit('""')), quote)
        return F.when(field.rlike('[",\n]'), quoted_field).otherwise(field)

    return F.array_join(F.transform(fields, escape_field), ",", null_replacement="")
