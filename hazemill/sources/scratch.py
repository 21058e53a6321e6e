"""Intermediate results, stored in the shared folder so that they survive executor loss.

All of this data is temporary. A job's spooled data is deleted when the job ends, other folders at
process exit, and checkpoints by Spark's ContextCleaner.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazemill.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PROCESS_FOLDER = f"scratch-{uuid.uuid4().hex}"
# Thread-local Spark property, inherited by child threads.
_JOB_FOLDER_KEY = "hazemill.jobFolder"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32
# Small row groups limit the buffer of each open writer and let several tasks read one partition.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 * 1024 * 1024),
}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if folder is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _temporary_folder(spark))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for files needed until the process exits."""
    parent = f"{shared_folder(spark)}/{_PROCESS_FOLDER}"
    if not files.exists(spark, parent):
        files.make_folder(spark, parent)
        files.remove_owned_folder_at_exit(spark, parent)
    return _unique_path(parent, prefix)


@contextmanager
def job_scratch() -> Iterator[None]:
    """Delete data spooled in this context on exit. Use for jobs that return only written output."""
    spark = SparkSession.active()
    sc = spark.sparkContext
    folder = new_scratch_path(spark, "job")
    previous_folder = sc.getLocalProperty(_JOB_FOLDER_KEY)
    sc.setLocalProperty(_JOB_FOLDER_KEY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_JOB_FOLDER_KEY, previous_folder)
        files.remove_owned_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame to compute it once and truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like ``materialize``, but write Parquet so later scans of large tables can prune columns.

    Iterative algorithms also need this: a checkpoint inherits its plan's size estimate and
    constraints, which grow with each iteration until query planning stalls.

    With ``partition_by``, each task writes rows directly to a compact file per partition. It sorts,
    and so may spill, only when its partition count exceeds the concurrent writer limit.
    """
    spark = rows.sparkSession
    job_folder = spark.sparkContext.getLocalProperty(_JOB_FOLDER_KEY)
    path = (
        _unique_path(job_folder, "spool")
        if job_folder
        else new_scratch_path(spark, "spool")
    )
    if partition_by:
        with _unsorted_writes(spark):
            rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
                path, partitionBy=partition_by
            )
    else:
        # Dictionary encoding costs more time than it saves on files read only a few times.
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    previous_limit = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, max(int(previous_limit), _MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, previous_limit)


def _temporary_folder(spark: SparkSession) -> str:
    folder = tempfile.mkdtemp(prefix="hazemill-")
    files.remove_owned_folder_at_exit(spark, folder)
    return folder


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
