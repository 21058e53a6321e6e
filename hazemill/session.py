"""SparkSession setup and the size thresholds that operators use to choose an execution strategy."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS = "spark.hazemill.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.hazemill.maxBroadcastBytes"
MAX_FILES_PER_BATCH = "spark.hazemill.maxFilesPerBatch"

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Iterative and streaming jobs rerun the same plans; these settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hazemill", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def max_files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of input files per micro-batch; 0 means no limit."""
    return int(spark.conf.get(MAX_FILES_PER_BATCH, "0"))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys when parsing JSON objects; the last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def allow_nanosecond_timestamps(spark: SparkSession) -> None:
    """Configure the session to read Parquet nanosecond timestamps as longs instead of failing."""
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")


def time_zone_ids(spark: SparkSession) -> list[str]:
    """Return the IANA time zone IDs that Spark's JVM supports; Spark fails on any other name."""
    java = spark._jvm.java
    return sorted(
        java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    )


def enable_pickle_by_value() -> None:
    """Pickle this package by value so its functions run on executors where it is not installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run a Spark action for each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
