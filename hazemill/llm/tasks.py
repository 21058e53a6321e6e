"""Spark session setup required to run the operators' Python tasks."""

from pyspark.sql import SparkSession

from hazemill.llm.batches import SLICE_BYTES
from hazemill.session import enable_pickle_by_value

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship code with tasks by pickling it by value, and cap the Arrow batch size unless already set.

    Each batch is held off-heap in the JVM and copied several times in Python. At Spark's default of
    64 MB, that exceeds the spare memory of a small executor.
    """
    enable_pickle_by_value()
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(SLICE_BYTES))
