"""Live dashboard tables, updated incrementally from the stream of typed sensor messages.

Each job takes the stream, an output folder and a ``Run``, and returns a snapshot of its table
when the stream ends. The tables store sums alongside means so that late messages can be merged in.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.clock import epoch_hour, hour_start, hours
from hazemill.operators.joins import join_lookup
from hazemill.schema import SENSOR_POLLUTANTS, TARGET
from hazemill.sources.scratch import materialize
from hazemill.sources.sinks import write_table
from hazemill.sources.versioned import LoadId, VersionedTable
from hazemill.streaming.runner import Run, load_partition_path, with_deduplication

# A larger gap between event time and receive time means a late message or device clock skew.
CLOCK_TOLERANCE_HOURS = 1

_STATE_BUCKETS = 256


def is_on_time() -> Column:
    """Check that a message has a sensor ID and was received within an hour of its event time."""
    delay = F.abs(F.col("received_at") - F.col("measured_at"))
    has_keys = F.isnotnull("sensor_id") & F.isnotnull("measured_at")
    return has_keys & (delay <= hours(CLOCK_TOLERANCE_HOURS))


def sensor_hour_table(spark: SparkSession, path: str, time_col: str) -> VersionedTable:
    """Return a versioned table keyed by sensor and an hour-aligned timestamp column."""
    return VersionedTable(spark, path, ["sensor_id", time_col], epoch_hour(time_col))


def maintain_hourly_means(feed: DataFrame, output: str, run: Run) -> DataFrame:
    """Maintain hourly pollutant means per sensor; late and null-key messages go to ``set_aside``."""
    table = sensor_hour_table(feed.sparkSession, f"{output}/hourly_means", "hour_start")
    sum_columns = {"messages": F.lit(1).cast("bigint")}
    for name in SENSOR_POLLUTANTS:
        sum_columns |= {
            f"{name}_sum": F.col(name),
            f"{name}_n": F.isnotnull(name).cast("bigint"),
        }

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        means = [
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name)
            for name in SENSOR_POLLUTANTS
        ]
        totals = (F.sum(name).alias(name) for name in sum_columns)
        return df.groupBy("sensor_id", "hour_start").agg(*means, *totals)

    def process_batch(messages: DataFrame, load_id: LoadId) -> None:
        write_table(
            messages.filter(~is_on_time()),
            load_partition_path(f"{output}/set_aside", load_id),
        )
        hour = hour_start(epoch_hour("measured_at")).alias("hour_start")
        partial_sums = (
            messages.filter(is_on_time())
            .withColumns(sum_columns)
            .select("sensor_id", hour, *sum_columns)
        )
        table.merge(load_id, partial_sums, aggregate_by_hour)

    run.each_load(feed, with_deduplication(f"{output}/ledger", process_batch))
    return table.read().select(
        "sensor_id", "hour_start", "messages", *SENSOR_POLLUTANTS
    )


def maintain_rolling_stats(feed: DataFrame, output: str, run: Run) -> DataFrame:
    """Maintain each sensor's mean and maximum PM2.5 over three-hour windows that slide hourly."""
    table = sensor_hour_table(feed.sparkSession, f"{output}/smoothed", "window_start")

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy("sensor_id", "window_start", "window_end").agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("mean_pm25"),
            F.max("max_pm25").alias("max_pm25"),
            F.sum("total").alias("total"),
        )

    def process_batch(messages: DataFrame, load_id: LoadId) -> None:
        windowed = messages.withColumn(
            "window", F.window("measured_at", "3 hours", "1 hour")
        )
        partial_aggs = windowed.select(
            "sensor_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.lit(1).cast("bigint").alias("n"),
            F.col(TARGET).alias("max_pm25"),
            F.col(TARGET).alias("total"),
        )
        table.merge(load_id, partial_aggs, aggregate_by_window)

    run.each_load(
        select_valid_pm25(feed), with_deduplication(f"{output}/ledger", process_batch)
    )
    return table.read().drop("total")


def maintain_latest_state(
    feed: DataFrame, sensors: DataFrame, output: str, run: Run
) -> DataFrame:
    """Maintain each sensor's latest message. An older one can only advance ``last_received_at``.

    Selecting the latest message is idempotent, so no deduplication ledger is needed.
    """
    bucket = F.pmod("sensor_id", F.lit(_STATE_BUCKETS))
    table = VersionedTable(
        feed.sparkSession, f"{output}/sensor_state", ["sensor_id"], bucket
    )
    message_columns = ["message_id", "measured_at", *SENSOR_POLLUTANTS]

    def get_latest_state(df: DataFrame) -> DataFrame:
        latest_message = F.max_by(
            F.struct(*message_columns), F.struct("measured_at", "message_id")
        )
        states = df.groupBy("sensor_id").agg(
            latest_message.alias("current"),
            F.max("last_received_at").alias("last_received_at"),
        )
        return states.select("sensor_id", "current.*", "last_received_at")

    def get_latest_state_with_city(df: DataFrame) -> DataFrame:
        return join_lookup(
            get_latest_state(df), sensors.select("sensor_id", "city"), ["sensor_id"]
        )

    def process_batch(messages: DataFrame, load_id: LoadId) -> None:
        changes = get_latest_state(
            messages.withColumnRenamed("received_at", "last_received_at")
        )
        table.merge(load_id, materialize(changes), get_latest_state_with_city)

    not_future_dated = F.col("measured_at") <= F.col("received_at") + hours(
        CLOCK_TOLERANCE_HOURS
    )
    run.each_load(
        feed.filter(F.isnotnull("sensor_id") & not_future_dated), process_batch
    )
    return table.read().select(
        "sensor_id",
        "city",
        "message_id",
        "measured_at",
        "last_received_at",
        *SENSOR_POLLUTANTS,
    )


def select_valid_pm25(feed: DataFrame) -> DataFrame:
    """Select on-time messages with a non-null PM2.5 value, dropping the other measurements."""
    valid_messages = feed.filter(is_on_time() & F.isnotnull(TARGET))
    return valid_messages.select(
        "message_id", "sensor_id", "measured_at", "received_at", TARGET
    )
