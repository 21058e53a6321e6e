"""Run checkpointed streams that can stop at any point and resume without data loss or duplicates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazemill.functions.clock import epoch_hour
from hazemill.sources import files
from hazemill.sources.scratch import job_scratch, materialize
from hazemill.sources.tables import empty_dataframe
from hazemill.sources.versioned import LoadId, VersionedTable

BatchHandler = Callable[[DataFrame, LoadId], None]

_POLL_SECONDS = 10


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``every`` interval, such as ``"1 minute"``, the job processes available data and stops.
    """

    restart_folder: str
    every: str | None = None

    def each_load(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        on_poll: Callable[[], None] = lambda: None,
    ) -> None:
        """Call ``handler`` on each micro-batch with a load ID that is stable across replays.

        Blocks until the stream ends, calling ``on_poll`` every few seconds while it runs.
        """

        @job_scratch()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_metadata = files.read_json(
                batch.sparkSession, f"{self.restart_folder}/metadata"
            )
            handler(batch, LoadId(query_metadata["id"], batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", self.restart_folder).start()
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                on_poll()
        finally:
            query.stop()
        # If no data has arrived yet, process an empty batch so the tables exist for readers.
        if not files.list_names(stream.sparkSession, f"{self.restart_folder}/commits"):
            handler(
                empty_dataframe(stream.sparkSession, stream.schema), LoadId("start")
            )


def with_deduplication(ledger_path: str, handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to deduplicate by ``message_id``, however late a message is redelivered.

    Duplicates share their ``received_at``, so a batch reads the ledger only for its own hours. The
    ledger is committed last, so a batch replayed after a failure sees the same messages as new.
    """
    hour = epoch_hour("received_at")
    ledger = VersionedTable(
        SparkSession.active(), ledger_path, period=hour, keeps_history=False
    )

    def process_new_messages(batch: DataFrame, load_id: LoadId) -> None:
        if ledger.has(load_id):
            return
        hours = ledger.periods_of(batch)
        ledger_columns = ["message_id", "received_at"]
        seen = ledger.before(load_id, hours, batch.select(ledger_columns).schema)
        new_messages = materialize(
            batch.dropDuplicates(["message_id"]).join(seen, "message_id", "anti")
        )
        handler(new_messages, load_id)
        ledger.upsert(load_id, new_messages.select(ledger_columns))

    return process_new_messages


def load_partition_path(path: str, load_id: LoadId) -> str:
    """Return a load's partition path in an append-only table; replays overwrite it idempotently."""
    return f"{path}/load={load_id.writer}-{load_id.number:08d}"
