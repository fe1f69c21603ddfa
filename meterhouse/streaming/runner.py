"""Start a stream with its checkpoint and state store, and write its micro-batches exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterhouse.session import session_settings
from meterhouse.sources.inputs import stream_input
from meterhouse.warehouse.layout import Warehouse

# Each state partition writes a file per batch, so use few partitions when the state is known to be small.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}

# Use RocksDB for state that may outgrow the heap, keeping the session's shuffle partition count.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available files and stops. Setting ``every`` to an interval such as
    ``"1 minute"`` polls for new files until the stream is stopped.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Stream:
    """A named streaming query that checkpoints in a warehouse."""

    warehouse: Warehouse
    name: str
    pace: Pace = AVAILABLE_NOW

    @property
    def folder(self) -> str:
        """The checkpoint directory, relative to the warehouse root."""
        return f"streams/{self.name}"

    def read(self, data_dir: str, table_name: str) -> DataFrame:
        return stream_input(
            self.warehouse.spark, data_dir, table_name, self.pace.files_per_batch
        )

    def run(
        self, writer: DataStreamWriter, state_conf: Mapping[str, str] | None = None
    ) -> None:
        """Start the streaming query and block until it terminates."""
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.warehouse.path(self.folder)
        ).trigger(**trigger)
        # A query copies the session's settings when it starts.
        with session_settings(self.warehouse.spark, state_conf or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self, df: DataFrame, sink: Callable[[DataFrame, str], None]
    ) -> None:
        """Pass each micro-batch to ``sink``, with a batch marker that is stable across replays."""
        self.run(
            df.writeStream.foreachBatch(
                lambda batch_df, batch_id: sink(batch_df, f"{self.name}/{batch_id}")
            )
        )

    def for_each_result(
        self,
        aggregated_df: DataFrame,
        mode: str,
        state_conf: Mapping[str, str],
        sink: Callable[[DataFrame], None],
    ) -> None:
        """Pass an aggregation's changed groups (``update`` mode) or all groups (``complete`` mode) to ``sink``.

        The values are running totals rather than deltas, so writing them is idempotent.
        """
        self.run(
            aggregated_df.writeStream.outputMode(mode).foreachBatch(
                lambda batch_df, _: sink(batch_df)
            ),
            state_conf,
        )
