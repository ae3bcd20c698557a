"""Shared sources and query startup logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from shopmart.schemas import Entity
from shopmart.session import apply_default_settings, single_process_settings
from shopmart.sizing import bounded_tasks
from shopmart.sources.files import Location
from shopmart.sources.releases import Change, PublishedTables
from shopmart.sources.scratch import Scratch

RawStreams = Mapping[Entity, DataFrame]

# Number of batches a live table's reader can lag behind before the files it reads are reused.
READABLE_BATCHES = 10

# Defaults used unless the session configures its own state store. State grows with the number of
# keys, so it is kept on disk in RocksDB instead of on the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default Spark ignores files that are a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def raw_stream(
    entity: Entity, folder: Location, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream raw rows from the Parquet files in a directory, such as an append-only raw table."""
    # Spark puts a partition column last, and matches the columns of later batches by position.
    schema = StructType(
        sorted(entity.raw.schema, key=lambda c: c.name == "_execution_date")
    )
    return (
        file_reader(folder.spark, files_per_batch).schema(schema).parquet(str(folder))
    )


def trigger(interval: str | None) -> dict:
    """Return trigger options: every `interval` (e.g. '1 minute'), or `availableNow` if unset."""
    return {"processingTime": interval} if interval else {"availableNow": True}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's `rows`, which may be read only once, and the helpers needed to apply them.

    `stored(name, schema, keys)` reads a table's snapshot from before the batch. `keep(df)`
    materializes a DataFrame for reuse until the batch ends.
    """

    rows: DataFrame
    stored: Callable[..., DataFrame]
    keep: Callable[[DataFrame], DataFrame]


class LiveTable(ABC):
    """Base class for a table maintained from raw streams. `folder` also holds its checkpoint.

    Each batch's changes are committed in one release together with the batch ID. Readers never see
    a partial batch, and writes are idempotent when Spark replays a batch after a restart.
    """

    output_mode = "update"

    def __init__(self, folder: Location):
        self.folder = folder
        self.tables = PublishedTables(folder / "tables", READABLE_BATCHES)

    @abstractmethod
    def updates(self, raw_streams: RawStreams) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `changes`."""

    @abstractmethod
    def changes(self, batch: MicroBatch) -> Mapping[str, Change]:
        """Return the changes to publish for one micro-batch, keyed by table name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        release = self.tables.release()
        if batch_id <= release.notes.get("batch_id", -1):
            # Force evaluation of the replayed batch, or Spark will not commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with bounded_tasks(self.folder.spark), Scratch(
            self.folder.spark, "batch"
        ) as scratch:
            batch = MicroBatch(
                batch_df, partial(self.tables.read, release=release), scratch.store
            )
            self.tables.publish(self.changes(batch), {"batch_id": batch_id})

    def start(
        self, raw_streams: RawStreams, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an `interval`, it stops once it has caught up."""
        writer = (
            self.updates(raw_streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .foreachBatch(self.apply)
            .trigger(**trigger(interval))
        )
        # A query copies the session config when it starts, so the config can be restored afterwards.
        spark = self.folder.spark
        applied = apply_default_settings(
            spark, STATE_SETTINGS | single_process_settings(spark)
        )
        try:
            with bounded_tasks(spark):
                return writer.start()
        finally:
            for key in applied:
                spark.conf.unset(key)
