"""The staged orders table, kept current from a stream."""

from pyspark.sql import DataFrame

from shopmart.operators.staging import clean
from shopmart.schemas import ORDERS
from shopmart.sources.releases import Change
from shopmart.streaming.base import MicroBatch, RawStreams
from shopmart.streaming.versions import DeduplicatedTable


class LiveStagedOrders(DeduplicatedTable):
    """Staged orders, deduplicated to the first row per key in load order.

    The deduplication state is also the output table. If an earlier version arrives late, it
    supersedes the stored row, which stays hidden until compaction removes it.
    """

    def feeds(self, raw: RawStreams) -> dict[str, DataFrame]:
        return {ORDERS.staging.name: clean(raw[ORDERS], ORDERS)}

    def effects(self, batch: MicroBatch) -> dict[str, Change]:
        return {}

    def read(self) -> DataFrame:
        return self.tables.read(ORDERS.staging.name, ORDERS.staging.schema)
