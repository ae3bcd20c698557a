"""Deduplication across batches, tracking each key's current row and the row it supersedes."""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shopmart.functions.frames import collect_distinct_values, union_by_name
from shopmart.operators.joins import exclude_keys, matching
from shopmart.operators.staging import Keep, clean, deduplicate
from shopmart.schemas import LOAD_ORDER, Entity
from shopmart.session import run_concurrently
from shopmart.sources.releases import Change, Patch
from shopmart.streaming.base import MicroBatch, LiveTable, RawStreams


def build_feed(raw: RawStreams, entity: Entity, *columns: str) -> DataFrame:
    """Clean an entity's stream and select its key, the given columns and the load order."""
    return clean(raw[entity], entity).select(entity.key, *columns, *LOAD_ORDER)


def filter_by_feed(changes: DataFrame, feed_name: str) -> DataFrame:
    return changes.filter(col("_feed") == feed_name)


class DeduplicatedTable(LiveTable):
    """A live table that uses only the first (or last) row per key in load order.

    Each feed's current rows are stored in a table named after it and published with the rest of the
    batch. A batch reads stored rows only for its own keys and compares only keys that already exist.
    """

    keep: Keep = "first"

    @abstractmethod
    def feeds(self, raw: RawStreams) -> Mapping[str, DataFrame]:
        """Return the streams by name, each with an integer key first and the load order columns."""

    @abstractmethod
    def effects(self, batch: MicroBatch) -> Mapping[str, Change]:
        """Return the changes to the other stored tables, given the batch's changelog.

        `_feed` identifies a row's feed. `_sign` is 1 for an upserted row and -1 for the retracted
        row it supersedes. These rows may be read more than once.
        """

    def updates(self, raw: RawStreams) -> DataFrame:
        if (self.folder / "checkpoint" / "state").exists():
            raise RuntimeError(
                f"{self.folder} has its winners in a state store: use a new folder"
            )
        return union_by_name(
            df.select(col(df.columns[0]).alias("_key"), lit(name).alias("_feed"), "*")
            for name, df in self.feeds(raw).items()
        )

    def changes(self, batch: MicroBatch) -> dict[str, Change]:
        incoming = batch.keep(deduplicate(batch.rows, ["_key", "_feed"], self.keep))
        feed_names = sorted(collect_distinct_values(incoming, "_feed"))
        if not feed_names:
            return {}

        def deduplicate_feed(feed_name: str) -> tuple[DataFrame, DataFrame]:
            return self._contest(feed_name, filter_by_feed(incoming, feed_name), batch)

        upserts, retractions = zip(
            *run_concurrently(self.folder.spark, deduplicate_feed, feed_names)
        )
        changelog = union_by_name(
            union_by_name(dfs).withColumn("_sign", lit(sign))
            for dfs, sign in ((upserts, 1), (retractions, -1))
        )
        downstream_changes = self.effects(replace(batch, rows=changelog))
        return {
            **{name: Patch(None, df) for name, df in zip(feed_names, upserts)},
            **downstream_changes,
        }

    def _contest(
        self, feed_name: str, incoming: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        """Return a feed's upserts and the stored rows they supersede, given one incoming row per key."""
        if feed_name not in self.tables.release().live:
            return incoming, incoming.limit(0)
        stored = batch.keep(
            batch.stored(feed_name, incoming.schema, incoming.select("_key"))
        )
        load_order = struct(*LOAD_ORDER)
        incoming_order = col("_rival")
        duplicates = matching(
            incoming.select("_key", load_order.alias("_rival")), stored.select("_key")
        )
        is_replaced = {
            "first": incoming_order < load_order,
            "last": incoming_order > load_order,
        }[self.keep]
        conflicts = batch.keep(
            stored.join(duplicates, "_key").withColumn("_is_replaced", is_replaced)
        )
        upserts = exclude_keys(
            incoming, conflicts.filter("NOT _is_replaced").select("_key")
        )
        return upserts, conflicts.filter("_is_replaced").select(incoming.columns)
