"""Atomic publishing of changes to multiple Parquet tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, desc, lit, row_number
from pyspark.sql.types import BooleanType, StructType

from shopmart.functions.frames import create_local_df
from shopmart.operators.joins import scan_by_keys
from shopmart.schemas import INTEGER, extend_schema
from shopmart.session import run_concurrently
from shopmart.sources.files import Location

# Number of patches at one level that triggers compaction into a single patch at the next level.
PATCHES_PER_LEVEL = 8


class Patch(NamedTuple):
    """The `rows` to upsert, keyed by the first column. Any `keys` not in `rows` are deleted."""

    keys: DataFrame | None
    rows: DataFrame


# A full table overwrite, an incremental patch, or None to drop the table from the release.
Change = DataFrame | Patch | None


@dataclass(frozen=True)
class Release:
    """Manifest of each table's live parts as [slot, level], oldest first, plus publisher notes."""

    number: int = 0
    live: dict[str, list[list[int]]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class PublishedTables:
    """A directory of tables updated only through atomic releases. Supports one writer at a time.

    New data is written to unused slots, then committed by writing a small release manifest. A job
    that fails before the commit leaves the live tables unchanged. A patch writes only its own keys
    and is merged on read, so its cost is independent of table size.

    The latest `history` releases remain readable. Manifests and slots of expired releases are
    reused, so the directory does not grow with the number of releases.
    """

    def __init__(self, folder: Location, history: int = 2):
        self.folder = folder
        self.history = max(history, 2)

    def release(self) -> Release:
        return self._releases()[0]

    def read(
        self,
        table_name: str,
        schema: StructType,
        keys_df: DataFrame | None = None,
        release: Release | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to `keys_df`. An unpublished table reads as empty."""
        slots = [
            slot for slot, _ in (release or self.release()).live.get(table_name, [])
        ]
        if not slots:
            return create_local_df(self.folder.spark, [], schema)
        if keys_df is not None:
            versions_df = scan_by_keys(
                self._versions(table_name, schema, slots), keys_df
            )
            return _drop_tombstones(_latest_versions(versions_df)).select(schema.names)
        base_df = self._slot(table_name, slots[0]).read_parquet(schema)
        if len(slots) == 1:
            return base_df
        patch_df = self._versions(table_name, schema, slots[1:])
        unchanged_df = base_df.join(patch_df, schema.names[0], "left_anti")
        return unchanged_df.union(
            _drop_tombstones(_latest_versions(patch_df)).select(schema.names)
        )

    def publish(self, changes: Mapping[str, Change], notes: dict | None = None) -> None:
        """Commit `changes` atomically, preserving other tables and, by default, the notes."""
        retained_releases = self._releases()[: self.history - 1]
        current = retained_releases[0]

        def write_table(name: str) -> list[list[int]]:
            change, parts, level = changes[name], [], 1
            if change is None:
                return []
            if isinstance(change, Patch):
                change, parts, level = self._compacted(
                    name, change, current.live.get(name, [])
                )
            used_slots = {
                slot for r in retained_releases for slot, _ in r.live.get(name, [])
            }
            free_slot = next(slot for slot in count() if slot not in used_slots)
            change.write.parquet(str(self._slot(name, free_slot)), mode="overwrite")
            return [*parts, [free_slot, level]]

        updated_parts = dict(
            zip(changes, run_concurrently(self.folder.spark, write_table, changes))
        )
        live_parts = {
            name: parts
            for name, parts in (current.live | updated_parts).items()
            if parts
        }
        release = Release(
            current.number + 1, live_parts, current.notes if notes is None else notes
        )
        self._release_file(release.number).replace_text(json.dumps(asdict(release)))

    def forget_history(self, table_name: str, schema: StructType) -> None:
        """Purge a table's previous versions by clearing every slot that is not live."""
        live_slots = {slot for slot, _ in self.release().live.get(table_name, [])}
        for slot in count():
            if not self._slot(table_name, slot).exists():
                return
            if slot not in live_slots:
                self._slot(table_name, slot).clear_table(schema)

    def _releases(self) -> list[Release]:
        """Return retained releases, newest first, skipping empty manifests still being written."""
        manifest_files = map(self._release_file, range(self.history))
        manifests = [file.read_text() for file in manifest_files if file.exists()]
        releases = [Release(**json.loads(text)) for text in manifests if text] or [
            Release()
        ]
        return sorted(releases, key=lambda release: -release.number)

    def _release_file(self, release_number: int) -> Location:
        return self.folder / "_releases" / f"{release_number % self.history}.json"

    def _slot(self, table_name: str, slot: int) -> Location:
        return self.folder / table_name / f"_slot={slot}"

    def _versions(
        self, table_name: str, schema: StructType, slots: Sequence[int]
    ) -> DataFrame:
        """Read all rows in `slots` with a `_removed` flag and a `_version` (higher is newer)."""
        reader = self.folder.spark.read.option(
            "basePath", str(self.folder / table_name)
        )
        reader = reader.schema(
            extend_schema(schema, _removed=BooleanType(), _slot=INTEGER)
        )
        df = reader.parquet(*[str(self._slot(table_name, slot)) for slot in slots])
        version = array_position(lit(list(slots)), col("_slot"))
        return df.select(*schema.names, "_removed", version.alias("_version"))

    def _compacted(
        self, table_name: str, patch: Patch, parts: list
    ) -> tuple[DataFrame, list, int]:
        """Compact a patch with any levels it fills. Return its rows, remaining parts and level."""
        key_col = patch.rows.columns[0]
        schema = patch.rows.schema
        df = patch.rows.withColumn("_removed", lit(False))
        if patch.keys is not None:
            df = patch.keys.join(df, key_col, "left").fillna({"_removed": True})
        level = 0
        merge_slots = []
        threshold = PATCHES_PER_LEVEL - 1
        while [part_level for _, part_level in parts[-threshold:]] == [
            level
        ] * threshold:
            merge_slots = [slot for slot, _ in parts[-threshold:]] + merge_slots
            level, parts = level + 1, parts[:-threshold]
        if merge_slots:
            patch_df = df.withColumn("_version", lit(len(merge_slots) + 1))
            df = _latest_versions(
                self._versions(table_name, schema, merge_slots).unionByName(patch_df)
            )
        return (
            (df if parts else _drop_tombstones(df)).sortWithinPartitions(key_col),
            parts,
            level,
        )


def _latest_versions(versions_df: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(versions_df.columns[0]).orderBy(desc("_version"))
    ranked_df = versions_df.withColumn("_age", row_number().over(key_window))
    return ranked_df.filter("_age = 1").drop("_age", "_version")


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("_removed IS NOT TRUE").drop("_removed")
