"""Parquet tables with partition-level updates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shopmart.functions.frames import (
    collect_distinct_values,
    null_safe_isin,
    create_local_df,
    union_by_name,
)
from shopmart.operators.joins import exclude_keys, scan_by_keys
from shopmart.session import run_concurrently
from shopmart.sources.files import Location
from shopmart.sources.scratch import Scratch
from shopmart.sources.writing import COMPRESSION, cluster_for_write

# The value Spark uses in the directory name of the null partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A Parquet table partitioned by a single column."""

    def __init__(self, location: Location, schema: StructType, column: str):
        self.folder = location
        self.schema = schema
        self.column = column
        self._spark = location.spark
        self._pending = location / "_pending" / "rows"

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_local_df(self._spark, [], self.schema)
        return self.folder.read_parquet(self.schema)

    def append(self, rows: DataFrame) -> None:
        self._write(self._clustered(rows), "append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self._write(self._clustered(rows), "overwrite")

    def partition(self, value: date | int | None) -> Location:
        return (
            self.folder / f"{self.column}={NULL_PARTITION if value is None else value}"
        )

    def clear(self, values: Iterable[date | int | None]) -> None:
        """Truncate the given partitions."""
        schema = StructType(
            [column for column in self.schema if column.name != self.column]
        )
        run_concurrently(
            self._spark, lambda value: self.partition(value).clear_table(schema), values
        )

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Upsert `rows` on the integer column `key`. Expects one row per key."""
        self.replace_keys(rows.select(key), rows)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete existing rows that match `keys` and insert `rows`, which may omit some keys.

        Only partitions with deleted or inserted rows are rewritten. Both arguments are evaluated
        more than once. To recover from an interrupted call, retry it.
        """
        self.finish_rewrite()
        target_df = self.read()
        rows = rows.select(self.schema.names)
        with Scratch(self._spark, "leaving") as scratch:
            matched_df = scratch.store(
                scan_by_keys(target_df.select(*keys.columns, self.column), keys)
            )
            partitions = collect_distinct_values(
                union_by_name([matched_df, rows]), self.column
            )
            affected_df = target_df.filter(null_safe_isin(self.column, partitions))
            self.rewrite(
                partitions,
                exclude_keys(affected_df, matched_df.select(keys.columns)),
                rows,
            )

    def rewrite(self, partitions: set, *dfs: DataFrame) -> None:
        """Overwrite partitions with rows derived from them, sorted by the table's first column.

        Rows are first written to a pending directory. If the job fails during the overwrite,
        `finish_rewrite` completes it from that copy, so no data is lost. Each DataFrame in `dfs`
        is shuffled only if its rows are not already clustered.
        """
        if not partitions:
            return
        rows = self._sorted(union_by_name(map(self._clustered, dfs)))
        rows.write.parquet(
            str(self._pending), mode="overwrite", compression=COMPRESSION
        )
        written_partitions = collect_distinct_values(
            self._pending.read_parquet(self.schema), self.column
        )
        (self._pending / "_READY").create_text()
        self.finish_rewrite()
        self.clear(partitions - written_partitions)

    def is_being_rewritten(self) -> bool:
        return (self._pending / "_READY").exists()

    def finish_rewrite(self) -> None:
        """Commit the pending rows if fully written, then clear the pending copy in either case."""
        if self.is_being_rewritten():
            self._write(
                self._sorted(self._pending.read_parquet(self.schema)), "overwrite"
            )
            (self._pending / "_READY").rename(self._pending / "_DONE")
        if self._pending.exists() and not (self._pending / "_EMPTY").exists():
            self._pending.clear_table(self.schema)
            (self._pending / "_EMPTY").create_text()

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.column, self.schema.names[0])

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return cluster_for_write(rows.select(self.schema.names), self.column)

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.column
        )
        writer.parquet(str(self.folder), mode=mode, compression=COMPRESSION)


class Journal:
    """A Parquet log that jobs append to, cleared once its entries have been processed."""

    def __init__(self, location: Location, schema: StructType):
        self.folder = location
        self.schema = schema

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_local_df(self.folder.spark, [], self.schema)
        return self.folder.read_parquet(self.schema)

    def add(self, rows: DataFrame) -> None:
        """Select the journal columns present in `rows`, deduplicate and append."""
        entries = rows.select(
            [name for name in self.schema.names if name in rows.columns]
        )
        entries.distinct().write.parquet(str(self.folder), mode="append")

    def clear(self) -> None:
        if self.folder.exists():
            self.folder.clear_table(self.schema)
