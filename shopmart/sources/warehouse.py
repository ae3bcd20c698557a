"""Warehouse storage: raw, staging and mart Parquet tables under one root location."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, trunc, xxhash64

from shopmart.functions.dates import Span, day, loaded_after
from shopmart.functions.frames import collect_distinct_values, create_local_df
from shopmart.operators.privacy import ERASURES_SCHEMA, redact_pii
from shopmart.profiles import CLEAN, PROFILES, Profile
from shopmart.schemas import (
    DATE,
    ENTITIES,
    INTEGER,
    MARTS,
    ORDERS,
    TABLES,
    TEXT,
    Entity,
    Table,
    columns,
    extend_schema,
)
from shopmart.session import run_concurrently
from shopmart.sources.files import Location
from shopmart.sources.partitions import Journal, PartitionedTable
from shopmart.sources.releases import Change, Patch, PublishedTables
from shopmart.sources.scratch import Scratch
from shopmart.sources.writing import COMPRESSION

QUARANTINE_SCHEMA = columns(
    file_name=TEXT,
    row_seq=INTEGER,
    entity=TEXT,
    execution_date=DATE,
    reason=TEXT,
    extra_columns=TEXT,
    record_text=TEXT,
    customer_id=TEXT,
)
_COMPLETE = "_COMPLETE"


class MissingTableError(LookupError):
    """Raised when a required table is not yet available in the warehouse."""


class OutOfSyncError(RuntimeError):
    """Raised when an incremental job would leave the marts inconsistent with a full rebuild."""


def with_load_month(staged_df: DataFrame) -> DataFrame:
    return staged_df.withColumn("_load_month", trunc("_execution_date", "month"))


class Warehouse:
    """Reads and writes the eleven warehouse tables at `location`.

    Raw tables are partitioned by execution date and reloaded one date at a time. Staging tables
    are partitioned by the month of that date and sorted by key. They are too large to duplicate,
    so they are updated in place and are unreadable until the update completes. Marts are
    user-facing and change only through atomic releases, which record their lineage.

    `raw_location` attaches an external raw layer as read-only.
    """

    def __init__(
        self, spark: SparkSession, location: object, raw_location: object = None
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self._attached_raw = Location(spark, raw_location) if raw_location else None
        self.marts = PublishedTables(self.location / "mart", history=3)
        self._erasures = Journal(self.location / "erasures", ERASURES_SCHEMA)

    @classmethod
    def temporary(cls, spark: SparkSession, raw_location: object = None) -> "Warehouse":
        """Create a warehouse in the checkpoint directory, deleted when the application ends."""
        return cls(spark, Scratch(spark, "warehouse"), raw_location)

    def create_tables(self) -> None:
        """Create any missing tables. Existing tables keep their rows."""
        missing_tables = [table for table in TABLES if not self.has(table)]
        for table in missing_tables:
            if table not in MARTS:
                self._create(table)
        if marts := [table for table in missing_tables if table in MARTS]:
            is_new = all(self.latest_staged(entity) is None for entity in ENTITIES)
            empty_marts = {
                mart: create_local_df(self.spark, [], mart.schema) for mart in marts
            }
            self.publish(empty_marts, CLEAN if is_new else None)

    def has(self, table: Table) -> bool:
        if table.layer == "mart":
            return table.name in self.marts.release().live
        return self._folder(table).exists()

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table. The optional `keys` filter applies only to marts."""
        if not self.has(table):
            raise self._missing(table)
        if table.layer == "mart":
            return self.marts.read(table.name, table.schema, keys)
        if table.layer == "staging":
            return self._staged_rows(table).drop("_load_month")
        return self._folder(table).read_parquet(table.schema)

    def staged(self, entity: Entity, after: date | None = None) -> DataFrame:
        """Read an entity's staging table, optionally filtered to rows loaded `after` a date."""
        if after is None:
            return self.read(entity.staging)
        is_recent = (col("_load_month") >= day(after.replace(day=1))) & loaded_after(
            after
        )
        return self._staged_rows(entity.staging).filter(is_recent).drop("_load_month")

    def read_raw_layer(self) -> dict[Entity, DataFrame]:
        return {entity: self.read(entity.raw) for entity in ENTITIES}

    def read_marts(self) -> list[DataFrame]:
        """The daily, product and lifetime value marts, all from the same release."""
        release = self.marts.release()
        for mart in MARTS:
            if mart.name not in release.live:
                raise self._missing(mart)
        return [
            self.marts.read(mart.name, mart.schema, release=release) for mart in MARTS
        ]

    def latest_load(self) -> date | None:
        """Return the latest execution date with orders, which jobs use as the default run date."""
        last_partition = self._folder(ORDERS.raw).last_match("_execution_date=*")
        if (
            last_partition
            and not last_partition.read_parquet(ORDERS.delivered).isEmpty()
        ):
            return date.fromisoformat(str(last_partition).rpartition("=")[2])
        return Span.of_loads(self.read(ORDERS.raw)).last

    def create_views(self) -> None:
        """Register each existing table as a temp view of the same name for `spark.sql`."""
        for table in filter(self.has, TABLES):
            self.read(table).createOrReplaceTempView(table.name)

    def raw_table(self, entity: Entity) -> PartitionedTable:
        """Return an entity's raw table for writing."""
        if self._attached_raw:
            raise PermissionError(
                f"The raw layer at {self._attached_raw} is attached read-only"
            )
        return PartitionedTable(
            self._folder(entity.raw), entity.raw.schema, "_execution_date"
        )

    def staging_table(self, entity: Entity) -> PartitionedTable:
        """Return an entity's staging table for row-level updates.

        Apply `with_load_month` to rows before writing them.
        """
        return self._by_load_month(entity.staging)

    def quarantine(self, entity: Entity) -> PartitionedTable:
        """Return the table of records from an entity's rejected landing files, with the reasons."""
        return PartitionedTable(
            self.location / "quarantine" / entity.name, QUARANTINE_SCHEMA, "file_name"
        )

    def replace_staging(self, entity: Entity, df: DataFrame) -> None:
        self._write_staging(entity, df, "overwrite")
        self._mark_complete(entity.staging)

    def append_staging(self, entity: Entity, df: DataFrame) -> None:
        self._write_staging(entity, df, "append")

    def latest_staged(self, entity: Entity) -> date | None:
        """Return the latest execution date in an entity's staging table."""
        last_partition = self._folder(entity.staging).last_match("_load_month=*")
        if last_partition is None:
            return None
        latest_date = Span.of_loads(
            last_partition.read_parquet(entity.staging.schema)
        ).last
        return latest_date or Span.of_loads(self.staging_table(entity).read()).last

    def staging_fingerprint(self) -> str:
        """Return a fingerprint that changes with any raw or staging file, without reading rows."""
        paths = [str(self._folder(table)) for table in TABLES if table not in MARTS]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        [digest] = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        rewrite_flags = [
            self.staging_table(entity).is_being_rewritten() for entity in ENTITIES
        ]
        return repr((digest, self._staging_builds(), rewrite_flags))

    def publish(
        self, marts: Mapping[Table, Change], profile: Profile | None = None
    ) -> None:
        """Publish changes to the given marts atomically.

        Passing a `profile` records that they now follow its rules and include all staged data.
        """

        def apply_schema(change: Change, mart: Table) -> Change:
            if isinstance(change, Patch):
                return Patch(change.keys, change.rows.to(mart.schema))
            return None if change is None else change.to(mart.schema)

        notes = None
        if profile:
            build_ids = self._staging_builds()
            staged_entities = [
                entity for entity in ENTITIES if entity.name in build_ids
            ]
            dates = run_concurrently(self.spark, self.latest_staged, staged_entities)
            watermarks = {
                name: latest and str(latest) for name, latest in zip(build_ids, dates)
            }
            notes = {
                "profile": profile.name,
                "builds": build_ids,
                "included": watermarks,
            }
        self.marts.publish(
            {mart.name: apply_schema(marts[mart], mart) for mart in marts}, notes
        )

    def profile(self) -> Profile:
        """Return the profile used to build the staging tables and marts."""
        return PROFILES[self.marts.release().notes.get("profile", CLEAN.name)]

    def included_dates(self) -> dict[Entity, date | None]:
        """Return each staged entity's high watermark: the latest execution date in the marts."""
        notes = self.marts.release().notes
        if notes.get("builds") != self._staging_builds():
            raise OutOfSyncError(
                "The marts were not built from this staging: run a transform"
            )
        watermarks = {
            e: notes["included"][e.name]
            for e in ENTITIES
            if e.name in notes["included"]
        }
        return {
            entity: value and date.fromisoformat(value)
            for entity, value in watermarks.items()
        }

    def note_loads(
        self, entity: Entity, get_dates: Callable[[], Iterable[date]]
    ) -> None:
        """Record load dates on or before the latest staged date so that staging reprocesses them.

        Call this before the load.
        """
        latest = self.latest_staged(entity)
        if latest and (backfills := [(dt,) for dt in get_dates() if dt <= latest]):
            reloads = self._reloads(entity)
            reloads.add(create_local_df(self.spark, backfills, reloads.schema))

    def reloaded_dates(self, entity: Entity) -> set[date]:
        """Return the dates backfilled or reloaded since staging was last rebuilt or repaired."""
        reloads = self._reloads(entity)
        return (
            collect_distinct_values(reloads.read(), "day")
            if reloads.folder.exists()
            else set()
        )

    def stale_rows(self, entity: Entity) -> Journal:
        """Return the journal of staged rows that changed after the marts were built.

        Each entry holds the row's order date and customer ID.
        """
        schema = columns(order_date=DATE, customer_id=INTEGER)
        return Journal(self._folder(entity.staging) / "_repair" / "rows", schema)

    def mark_repaired(self, entity: Entity) -> None:
        self._reloads(entity).clear()
        self.stale_rows(entity).clear()

    def record_erasures(self, erasures_df: DataFrame) -> None:
        self._erasures.add(erasures_df)

    def admissible(self, df: DataFrame) -> DataFrame:
        """Redact PII in incoming rows that has already been erased from this warehouse."""
        if not self._erasures.folder.exists():
            return df
        erasures_df = (
            self._erasures.read().groupBy("customer_id").agg(F.max("erased_through"))
        )
        return redact_pii(df, erasures_df)

    def _reloads(self, entity: Entity) -> Journal:
        return Journal(
            self._folder(entity.staging) / "_repair" / "dates", columns(day=DATE)
        )

    def _staging_builds(self) -> dict[str, str]:
        """Return each complete staging table's build ID, which changes on every rebuild."""
        markers = {
            entity.name: self._folder(entity.staging) / _COMPLETE for entity in ENTITIES
        }
        return {
            name: marker.read_text()
            for name, marker in markers.items()
            if marker.exists()
        }

    def _by_load_month(self, table: Table) -> PartitionedTable:
        schema = extend_schema(table.schema, _load_month=DATE)
        return PartitionedTable(self._folder(table), schema, "_load_month")

    def _staged_rows(self, table: Table) -> DataFrame:
        staging_table = self._by_load_month(table)
        if (
            staging_table.is_being_rewritten()
            or not (staging_table.folder / _COMPLETE).exists()
        ):
            raise MissingTableError(f"The last change of {table.name} has not finished")
        return staging_table.read()

    def _missing(self, table: Table) -> MissingTableError:
        return MissingTableError(
            f"The warehouse at {self.location} has no table {table.name}"
        )

    def _folder(self, table: Table) -> Location:
        external_root = self._attached_raw if table.layer == "raw" else None
        return (external_root or self.location / table.layer) / f"{table.name}.parquet"

    def _create(self, table: Table) -> None:
        if table.layer == "raw" and self._attached_raw:
            raise MissingTableError(
                f"The raw layer at {self._attached_raw} has no {table.name}"
            )
        self._folder(table).make_folder()
        if table.layer == "staging":
            self._mark_complete(table)

    def _mark_complete(self, table: Table) -> None:
        (self._folder(table) / _COMPLETE).create_text(uuid4().hex)

    def _write_staging(self, entity: Entity, df: DataFrame, mode: str) -> None:
        """Write staging rows, sorting by key within each partition to avoid an extra shuffle."""
        df = with_load_month(df.select(entity.staging.schema.names))
        df = df.sortWithinPartitions("_load_month", entity.key)
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            "_load_month"
        )
        writer.parquet(
            str(self._folder(entity.staging)), mode=mode, compression=COMPRESSION
        )
