"""Exactly-once streaming ingestion of new landing files into the raw layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substr
from pyspark.sql.streaming import StreamingQuery

from shopmart.functions.frames import null_safe_isin
from shopmart.plans.ingest import as_raw_rows, receive
from shopmart.schemas import LOAD_ORDER, Entity
from shopmart.session import run_concurrently
from shopmart.sources.files import Location
from shopmart.sources.landing import LandingFile
from shopmart.sources.warehouse import Warehouse
from shopmart.streaming.base import file_reader, trigger

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_landing(
    landing: Location,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = 1_000,
) -> StreamingQuery:
    """Start or resume ingestion. Without an `interval`, the query stops when no files are pending.

    The stream carries only file names, which its checkpoint tracks. Files are then read as in the
    daily job, so each can have its own header and be of any size.
    """
    warehouse.create_tables()

    def append_batch(file_names_df: DataFrame, _batch_id: int) -> None:
        candidates = (
            LandingFile.recognise(landing, row.name) for row in file_names_df.collect()
        )
        append_files([file for file in candidates if file], warehouse)

    # Recursive lookup disables partition discovery. Files in subdirectories have a slash in their
    # name, so they never match a landing file name.
    return (
        file_reader(landing.spark, files_per_batch)
        .options(pathGlobFilter="*_????-??-??*.csv", recursiveFileLookup="true")
        .load(str(landing), format="binaryFile", schema=_BINARY_FILE_SCHEMA)
        .select(substr("path", lit(len(landing.full_uri()) + 2)).alias("name"))
        .writeStream.option(
            "checkpointLocation", str(warehouse.location / "landing_checkpoint")
        )
        .foreachBatch(append_batch)
        .trigger(**trigger(interval))
        .start()
    )


def append_files(files: Sequence[LandingFile], warehouse: Warehouse) -> None:
    """Append records from accepted files to their date partitions without overwriting any data.

    Records already written by an interrupted batch are skipped, so retries are idempotent.
    """

    def append_entity(entity: Entity) -> None:
        table = warehouse.raw_table(entity)
        with receive(entity, files, warehouse) as delivery:
            dates = {file.execution_date for file in delivery.files.values()}
            existing_df = table.read().filter(
                null_safe_isin("_execution_date", dates)
                & null_safe_isin("_source_file", delivery.files)
            )
            new_df = delivery.accepted_rows().join(
                existing_df, list(LOAD_ORDER), "left_anti"
            )
            warehouse.note_loads(entity, lambda: delivery.records_by_date)
            table.append(warehouse.admissible(as_raw_rows(new_df, entity)))

    run_concurrently(
        warehouse.spark, append_entity, dict.fromkeys(file.entity for file in files)
    )
