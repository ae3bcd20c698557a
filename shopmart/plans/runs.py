"""End-to-end pipelines, from ingestion to marts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from shopmart.operators import reports
from shopmart.plans.ingest import check_raw_layer, ingest_day, load_files, load_rows
from shopmart.plans.transform import (
    build_marts,
    build_staging,
    report_row_counts,
    transform,
)
from shopmart.profiles import CLEAN, MINIMAL, Profile
from shopmart.schemas import ENTITIES, Entity
from shopmart.session import run_concurrently
from shopmart.sizing import bounded_tasks
from shopmart.sources.csv_batches import write_batches
from shopmart.sources.files import Location
from shopmart.sources.landing import list_landing_files
from shopmart.sources.synthetic import SampleConfig
from shopmart.sources.warehouse import Warehouse


def run_daily(
    execution_date: date,
    landing: Location,
    warehouse: Warehouse,
    strict: bool = False,
    fallback: SampleConfig | None = None,
) -> None:
    """Run the scheduled pipeline: ingest one date, then transform only if ingestion succeeds."""
    ingest_day(execution_date, landing, warehouse, strict, fallback)
    transform(warehouse, execution_date, strict=strict)


def run_clean(landing: Location, warehouse: Warehouse, strict: bool = False) -> None:
    """Validate and load every landing file, rebuild and check the warehouse, print the digest."""
    warehouse.create_tables()
    load_files(list_landing_files(landing), warehouse)
    check_raw_layer(warehouse, strict)
    transform(warehouse, strict=strict)
    print_digest(warehouse, CLEAN)


def run_minimal(
    source_dfs: Mapping[Entity, DataFrame], landing: Location, warehouse: Warehouse
) -> None:
    """Run the minimal pipeline on trusted data: archive to CSV, load, rebuild, print the digest.

    `source_dfs` must have the `LOAD_ORDER` columns. Skips validation, cleansing and quality checks.
    """
    warehouse.create_tables()

    def ingest_entity(entity: Entity) -> None:
        write_batches(source_dfs[entity], entity, landing)
        load_rows(source_dfs[entity], entity, warehouse)

    with bounded_tasks(warehouse.spark):
        run_concurrently(warehouse.spark, ingest_entity, source_dfs)
    build_staging(warehouse, MINIMAL)
    report_row_counts(warehouse, [entity.staging for entity in ENTITIES])
    build_marts(warehouse, warehouse.latest_load(), MINIMAL)
    print_digest(warehouse, MINIMAL)


def print_digest(warehouse: Warehouse, profile: Profile = CLEAN) -> None:
    reports.digest(*warehouse.read_marts(), profile.digest).show(truncate=False)
