"""Load the raw layer by overwriting entire execution date partitions."""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType

from shopmart.functions.dates import timestamp_literal, utc_now
from shopmart.functions.frames import (
    collect_distinct_values,
    create_local_df,
    union_by_name,
)
from shopmart.quality import checks
from shopmart.schemas import DATE, ENTITIES, INTEGER, LOAD_ORDER, TEXT, Entity, columns
from shopmart.session import run_concurrently
from shopmart.sizing import bounded_tasks
from shopmart.sources.files import Location
from shopmart.sources.landing import Delivery, LandingFile, list_landing_files
from shopmart.sources.scratch import Scratch
from shopmart.sources.synthetic import SampleConfig, write_landing_files
from shopmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INGEST_SUMMARY_SCHEMA = columns(
    entity=TEXT,
    execution_date=DATE,
    files_found=INTEGER,
    files_invalid=INTEGER,
    files_refused=INTEGER,
    rows_loaded=INTEGER,
    raw_rows=INTEGER,
    checks_passed=BooleanType(),
)


def ingest_day(
    execution_date: date,
    landing: Location,
    warehouse: Warehouse,
    strict: bool = False,
    fallback: SampleConfig | None = None,
) -> DataFrame:
    """Validate and load one date's files, check the raw layer, and return a per-entity summary.

    If the date has no landing files and `fallback` is set, synthetic files are generated first.
    """
    warehouse.create_tables()
    if fallback and not list_landing_files(landing, execution_date, execution_date):
        log.info("No files for %s: generating sample data", execution_date)
        tables = fallback.tables(warehouse.spark, execution_date)
        write_landing_files(tables, execution_date, landing)
    load_counts = load_files(
        list_landing_files(landing, execution_date, execution_date), warehouse
    )
    check_results = check_raw_layer(warehouse, strict)
    summary = [
        (
            entity.name,
            execution_date,
            *_summary_metrics(
                entity, load_counts.get(entity, Counter()), check_results
            ),
        )
        for entity in ENTITIES
    ]
    return create_local_df(warehouse.spark, summary, INGEST_SUMMARY_SCHEMA)


def load_files(
    files: Sequence[LandingFile], warehouse: Warehouse
) -> dict[Entity, Counter]:
    """Overwrite the raw partition of each entity and date that has an accepted file.

    A partition is cleared if its files contain only headers. Returns the sum of each
    entity's `Delivery.tallies`.
    """

    def load_entity(entity: Entity) -> Counter:
        table = warehouse.raw_table(entity)
        with receive(entity, files, warehouse) as delivery:
            record_counts = delivery.records_by_date
            warehouse.note_loads(entity, record_counts.keys)
            table.replace(
                warehouse.admissible(as_raw_rows(delivery.accepted_rows(), entity))
            )
        table.clear(day for day in record_counts if not record_counts[day])
        return sum(delivery.tallies.values(), Counter())

    entities = dict.fromkeys(file.entity for file in files)
    with bounded_tasks(warehouse.spark):
        return dict(
            zip(entities, run_concurrently(warehouse.spark, load_entity, entities))
        )


def load_rows(df: DataFrame, entity: Entity, warehouse: Warehouse) -> None:
    """Overwrite the execution date partitions present in `df`. Empty input is a no-op."""
    import_raw_layer({entity: as_raw_rows(df, entity)}, warehouse)


def import_raw_layer(
    raw_layer: Mapping[Entity, DataFrame], warehouse: Warehouse
) -> None:
    """Copy raw tables from another warehouse, preserving their lineage columns."""

    def copy_entity(entity: Entity) -> None:
        table = warehouse.raw_table(entity)
        df = raw_layer[entity]
        warehouse.note_loads(
            entity, lambda: collect_distinct_values(df, "_execution_date")
        )
        table.replace(warehouse.admissible(df))

    with bounded_tasks(warehouse.spark):
        run_concurrently(warehouse.spark, copy_entity, raw_layer)


def refused_records(warehouse: Warehouse) -> DataFrame:
    """Return all quarantined records, each with its file's rejection reason."""
    return union_by_name(
        warehouse.quarantine(entity).read() for entity in ENTITIES
    ).drop("customer_id")


def as_raw_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Conform `df` to the raw schema, setting the same `_loaded_at` on every row.

    Missing business columns become null. Unknown columns or missing `LOAD_ORDER` columns raise.
    """
    if unknown_cols := set(df.columns) - set(entity.raw.schema.names):
        raise ValueError(f"{entity.raw.name} has no columns {sorted(unknown_cols)}")
    if missing_cols := set(LOAD_ORDER) - set(df.columns):
        raise ValueError(
            f"Rows for {entity.raw.name} need the columns {sorted(missing_cols)}"
        )
    fields_to_add = [
        field for field in entity.delivered if field.name not in df.columns
    ]
    null_cols = {field.name: lit(None).cast(field.dataType) for field in fields_to_add}
    return df.withColumns(null_cols | {"_loaded_at": timestamp_literal(utc_now())}).to(
        entity.raw.schema
    )


@contextmanager
def receive(
    entity: Entity, files: Sequence[LandingFile], warehouse: Warehouse
) -> Iterator[Delivery]:
    """Read an entity's files, log validation errors and quarantine records from rejected files."""
    with Scratch(warehouse.spark, entity.name) as scratch:
        delivery = Delivery(entity, files, scratch)
        counts = sum(delivery.tallies.values(), Counter())
        log.info(
            "%d files of %s hold %d records",
            counts["files"],
            entity.name,
            counts["records"],
        )
        if counts["invalid"]:
            for result in delivery.verdicts.filter("NOT is_valid").toLocalIterator():
                _log_validation_result(result)
        if counts["refused"]:
            warehouse.quarantine(entity).replace(
                warehouse.admissible(delivery.refused_records())
            )
        yield delivery


def check_raw_layer(warehouse: Warehouse, strict: bool = False) -> list[Row]:
    results_df = checks.raw_suite(
        warehouse.read_raw_layer(), latest=warehouse.latest_load()
    )
    return checks.report_results(results_df, strict)


def _log_validation_result(result: Row) -> None:
    log.warning(
        "%s is %s; missing columns: [%s], extra columns: [%s], bad values: %d",
        result.file_name,
        f"refused ({result.refusal})" if result.refusal else "loaded despite errors",
        result.missing_columns,
        result.extra_columns,
        result.bad_values,
    )


def _summary_metrics(
    entity: Entity, counts: Counter, check_results: Sequence[Row]
) -> tuple:
    results_by_name = {
        row.check_name: row
        for row in check_results
        if row.table_name == entity.raw.name
    }
    return (
        *(counts[name] for name in ("files", "invalid", "refused", "records")),
        results_by_name["count_check"].observed,
        all(row.passed for row in results_by_name.values()),
    )
