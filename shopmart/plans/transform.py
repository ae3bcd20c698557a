"""Full refresh of staging and the marts from the raw layer."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row

from shopmart.functions.dates import utc_now
from shopmart.operators import marts, reports
from shopmart.operators.staging import stage_entity
from shopmart.profiles import CLEAN, Profile
from shopmart.quality import checks
from shopmart.schemas import ENTITIES, MARTS, RUNNING_TOTALS, TABLES, Entity, Table
from shopmart.session import run_concurrently
from shopmart.sizing import bounded_tasks
from shopmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def transform(
    warehouse: Warehouse,
    run_date: date | None = None,
    profile: Profile = CLEAN,
    strict: bool = False,
) -> list[Row]:
    """Rebuild all staging tables and marts, log row counts, and return the mart check results."""
    warehouse.create_tables()
    run_date = run_date or warehouse.latest_load()
    build_staging(warehouse, profile)
    build_marts(warehouse, run_date, profile)
    report_row_counts(warehouse)
    return check_marts(warehouse, run_date, strict)


def build_staging(
    warehouse: Warehouse,
    profile: Profile = CLEAN,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    spark = warehouse.spark
    raw_dfs = dict(
        zip(
            entities, run_concurrently(spark, warehouse.read, [e.raw for e in entities])
        )
    )

    def rebuild_entity(entity: Entity) -> None:
        warehouse.replace_staging(
            entity, stage_entity(raw_dfs[entity], entity, profile)
        )

    row_counts = run_concurrently(spark, lambda df: df.count(), raw_dfs.values())
    with bounded_tasks(spark, max(row_counts, default=0)):
        run_concurrently(spark, rebuild_entity, entities)


def build_marts(
    warehouse: Warehouse,
    run_date: date | None,
    profile: Profile = CLEAN,
    tables: Sequence[Table] = MARTS,
) -> None:
    """Rebuild the marts from staging and publish them atomically with the same `_updated_at`."""
    now = utc_now()
    mart_dfs = {
        mart: marts.build_mart(mart, warehouse.staged, run_date, profile)
        for mart in tables
    }
    timestamped_dfs = {
        mart: marts.with_updated_at(df, now) for mart, df in mart_dfs.items()
    }
    warehouse.publish(timestamped_dfs | dict.fromkeys(RUNNING_TOTALS), profile)


def control_totals(warehouse: Warehouse, tables: Sequence[Table] = TABLES) -> DataFrame:
    return reports.control_totals({table: warehouse.read(table) for table in tables})


def report_row_counts(warehouse: Warehouse, tables: Sequence[Table] = TABLES) -> None:
    for row in (
        control_totals(warehouse, tables).select("table_name", "row_count").collect()
    ):
        log.info("%s has %d rows", row.table_name, row.row_count)


def check_marts(
    warehouse: Warehouse, run_date: date | None, strict: bool = False
) -> list[Row]:
    return checks.report_results(
        checks.mart_suite(*warehouse.read_marts(), run_date), strict
    )
