"""Run end-to-end jobs on a directory of raw tables in a temporary warehouse and return results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, trunc

from shopmart.functions.dates import day, days_before, timestamp_literal, utc_now
from shopmart.functions.frames import collect_distinct_values
from shopmart.operators.reports import union_marts
from shopmart.operators.staging import stage_entity
from shopmart.plans import erasure, incremental
from shopmart.plans.dashboard import export_dashboard
from shopmart.plans.ingest import import_raw_layer
from shopmart.plans.runs import run_minimal
from shopmart.plans.transform import (
    build_marts,
    build_staging,
    control_totals,
    transform,
)
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    REVENUE_DAILY,
    Entity,
    Table,
)
from shopmart.session import run_concurrently
from shopmart.snapshot import Snapshot
from shopmart.sources.json_reports import read_fields
from shopmart.sources.scratch import Scratch, materialize
from shopmart.sources.warehouse import Warehouse

INCREMENT_DAYS = 7
RETENTION_DAYS = 90


def transform_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the marts from the raw layer, run checks, and return the mart rows."""
    warehouse = Warehouse.temporary(spark, raw_location=data_dir)
    transform(warehouse)
    return union_marts(*warehouse.read_marts())


def elt_minimal_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minimal pipeline on all raw rows in an empty warehouse and return the mart rows."""
    warehouse = Warehouse.temporary(spark)
    run_minimal(
        Snapshot(spark, data_dir).raw_layer(), Scratch(spark, "landing"), warehouse
    )
    return union_marts(*warehouse.read_marts())


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return the row count and control total of every table."""
    warehouse = Warehouse.temporary(spark, raw_location=data_dir)
    warehouse.create_tables()
    build_staging(warehouse)
    build_marts(warehouse, warehouse.latest_load())
    return control_totals(warehouse)


def dashboard_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, export the dashboard reports as JSON, and read every field back."""
    warehouse = Warehouse.temporary(spark, raw_location=data_dir)
    output_dir = Scratch(spark, "export")
    build_staging(warehouse, entities=(ORDERS, CUSTOMERS, PRODUCTS))
    build_marts(warehouse, warehouse.latest_load())
    return read_fields(export_dashboard(warehouse, output_dir), output_dir)


def revenue_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last week's loads and return the daily mart with refreshed dates flagged."""
    warehouse = _build_lagging_warehouse(spark, data_dir, REVENUE_DAILY, ORDERS)
    is_refreshed = col("_updated_at") >= timestamp_literal(utc_now())
    incremental.apply_increment(warehouse)
    return (
        warehouse.read(REVENUE_DAILY)
        .withColumn("refreshed", is_refreshed)
        .drop("_updated_at")
    )


def customer_ltv_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime value mart after the last week's loads are merged, with what each row saw."""
    warehouse = _build_lagging_warehouse(
        spark, data_dir, CUSTOMER_LTV, ORDERS, CUSTOMERS
    )
    before_df = warehouse.read(CUSTOMER_LTV)
    incremental.apply_increment(warehouse)
    return incremental.merge_actions(before_df, warehouse.read(CUSTOMER_LTV)).drop(
        "_updated_at"
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers who have been inactive for 90 days and count the remaining PII values."""
    warehouse = Warehouse.temporary(spark)
    import_raw_layer(Snapshot(spark, data_dir).raw_layer(), warehouse)
    transform(warehouse)
    cutoff_date = days_before(warehouse.latest_load(), RETENTION_DAYS)
    dormant_customers = materialize(
        erasure.find_dormant_customers(warehouse, cutoff_date)
    )
    erasure.erase_customers(dormant_customers, warehouse)
    return erasure.pii_inventory(warehouse, dormant_customers)


def partition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw orders in monthly batches and return the latest version of each order."""
    raw_df = Snapshot(spark, data_dir).raw(ORDERS)
    table = incremental.latest_orders_table(Scratch(spark, "latest-orders"))
    execution_date = col("_execution_date")
    months = collect_distinct_values(
        raw_df.select(trunc(execution_date, "month").alias("month")), "month"
    )
    for month in sorted(months):
        batch = raw_df.filter(execution_date.between(day(month), last_day(day(month))))
        incremental.upsert_latest_orders(batch, table)
    return table.read()


def _build_lagging_warehouse(
    spark: SparkSession, data_dir: str, mart: Table, *entities: Entity
) -> Warehouse:
    """Build a warehouse whose staging tables and mart lag the raw layer by one week."""
    warehouse = Warehouse.temporary(spark, raw_location=data_dir)
    cutoff_date = days_before(warehouse.latest_load(), INCREMENT_DAYS)

    def stage_until_cutoff(entity: Entity) -> None:
        raw_df = warehouse.read(entity.raw).filter(
            col("_execution_date") <= day(cutoff_date)
        )
        warehouse.replace_staging(entity, stage_entity(raw_df, entity))

    run_concurrently(spark, stage_until_cutoff, entities)
    build_marts(warehouse, cutoff_date, tables=[mart])
    return warehouse
