"""Erase customer PII from every warehouse layer without changing any metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shopmart.functions.dates import day, utc_now
from shopmart.functions.frames import (
    collect_distinct_values,
    null_safe_isin,
    union_by_name,
)
from shopmart.functions.parsing import leading_integer
from shopmart.operators.privacy import count_pii_values, with_erasure_flag, redact_pii
from shopmart.schemas import CUSTOMER_LTV, CUSTOMERS, ORDERS
from shopmart.session import run_concurrently
from shopmart.sizing import bounded_tasks
from shopmart.sources.partitions import PartitionedTable
from shopmart.sources.scratch import Scratch
from shopmart.sources.warehouse import Warehouse

PII_TABLES = (
    ORDERS.raw,
    CUSTOMERS.raw,
    ORDERS.staging,
    CUSTOMERS.staging,
    CUSTOMER_LTV,
)


def erase_customers(customers: DataFrame, warehouse: Warehouse) -> None:
    """Redact the names, contact details and addresses of each `customer_id` in `customers`.

    Only partitions that still contain their PII are rewritten, so an interrupted job can be rerun.
    No older versions of the rows are retained, and their quarantined records' text is set to null.
    The erasure request is recorded, so reloading a past date does not restore the PII. Files
    outside the warehouse, such as landing files, exports and live tables, are not modified.
    """
    entities = (ORDERS, CUSTOMERS)
    tables = [warehouse.raw_table(entity) for entity in entities]
    tables += [warehouse.staging_table(entity) for entity in entities]
    tables += [warehouse.quarantine(entity) for entity in entities]
    with bounded_tasks(warehouse.spark), Scratch(warehouse.spark, "erasure") as scratch:
        ids = customers.select(col("customer_id").cast("long")).dropna().distinct()
        erasures = scratch.store(ids.withColumn("erased_through", day(date.max)))
        warehouse.record_erasures(
            erasures.withColumn("erased_through", day(utc_now().date()))
        )
        run_concurrently(
            warehouse.spark, lambda table: _erase_from_table(table, erasures), tables
        )
        if warehouse.has(CUSTOMER_LTV):
            redacted_df = redact_pii(warehouse.read(CUSTOMER_LTV), erasures)
            warehouse.publish({CUSTOMER_LTV: redacted_df})
            warehouse.marts.forget_history(CUSTOMER_LTV.name, CUSTOMER_LTV.schema)


def find_dormant_customers(warehouse: Warehouse, cutoff: date | None) -> DataFrame:
    """Find staged customers with no order or customer record for execution dates after `cutoff`."""
    raw_df = union_by_name(warehouse.read(entity.raw) for entity in (ORDERS, CUSTOMERS))
    active_ids = (
        raw_df.filter(col("_execution_date") > day(cutoff))
        .select(_customer_key())
        .distinct()
    )
    staged_ids = warehouse.staged(CUSTOMERS).select("customer_id")
    return staged_ids.join(active_ids, "customer_id", "left_anti")


def pii_inventory(warehouse: Warehouse, erased_customers: DataFrame) -> DataFrame:
    """Count rows and PII values per table and customer, flagging those in `erased_customers`."""

    def count_by_customer(df: DataFrame, table_name: str, is_raw: bool) -> DataFrame:
        customer_id = _customer_key() if is_raw else col("customer_id")
        return df.groupBy(lit(table_name).alias("table_name"), customer_id).agg(
            count("*").alias("row_count"),
            F.sum(count_pii_values(df)).alias("personal_values"),
        )

    counts = union_by_name(
        count_by_customer(warehouse.read(t), t.name, t.layer == "raw")
        for t in PII_TABLES
    )
    erasure_flags = erased_customers.select(
        "customer_id", lit(True).alias("erased")
    ).distinct()
    is_erased = col("erased").isNotNull().alias("erased")
    return counts.join(erasure_flags, "customer_id", "left").select(
        "table_name", "customer_id", is_erased, "row_count", "personal_values"
    )


def _customer_key() -> Column:
    return leading_integer(col("customer_id")).alias("customer_id")


def _erase_from_table(table: PartitionedTable, erasures: DataFrame) -> None:
    table.finish_rewrite()
    df = table.read()
    unredacted_df = with_erasure_flag(
        df.filter(count_pii_values(df) > 0), erasures
    ).filter("_erased")
    partitions = collect_distinct_values(unredacted_df, table.column)
    redacted_df = redact_pii(
        df.filter(null_safe_isin(table.column, partitions)), erasures
    )
    table.rewrite(partitions, redacted_df)
