"""Incrementally update staging and the marts from new loads, without rescanning older ones.

Each mart release records its profile and watermarks (the latest execution dates it includes). An
incremental run stages the keys first delivered after the watermarks and merges their totals into
the stored totals. The watermarks advance in the same release, so the job is safe to retry after a
failure at any point, and the next run catches up on a missed one.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shopmart.functions.dates import day, loaded_after, utc_now
from shopmart.functions.frames import replace_keys, union_by_name
from shopmart.functions.money import total
from shopmart.operators import marts
from shopmart.operators.joins import scan_by_keys
from shopmart.operators.staging import stage_entity
from shopmart.plans.repair import repair
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    ORDERS,
    PRODUCT_SALES,
    PRODUCTS,
    REVENUE_DAILY,
    TOP_PRODUCTS,
    UNMATCHED_SALES,
    Entity,
    Table,
)
from shopmart.session import run_concurrently
from shopmart.sizing import bounded_tasks
from shopmart.sources.files import Location
from shopmart.sources.partitions import PartitionedTable
from shopmart.sources.releases import Change, Patch
from shopmart.sources.scratch import Scratch
from shopmart.sources.warehouse import OutOfSyncError, Warehouse


def apply_increment(
    warehouse: Warehouse, cutoff_date: date | None = None, run_date: date | None = None
) -> None:
    """Append new loads to the staging tables and publish the updated marts atomically.

    `cutoff_date` is the watermark the caller expects; the job fails if the marts are missing order
    loads up to that date. Falls back to `repair` if past dates have been reloaded.
    """
    watermarks = warehouse.included_dates()
    if cutoff_date:
        _check_no_load_gap(warehouse, watermarks, cutoff_date)
    if any(map(warehouse.reloaded_dates, watermarks)):
        repair(warehouse, run_date)
        return
    init_running_totals(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda e: append_to_staging(warehouse, e, watermarks[e]),
        watermarks,
    )
    with Scratch(warehouse.spark, "increment") as scratch:
        merge = _MartMerge(warehouse, watermarks, scratch)
        steps = {
            REVENUE_DAILY: merge.revenue_daily,
            TOP_PRODUCTS: lambda: merge.top_products(
                run_date or warehouse.latest_load()
            ),
            CUSTOMER_LTV: merge.customer_ltv,
        }
        results = run_concurrently(
            warehouse.spark, lambda m: steps[m](), filter(warehouse.has, steps)
        )
        changes = {
            table: change for result in results for table, change in result.items()
        }
        warehouse.publish(changes, merge.profile)


def append_to_staging(
    warehouse: Warehouse, entity: Entity, watermark: date | None
) -> None:
    """Append rows for keys first delivered after `watermark`, skipping keys already staged."""
    raw_df = warehouse.read(entity.raw).filter(loaded_after(watermark))
    with Scratch(warehouse.spark, entity.name) as scratch:
        incoming_df = scratch.store(stage_entity(raw_df, entity, warehouse.profile()))
        staged_keys = warehouse.staged(entity).select(entity.key)
        existing_keys = scan_by_keys(staged_keys, incoming_df.select(entity.key))
        warehouse.append_staging(
            entity, incoming_df.join(existing_keys, entity.key, "left_anti")
        )


def init_running_totals(warehouse: Warehouse) -> None:
    """Initialize missing running totals from sales up to the watermark, once after each rebuild."""
    orders = warehouse.staged(ORDERS).filter(
        ~loaded_after(warehouse.included_dates()[ORDERS])
    )
    sales = marts.revenue_orders(orders, warehouse.profile().revenue_statuses)
    missing_tables = {}
    if warehouse.has(TOP_PRODUCTS) and not warehouse.has(PRODUCT_SALES):
        missing_tables[PRODUCT_SALES] = _aggregate_sales_by(sales, "product_id")
    if warehouse.has(CUSTOMER_LTV) and not warehouse.has(UNMATCHED_SALES):
        customer_totals = _aggregate_sales_by(sales, "customer_id")
        missing_tables[UNMATCHED_SALES] = customer_totals.join(
            warehouse.read(CUSTOMER_LTV), "customer_id", "anti"
        )
    if missing_tables:
        warehouse.publish(missing_tables)


class _MartMerge:
    """Computes each mart's changes from newly staged rows, without reading older orders."""

    def __init__(
        self,
        warehouse: Warehouse,
        included: Mapping[Entity, date | None],
        scratch: Scratch,
    ):
        self.warehouse = warehouse
        self.included = included
        self.scratch = scratch
        self.profile = warehouse.profile()
        self.now = utc_now()
        orders = warehouse.staged(ORDERS, after=included[ORDERS])
        self.sales = marts.revenue_orders(orders, self.profile.revenue_statuses)

    def revenue_daily(self) -> dict[Table, Change]:
        """Merge new sales into daily revenue, refreshing `_updated_at` only on affected dates."""
        existing_df = marts.extract_sales_totals(
            self.warehouse.read(REVENUE_DAILY), REVENUE_DAILY, "_updated_at"
        )
        delta_df = marts.with_updated_at(
            marts.aggregate_sales(self.sales, "order_date"), self.now
        )
        merged_df = _merge_totals(
            [existing_df, delta_df],
            "order_date",
            F.max("_updated_at").alias("_updated_at"),
        )
        return {REVENUE_DAILY: marts.build_revenue_daily(merged_df, "_updated_at")}

    def top_products(self, run_date: date | None) -> dict[Table, Change]:
        key, warehouse = "product_id", self.warehouse
        delta_df = self.scratch.store(_aggregate_sales_by(self.sales, key))
        affected_keys = delta_df.select(key)
        merged_df = self.scratch.store(
            _merge_totals([warehouse.read(PRODUCT_SALES, affected_keys), delta_df], key)
        )
        totals = replace_keys(warehouse.read(PRODUCT_SALES), merged_df, affected_keys)
        products = warehouse.staged(PRODUCTS)
        ranking = marts.rank_products(totals, products, self.profile.top_products)
        ranking = marts.with_updated_at(marts.with_period(ranking, run_date), self.now)
        return {PRODUCT_SALES: Patch(None, merged_df), TOP_PRODUCTS: ranking}

    def customer_ltv(self) -> dict[Table, Change]:
        """Update customers with new sales, and match new customers to their earlier sales."""
        key, warehouse = "customer_id", self.warehouse
        new_customers = warehouse.staged(CUSTOMERS, after=self.included[CUSTOMERS])
        affected_keys = self.scratch.store(
            union_by_name([self.sales, new_customers]).select(key).dropna().distinct()
        )
        partial_totals = [
            marts.extract_sales_totals(
                warehouse.read(CUSTOMER_LTV, affected_keys), CUSTOMER_LTV
            ),
            warehouse.read(UNMATCHED_SALES, affected_keys),
            _aggregate_sales_by(self.sales, key),
        ]
        totals = self.scratch.store(_merge_totals(partial_totals, key))
        customers = scan_by_keys(warehouse.staged(CUSTOMERS), affected_keys)
        ltv_df = marts.with_updated_at(
            marts.build_customer_ltv(totals, customers), self.now
        )
        unmatched_df = totals.join(customers, key, "left_anti")
        return {
            CUSTOMER_LTV: Patch(None, ltv_df),
            UNMATCHED_SALES: Patch(affected_keys, unmatched_df),
        }


def merge_actions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """The later of two lifetime value marts, with what happened to each customer in between."""
    previous_counts = before_df.select(
        "customer_id", col("total_orders").alias("orders_before")
    )
    action = (
        when(col("orders_before").isNull(), "inserted")
        .when(col("total_orders") > col("orders_before"), "updated")
        .otherwise("unchanged")
    )
    return after_df.join(previous_counts, "customer_id", "left").select(
        *after_df.columns, action.alias("merge_action")
    )


def latest_orders_table(location: Location) -> PartitionedTable:
    """Return the table holding the latest version of each order, partitioned by order date."""
    return PartitionedTable(location, ORDERS.staging.schema, "order_date")


def upsert_latest_orders(raw_batch: DataFrame, table: PartitionedTable) -> None:
    """Deduplicate a batch of raw orders, keeping the last row per key, and upsert the result."""
    spark = raw_batch.sparkSession
    with bounded_tasks(spark, raw_batch.count()), Scratch(spark, "batch") as scratch:
        table.upsert(
            scratch.store(stage_entity(raw_batch, ORDERS, keep="last")), ORDERS.key
        )


def _check_no_load_gap(
    warehouse: Warehouse, included: Mapping[Entity, date | None], cutoff_date: date
) -> None:
    watermark = included[ORDERS]
    is_skipped = loaded_after(watermark) & (col("_execution_date") <= day(cutoff_date))
    if not warehouse.read(ORDERS.raw).filter(is_skipped).isEmpty():
        raise OutOfSyncError(
            f"The marts include the orders up to {watermark}, not up to {cutoff_date}"
        )


def _aggregate_sales_by(sales: DataFrame, key: str) -> DataFrame:
    return marts.aggregate_sales(sales.dropna(subset=key), key)


def _merge_totals(
    partial_totals: list[DataFrame], key: str, *extra_aggs: Column
) -> DataFrame:
    """Merge several `aggregate_sales` results into one row per key."""
    sum_aggs = [F.sum(name).alias(name) for name in ("orders", "quantity")]
    min_date = F.min("first_order_date")
    max_date = F.max("last_order_date")
    date_aggs = [min_date.alias("first_order_date"), max_date.alias("last_order_date")]
    return (
        union_by_name(partial_totals)
        .groupBy(key)
        .agg(*sum_aggs, total("revenue").alias("revenue"), *date_aggs, *extra_aggs)
    )
