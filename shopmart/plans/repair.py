"""Repair staging and the marts after past execution dates have been reloaded.

A reload can insert, update or delete rows, so each affected key is deduplicated again, keeping its
first row across all dates. The affected mart rows are then recomputed from staging.

Before changing data, each step records the next step's pending work in the warehouse: a load
records its dates, and staging records the order dates and customers whose rows it replaces. These
markers are cleared last, so the job is safe to retry after a failure at any point.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shopmart.functions.dates import day, loaded_after, utc_now
from shopmart.functions.frames import null_safe_isin, union_by_name
from shopmart.operators import marts
from shopmart.operators.joins import join_dimensions, matching, scan_by_keys
from shopmart.operators.staging import clean, deduplicate
from shopmart.plans.ingest import load_files
from shopmart.profiles import Profile
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    MARTS,
    ORDERS,
    REVENUE_DAILY,
    RUNNING_TOTALS,
    Entity,
    Table,
)
from shopmart.session import run_concurrently
from shopmart.sources.files import Location
from shopmart.sources.landing import list_landing_files
from shopmart.sources.releases import Change, Patch
from shopmart.sources.scratch import Scratch
from shopmart.sources.warehouse import Warehouse, with_load_month


def load_redeliveries(landing: Location, warehouse: Warehouse) -> None:
    """Load the files dated on or before the latest orders load, then run `repair`."""
    load_dates = {warehouse.latest_load(), *warehouse.reloaded_dates(ORDERS)} - {None}
    load_files(
        list_landing_files(landing, last=max(load_dates, default=date.min)), warehouse
    )
    repair(warehouse)


def repair(warehouse: Warehouse, run_date: date | None = None) -> None:
    """Process reloaded and new dates so that staging and the marts match a full rebuild."""
    watermarks = warehouse.included_dates()
    profile = warehouse.profile()
    now = utc_now()
    run_date = run_date or warehouse.latest_load()
    run_concurrently(
        warehouse.spark,
        lambda e: _restage(warehouse, e, watermarks[e], profile),
        watermarks,
    )
    sales = marts.revenue_orders(warehouse.staged(ORDERS), profile.revenue_statuses)
    stale_sales, stale_customers = (
        warehouse.stale_rows(e).read() for e in (ORDERS, CUSTOMERS)
    )

    def recompute_mart(mart: Table) -> Change:
        if mart is REVENUE_DAILY:
            affected_dates = scratch.store(
                stale_sales.select(_null_safe_date_key()).distinct()
            )
            affected_sales = join_dimensions(
                sales.select("*", _null_safe_date_key()),
                "order_id",
                {"day": affected_dates},
                "inner",
            )
            unchanged_df = (
                warehouse.read(mart)
                .select("*", _null_safe_date_key())
                .join(affected_dates, "day", "left_anti")
            )
            return unchanged_df.drop("day").union(
                marts.with_updated_at(marts.revenue_daily(affected_sales), now)
            )
        if mart is CUSTOMER_LTV:
            customer_ids = (
                union_by_name([stale_sales, stale_customers])
                .select("customer_id")
                .dropna()
            )
            affected_keys = scratch.store(customer_ids.distinct())
            affected_sales = join_dimensions(
                sales, "order_id", {"customer_id": affected_keys}, "inner"
            )
            customers = scan_by_keys(warehouse.staged(CUSTOMERS), affected_keys)
            return Patch(
                affected_keys,
                marts.with_updated_at(
                    marts.customer_ltv(affected_sales, customers), now
                ),
            )
        # Rebuild the full ranking: if a top product loses revenue, any other may replace it.
        return marts.with_updated_at(
            marts.build_mart(mart, warehouse.staged, run_date, profile), now
        )

    with Scratch(warehouse.spark, "repair") as scratch:
        changes = {mart: recompute_mart(mart) for mart in MARTS if warehouse.has(mart)}
        warehouse.publish(changes | dict.fromkeys(RUNNING_TOTALS), profile)
    run_concurrently(warehouse.spark, warehouse.mark_repaired, watermarks)


def diff_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `union_marts` results into each item's new metrics, old revenue and `change`."""
    metric_cols = ["orders", "quantity", "revenue"]
    old_df, new_df = (
        df.select("mart", "item", struct(*metric_cols).alias(alias))
        for df, alias in ((before, "old"), (after, "new"))
    )
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    diff_cols = [
        col("old.revenue").alias("revenue_before"),
        change_type.alias("change"),
    ]
    return old_df.join(new_df, ["mart", "item"], "full").select(
        "mart", "item", "new.*", *diff_cols
    )


def _restage(
    warehouse: Warehouse, entity: Entity, included: date | None, profile: Profile
) -> None:
    table = warehouse.staging_table(entity)
    table.finish_rewrite()
    reloaded_dates = warehouse.reloaded_dates(entity)
    is_changed = null_safe_isin("_execution_date", reloaded_dates) | loaded_after(
        included
    )
    # Keys first delivered before the earliest changed date keep their staged rows.
    cutoff_date = included and min(
        [included, *(load_date - timedelta(1) for load_date in reloaded_dates)]
    )
    cleaned_df = clean(
        warehouse.read(entity.raw).filter(loaded_after(cutoff_date)), entity, profile
    )
    with Scratch(warehouse.spark, entity.name) as scratch:
        candidate_keys = union_by_name(
            [cleaned_df, warehouse.staged(entity, after=cutoff_date)]
        ).filter(is_changed)
        candidate_keys = scratch.store(candidate_keys.select(entity.key).distinct())
        before_df = scratch.store(
            scan_by_keys(warehouse.staged(entity), candidate_keys)
        )
        unchanged_df = before_df.filter(col("_execution_date") <= day(cutoff_date))
        affected_keys = scratch.store(
            candidate_keys.join(unchanged_df, entity.key, "left_anti")
        )
        after_df = scratch.store(
            deduplicate(matching(cleaned_df, affected_keys), [entity.key])
        )
        changed_df = union_by_name(
            [before_df.filter(loaded_after(cutoff_date)), after_df]
        )
        if entity is ORDERS:
            changed_df = marts.revenue_orders(changed_df, profile.revenue_statuses)
        if entity in (ORDERS, CUSTOMERS):
            warehouse.stale_rows(entity).add(changed_df)
        table.replace_keys(affected_keys, with_load_month(after_df))


def _null_safe_date_key() -> Column:
    """Return `order_date` as a null-safe join key."""
    return coalesce(col("order_date").cast("string"), lit("")).alias("day")
