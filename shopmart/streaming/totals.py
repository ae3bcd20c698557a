"""Incremental sales totals that support additions and retractions without rescanning orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    create_map,
    map_filter,
    map_from_entries,
    map_zip_with,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, StructType

from shopmart.functions.money import total
from shopmart.operators.marts import revenue_orders
from shopmart.schemas import DATE, INTEGER, MONEY_TOTAL, ORDERS, extend_schema
from shopmart.streaming.base import RawStreams
from shopmart.streaming.versions import build_feed

ORDERS_BY_DAY_TYPE = MapType(DATE, INTEGER)


def build_order_feed(raw: RawStreams, key: str) -> DataFrame:
    """Return cleaned orders with only the columns needed to aggregate by `key`."""
    required_cols = {key, "order_date", "order_status", "quantity", "total_amount"}
    return build_feed(raw, ORDERS, *sorted(required_cols))


def totals_schema(key: str) -> StructType:
    """Return the schema of totals by `key`. Revenue is null, not zero, if `priced_orders` is 0."""
    count_fields = dict.fromkeys(("orders", "priced_orders", "quantity"), INTEGER)
    return extend_schema(
        StructType([ORDERS.staged[key]]), **count_fields, revenue=MONEY_TOTAL
    )


def compute_deltas(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the signed contribution to the totals of each sale in a batch's changelog."""
    sign = col("_sign")
    return revenue_orders(changes).select(
        *keys,
        sign.alias("orders"),
        (sign * col("total_amount").isNotNull().cast("int")).alias("priced_orders"),
        (sign * col("quantity")).alias("quantity"),
        (sign * col("total_amount")).alias("revenue"),
    )


def aggregate_totals(df: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Sum deltas or partial totals by `keys`, also computing any `extra_aggs`."""
    sums = [F.sum(name).alias(name) for name in ("orders", "priced_orders", "quantity")]
    return df.groupBy(*keys).agg(*sums, total("revenue").alias("revenue"), *extra_aggs)


def finalize_totals(totals: DataFrame) -> DataFrame:
    """Drop fully retracted groups from merged totals and set revenue to null if no order is priced."""
    revenue = when(col("priced_orders") > 0, col("revenue"))
    return totals.filter("orders > 0").withColumn("revenue", revenue)


def aggregate_with_daily_counts(changes: DataFrame, key: str) -> DataFrame:
    """Aggregate a batch by `key`, adding a `days` map of the net change in orders per date.

    First and last order dates cannot be corrected by subtraction, but daily counts can.
    """
    daily_entry = when(col("order_date").isNotNull(), struct("order_date", "orders"))
    daily_totals = aggregate_totals(
        compute_deltas(changes, key, "order_date"), [key, "order_date"]
    )
    return aggregate_totals(
        daily_totals, [key], map_from_entries(collect_list(daily_entry)).alias("days")
    )


def merge_daily_counts() -> Column:
    """Sum a group's `days` maps (assumed to be few), dropping dates with no remaining orders."""

    def add_counts(left: Column, right: Column) -> Column:
        return map_zip_with(left, right, lambda _, a, b: zeroifnull(a) + zeroifnull(b))

    daily_counts = aggregate(
        collect_list("days"), create_map().cast(ORDERS_BY_DAY_TYPE), add_counts
    )
    return map_filter(daily_counts, lambda _, order_count: order_count > 0).alias(
        "days"
    )
