"""The three marts, and the order views used to build them and for analysis.

Orders are aggregated before they are joined to the customer or product table. Both sides then have
one row per join key, which avoids skew from resellers and best-selling products.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, desc_nulls_last, lit

from shopmart.functions.dates import day, days_between, timestamp_literal
from shopmart.functions.frames import ascending_key, with_row_number
from shopmart.functions.money import revenue_per_order, total
from shopmart.operators.joins import join_dimensions
from shopmart.profiles import CLEAN, Profile
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    REVENUE_DAILY,
    TOP_PRODUCTS,
    Entity,
    Table,
)

PERIOD_DAYS = 7

# The order columns required by the marts.
ORDER_COLUMNS = (
    "customer_id",
    "product_id",
    "order_date",
    "order_status",
    "quantity",
    "total_amount",
)


def is_revenue(statuses: Sequence[str] = CLEAN.revenue_statuses) -> Column:
    """Return whether a staged order's status counts as revenue. The result is never null."""
    return coalesce(col("order_status").isin(*statuses), lit(False))


def revenue_orders(
    orders: DataFrame, statuses: Sequence[str] = CLEAN.revenue_statuses
) -> DataFrame:
    """The staged orders whose status counts as revenue. Other steps call these `sales`."""
    return orders.filter(is_revenue(statuses))


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join staged orders to products and customers, dropping orders that lack either match."""
    product_columns = ["product_name", "category", "margin"]
    customer_columns = ["full_name", "email", "country"]
    dimensions = {
        "product_id": products.select("product_id", *product_columns),
        "customer_id": customers.select("customer_id", *customer_columns),
    }
    enriched_df = join_dimensions(orders, "order_id", dimensions, "inner")
    return enriched_df.select(
        "order_id", *ORDER_COLUMNS, *product_columns, *customer_columns
    )


def aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order count, quantity, revenue and first and last order dates by `keys`."""
    return sales.groupBy(*keys).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("quantity"),
        total("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def revenue_daily(sales: DataFrame) -> DataFrame:
    """Compute orders, quantity, revenue and average order value per order date, including null."""
    return build_revenue_daily(aggregate_sales(sales, "order_date"))


def top_products(
    sales: DataFrame,
    products: DataFrame,
    run_date: date | None,
    limit: int = CLEAN.top_products,
) -> DataFrame:
    """Return the top catalogue products by all-time revenue, labelled with the week of the run."""
    ranking = rank_products(aggregate_sales(sales, "product_id"), products, limit)
    return with_period(ranking, run_date)


def customer_ltv(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute lifetime value, order counts and tenure for each staged customer with a sale."""
    return build_customer_ltv(aggregate_sales(sales, "customer_id"), customers)


def build_mart(
    mart: Table,
    read_staging: Callable[[Entity], DataFrame],
    run_date: date | None,
    profile: Profile = CLEAN,
) -> DataFrame:
    """Build the given mart from the staging tables returned by `read_staging`."""
    sales = revenue_orders(read_staging(ORDERS), profile.revenue_statuses)
    if mart is REVENUE_DAILY:
        return revenue_daily(sales)
    if mart is CUSTOMER_LTV:
        return customer_ltv(sales, read_staging(CUSTOMERS))
    if mart is TOP_PRODUCTS:
        return top_products(
            sales, read_staging(PRODUCTS), run_date, profile.top_products
        )
    raise ValueError(f"{mart.name} is not a mart")


def with_updated_at(mart: DataFrame, updated_at: datetime) -> DataFrame:
    return mart.withColumn("_updated_at", timestamp_literal(updated_at))


def extract_sales_totals(df: DataFrame, mart: Table, *extra_columns: str) -> DataFrame:
    """Convert mart rows back to `aggregate_sales` totals, so they can be updated incrementally."""
    date_columns = [
        name for name in ("first_order_date", "last_order_date") if name in df.columns
    ]
    return df.select(
        mart.schema.names[0],
        col("order_count" if mart is TOP_PRODUCTS else "total_orders").alias("orders"),
        col("total_quantity").alias("quantity"),
        col(mart.amount).alias("revenue"),
        *date_columns,
        *extra_columns,
    )


def with_period(ranking: DataFrame, run_date: date | None) -> DataFrame:
    return ranking.withColumns(
        {
            "period_start": date_sub(day(run_date), PERIOD_DAYS),
            "period_end": day(run_date),
        }
    )


def build_revenue_daily(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the daily revenue mart from `aggregate_sales` totals by order date."""
    return totals.select(
        "order_date",
        col("orders").alias("total_orders"),
        col("quantity").alias("total_quantity"),
        col("revenue").alias("total_revenue"),
        revenue_per_order("revenue", "orders").alias("average_order_value"),
        *extra_columns,
    )


def rank_products(totals: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    """Rank the top `limit` staged products by revenue, from `aggregate_sales` totals by product."""
    product_sales = totals.join(products, "product_id").select(
        "product_id",
        "product_name",
        "category",
        col("quantity").alias("total_quantity"),
        col("revenue").alias("total_revenue"),
        col("orders").alias("order_count"),
    )
    top_df = product_sales.orderBy(
        desc_nulls_last("total_revenue"), "product_id"
    ).limit(limit)
    return with_row_number(top_df, "rank", "total_revenue", ascending_key("product_id"))


def build_customer_ltv(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """The lifetime value mart's rows, from `sales_totals` by customer."""
    customer_details = customers.select("customer_id", "full_name", "email")
    return totals.join(customer_details, "customer_id").select(
        *customer_details.columns,
        "first_order_date",
        "last_order_date",
        col("orders").alias("total_orders"),
        col("quantity").alias("total_quantity"),
        col("revenue").alias("lifetime_value"),
        revenue_per_order("revenue", "orders").alias("average_order_value"),
        days_between("first_order_date", "last_order_date").alias(
            "customer_tenure_days"
        ),
    )
