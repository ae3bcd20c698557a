"""Reports for the dashboard and the end-of-run digest. Reports read only from marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    substring,
    when,
)

from shopmart.functions.frames import ascending_key, with_row_number, union_by_name
from shopmart.functions.money import format_money, ratio, total, sum_or_zero
from shopmart.profiles import CLEAN, DigestStyle
from shopmart.schemas import MONEY_TOTAL, Table

RECENT_DAYS = 30
TOP_N = 10


def recent_revenue(revenue_daily: DataFrame, limit: int = RECENT_DAYS) -> DataFrame:
    """Return the latest `limit` rows of the daily revenue mart, in descending date order."""
    return (
        revenue_daily.orderBy(desc_nulls_last("order_date"))
        .limit(limit)
        .select(
            col("order_date").alias("date"),
            col("total_orders").alias("orders"),
            col("total_quantity").alias("quantity"),
            col("total_revenue").alias("revenue"),
            col("average_order_value").alias("aov"),
        )
    )


def select_top_products(top_products: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top `limit` rows of the product mart, ordered by rank."""
    return (
        top_products.orderBy("rank")
        .limit(limit)
        .select(
            "rank",
            col("product_name").alias("name"),
            "category",
            col("total_quantity").alias("quantity"),
            col("total_revenue").alias("revenue"),
            col("order_count").alias("orders"),
        )
    )


def select_top_customers(customer_ltv: DataFrame, limit: int = TOP_N) -> DataFrame:
    """The customers with the highest lifetime value, highest first."""
    return (
        customer_ltv.orderBy(desc_nulls_last("lifetime_value"), "customer_id")
        .limit(limit)
        .select(
            col("customer_id").alias("id"),
            col("full_name").alias("name"),
            "email",
            col("total_orders").alias("orders"),
            col("lifetime_value").alias("ltv"),
            col("average_order_value").alias("aov"),
        )
    )


def compute_kpis(
    revenue_daily: DataFrame,
    top_products: DataFrame,
    customer_ltv: DataFrame,
    currency: str = "$",
) -> DataFrame:
    """Compute a single row of summary KPIs, all zero if the marts are empty.

    `avg_order_value` is the mean of the daily averages, so every day has equal weight.
    """

    def mean_or_zero(column: str) -> Column:
        return coalesce(ratio(F.sum(column), count(column)), lit(0.0))

    mart_rows = union_by_name(
        [
            revenue_daily.select(
                "total_revenue", "total_orders", "average_order_value"
            ),
            customer_ltv.select("customer_id", "lifetime_value"),
            top_products.select("product_id"),
        ]
    )
    return mart_rows.agg(
        sum_or_zero("total_revenue").alias("total_revenue"),
        coalesce(F.sum("total_orders"), lit(0)).alias("total_orders"),
        mean_or_zero("average_order_value").alias("avg_order_value"),
        count("customer_id").alias("total_customers"),
        mean_or_zero("lifetime_value").alias("avg_ltv"),
        count("product_id").alias("total_products"),
    ).withColumn(
        "total_revenue_text", format_money("total_revenue", currency, grouped=True)
    )


def digest(
    revenue_daily: DataFrame,
    top_products: DataFrame,
    customer_ltv: DataFrame,
    style: DigestStyle = CLEAN.digest,
) -> DataFrame:
    """Build formatted digest rows for recent daily revenue, top products and top customers."""
    days = with_row_number(
        recent_revenue(revenue_daily, style.days), "position", "date"
    )
    products = select_top_products(top_products, style.leaders).withColumnRenamed(
        "rank", "position"
    )
    customers = select_top_customers(customer_ltv, style.leaders)
    customers = with_row_number(customers, "position", "ltv", ascending_key("id"))

    def build_section(name: str, df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select(lit(name).alias("section"), "position", *columns)

    def format_amount(column: str, alias: str = "amount_text") -> Column:
        return format_money(column, style.currency).alias(alias)

    short_name = substring("name", 1, style.name_width).alias("label")
    day_columns = [
        col("date").cast("string").alias("label"),
        lit(None).cast("string").alias("category"),
        "orders",
        when(lit(style.shows_quantity), col("quantity")).alias("quantity"),
    ]
    return union_by_name(
        [
            build_section(
                "revenue",
                days,
                *day_columns,
                format_amount("revenue"),
                format_amount("aov", "average_text")
            ),
            build_section(
                "products", products, short_name, "category", format_amount("revenue")
            ),
            build_section(
                "customers", customers, short_name, "orders", format_amount("ltv")
            ),
        ]
    )


def union_marts(
    revenue_daily: DataFrame, top_products: DataFrame, customer_ltv: DataFrame
) -> DataFrame:
    """Union the three marts into a common schema, for comparing the output of two runs."""

    def normalize(
        name: str, mart: DataFrame, key: str, orders_col: str, revenue_col: str
    ) -> DataFrame:
        return mart.select(
            lit(name).alias("mart"),
            coalesce(col(key).cast("string"), lit("none")).alias("item"),
            col(orders_col).alias("orders"),
            col("total_quantity").alias("quantity"),
            col(revenue_col).alias("revenue"),
        )

    daily_df = normalize(
        "mart_revenue_daily",
        revenue_daily,
        "order_date",
        "total_orders",
        "total_revenue",
    )
    products_df = normalize(
        "mart_top_products", top_products, "product_id", "order_count", "total_revenue"
    )
    ltv_df = normalize(
        "mart_customer_ltv",
        customer_ltv,
        "customer_id",
        "total_orders",
        "lifetime_value",
    )
    return union_by_name([daily_df, products_df, ltv_df])


def control_totals(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute each table's row count, and the sum of its amount column if it has one."""
    return union_by_name(
        df.agg(
            lit(table.name).alias("table_name"),
            lit(table.layer).alias("layer"),
            count("*").alias("row_count"),
            total(table.amount or lit(None).cast(MONEY_TOTAL)).alias("amount"),
        )
        for table, df in tables.items()
    )
