"""Product analytics: weekly rankings, gross profit, days of supply and price history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    desc_nulls_last,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
)

from shopmart.functions.dates import Span, days_before
from shopmart.functions.money import coalesce_zero
from shopmart.operators.joins import join_dimensions
from shopmart.operators.marts import aggregate_sales
from shopmart.operators.running import with_running_aggregates
from shopmart.operators.staging import clean, deduplicate
from shopmart.profiles import CLEAN, MINIMAL
from shopmart.schemas import LOAD_ORDER, MONEY, MONEY_TOTAL, PRODUCTS

SALES_LOOKBACK_DAYS = 28


def rank_weekly_top_products(
    sales: DataFrame, products: DataFrame, limit: int = CLEAN.top_products
) -> DataFrame:
    """Return the top products by revenue per Monday-to-Sunday week, in the product mart schema."""
    dated_sales = sales.filter(col("order_date").isNotNull())
    sales_with_week = dated_sales.withColumn(
        "period_start", trunc("order_date", "week")
    )
    week_window = Window.partitionBy("period_start").orderBy(
        desc_nulls_last("revenue"), "product_id"
    )
    return (
        aggregate_sales(sales_with_week, "period_start", "product_id")
        .join(products, "product_id")
        .withColumn("rank", row_number().over(week_window))
        .filter(col("rank") <= limit)
        .select(
            "product_id",
            "product_name",
            "category",
            col("quantity").alias("total_quantity"),
            col("revenue").alias("total_revenue"),
            col("orders").alias("order_count"),
            col("rank").cast("long"),
            "period_start",
            date_add("period_start", 6).alias("period_end"),
        )
    )


def compute_gross_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's gross profit at catalogue cost and rank it within its category."""
    profits = (
        products.join(aggregate_sales(sales, "product_id"), "product_id", "left")
        .withColumns(
            {"units": coalesce("quantity", lit(0)), "revenue": coalesce_zero("revenue")}
        )
        .withColumn("cost_of_goods", (col("units") * col("cost")).try_cast(MONEY_TOTAL))
        .select(
            "product_id", "category", "supplier", "units", "revenue", "cost_of_goods"
        )
        .withColumn(
            "gross_profit", expr("revenue - cost_of_goods").try_cast(MONEY_TOTAL)
        )
    )
    sort_order = [desc("gross_profit"), asc("product_id")]
    ranked = with_running_aggregates(
        profits, ["category"], sort_order, {"ahead": lit(1)}
    )
    return ranked.select(*profits.columns, (col("ahead") + 1).alias("category_rank"))


def stock_cover(
    sales: DataFrame, raw_products: DataFrame, run_date: date | None
) -> DataFrame:
    """Compute days of supply from each product's latest stock and trailing 28-day sales rate."""
    stock_record = when(
        col("stock_quantity").isNotNull(), struct(*LOAD_ORDER, "stock_quantity")
    )
    stock = (
        _versions(raw_products)
        .groupBy("product_id")
        .agg(F.max(stock_record).alias("latest"))
    )
    lookback = Span(days_before(run_date, SALES_LOOKBACK_DAYS - 1), run_date)
    recent_sales = aggregate_sales(
        sales.filter(lookback.contains("order_date")), "product_id"
    )
    on_hand = col("latest.stock_quantity")
    units_sold = coalesce("quantity", lit(0))
    available = when(on_hand < 0, 0).otherwise(on_hand).cast("double")
    return stock.join(recent_sales, "product_id", "left").select(
        "product_id",
        on_hand.alias("stock_quantity"),
        col("latest._execution_date").alias("stock_date"),
        units_sold.alias("units_28d"),
        when(units_sold > 0, available * SALES_LOOKBACK_DAYS / units_sold).alias(
            "days_of_cover"
        ),
    )


def join_prices_as_of(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Join each staged order to the catalogue price as of its order date and compute the discount.

    Each product's prices (at most one per load date) are collected into an array. This keeps the
    join many-to-one and avoids fanning out a popular product's orders across all of its prices.
    """
    priced_versions = _versions(raw_products).filter(col("price").isNotNull())
    sorted_prices = sort_array(
        collect_list(struct("_execution_date", "price")), asc=False
    )
    price_history = (
        deduplicate(priced_versions, ["product_id", "_execution_date"], keep="last")
        .groupBy("product_id")
        .agg(sorted_prices.alias("prices"))
    )
    facts = orders.select("order_id", "product_id", "order_date", "unit_price")
    prices_to_date = F.filter(
        "prices", lambda entry: entry["_execution_date"] <= col("order_date")
    )
    return (
        join_dimensions(facts, "order_id", {"product_id": price_history})
        .withColumn("in_force", get(prices_to_date, 0))
        .select(
            *facts.columns,
            col("in_force.price").alias("list_price"),
            col("in_force._execution_date").alias("price_date"),
            (col("in_force.price") - col("unit_price"))
            .try_cast(MONEY)
            .alias("unit_discount"),
        )
    )


def _versions(raw_products: DataFrame) -> DataFrame:
    """Return every ingested product version with an integer key, leaving missing values null."""
    return clean(raw_products, PRODUCTS, MINIMAL)
