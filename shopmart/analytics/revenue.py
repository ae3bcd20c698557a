"""Revenue analytics: restatements, anomalies, trends and subtotals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    grouping,
    lag,
    size,
    sort_array,
    trunc,
    weekday,
    when,
)

from shopmart.functions.dates import Span, days_between
from shopmart.functions.frames import union_by_name
from shopmart.functions.money import ratio, sum_or_zero
from shopmart.operators.joins import join_dimensions
from shopmart.schemas import MONEY_TOTAL


def compute_restatements(sales: DataFrame) -> DataFrame:
    """Compute the revenue each load added to each order date, and its running share of the total."""
    date_window = Window.partitionBy("order_date")
    running_total = F.sum("revenue_added").over(date_window.orderBy("execution_date"))
    return (
        sales.filter(col("order_date").isNotNull())
        .groupBy("order_date", col("_execution_date").alias("execution_date"))
        .agg(
            count("*").alias("orders_added"),
            sum_or_zero("total_amount").alias("revenue_added"),
        )
        .select(
            "order_date",
            "execution_date",
            days_between("order_date", "execution_date").alias("lag_days"),
            "orders_added",
            "revenue_added",
            running_total.cast(MONEY_TOTAL).alias("revenue_so_far"),
            ratio(running_total, F.sum("revenue_added").over(date_window)).alias(
                "share_of_final"
            ),
        )
    )


def detect_daily_anomalies(
    sales: DataFrame, span: Span, factor: float = 2
) -> DataFrame:
    """Compare daily revenue with the median for the same weekday over the previous four weeks."""
    date_spine = span.calendar(sales.sparkSession, "order_date")
    daily_revenue = (
        union_by_name([date_spine, sales.filter(span.contains("order_date"))])
        .groupBy("order_date")
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )
    weekday_window = Window.partitionBy(weekday("order_date")).orderBy("order_date")
    prior_revenues = sort_array(
        collect_list("revenue").over(weekday_window.rowsBetween(-4, -1))
    )
    median = when(size("earlier") == 4, (get("earlier", 1) + get("earlier", 2)) / 2)
    baseline = col("baseline")
    baseline_ratio = col("ratio")
    anomaly_label = (
        when(baseline_ratio.isNull(), "unknown")
        .when(baseline_ratio > factor, "spike")
        .when(baseline_ratio < 1 / factor, "drop")
        .otherwise("normal")
    )
    return (
        daily_revenue.withColumn("earlier", prior_revenues)
        .select("order_date", "revenue", median.cast("double").alias("baseline"))
        .withColumn("ratio", when(baseline > 0, ratio(col("revenue"), baseline)))
        .withColumn("verdict", anomaly_label)
    )


def daily_category_sales(
    sales: DataFrame, products: DataFrame, span: Span
) -> DataFrame:
    """Aggregate `orders` and `revenue` per category and day in `span`, filling gaps with zero."""
    catalogue = products.select("product_id", "category").filter(
        col("category").isNotNull()
    )
    date_spine = (
        catalogue.select("category")
        .distinct()
        .withColumn("order_date", span.each_day())
    )
    sales_in_span = sales.filter(span.contains("order_date"))
    category_sales = join_dimensions(
        sales_in_span, "order_id", {"product_id": catalogue}, "inner"
    )
    return (
        union_by_name([date_spine, category_sales])
        .groupBy("category", "order_date")
        .agg(
            count("order_id").alias("orders"),
            sum_or_zero("total_amount").alias("revenue"),
        )
    )


def compute_revenue_trend(
    sales: DataFrame, products: DataFrame, span: Span
) -> DataFrame:
    """Compute daily category revenue with 7-day average, month-to-date total and weekly change."""
    category_window = Window.partitionBy("category").orderBy("order_date")
    window_7d = category_window.rowsBetween(-6, 0)
    month_window = Window.partitionBy("category", trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return daily_category_sales(sales, products, span).select(
        "category",
        "order_date",
        "revenue",
        ratio(F.sum("revenue").over(window_7d), count("*").over(window_7d)).alias(
            "average_7d"
        ),
        F.sum("revenue").over(month_window).cast(MONEY_TOTAL).alias("month_to_date"),
        (col("revenue") - lag("revenue", 7).over(category_window))
        .cast(MONEY_TOTAL)
        .alias("change_7d"),
    )


def build_sales_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of orders, exact buyers, quantity and revenue by month, country and category.

    `totalled` is a bitmask of the rolled-up dimensions: 4 for month, 2 for country, 1 for category.
    Each customer has only one country, so pre-aggregating to one row per customer and cell avoids
    a distinct count of buyers.
    """
    customer_key = "customer_id"
    month = "order_month"
    category = "category"
    grouping_sets = [
        [customer_key, month, category],
        [customer_key, month],
        [customer_key, category],
        [customer_key],
    ]
    per_customer = (
        join_dimensions(
            sales, "order_id", {"product_id": products.select("product_id", category)}
        )
        .withColumn(month, trunc("order_date", "month"))
        .groupingSets(grouping_sets, customer_key, month, category)
        .agg(
            (4 * grouping(month) + grouping(category)).alias("level"),
            count("*").alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    group_cols = ["level", month, category]
    return (
        per_customer.join(
            customers.select(customer_key, "country"), customer_key, "left"
        )
        .groupingSets([[*group_cols, "country"], group_cols], *group_cols, "country")
        .agg(
            (col("level") + 2 * grouping("country")).cast("int").alias("totalled"),
            F.sum("orders").alias("orders"),
            count(customer_key).alias("buyers"),
            F.sum("quantity").alias("quantity"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select(
            "totalled",
            month,
            "country",
            category,
            "orders",
            "buyers",
            "quantity",
            "revenue",
        )
    )
