"""Forecast daily revenue per category two weeks ahead."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, median, weekday, when

from shopmart.analytics.revenue import daily_category_sales
from shopmart.functions.dates import Span, day, days_before
from shopmart.functions.money import ratio
from shopmart.models.backtest import Backtest
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import materialize

FORECAST_DAYS = 14
LEARNING_WEEKS = 8
BASELINE_DAYS = 28


def revenue_forecast(
    sales: DataFrame,
    products: DataFrame,
    cutoff: date | None,
    learning_weeks: int = LEARNING_WEEKS,
) -> Backtest:
    """Forecast each category's daily revenue for the 14 days after `cutoff`.

    The forecast is the median total revenue for that weekday over the last `learning_weeks`, times
    the category's revenue share in that window. The median is robust to promotions and outages.
    The baseline is the category's mean daily revenue over the previous 28 days.
    """
    start_date = days_before(cutoff, max(7 * learning_weeks, BASELINE_DAYS) - 1)
    date_range = Span(start_date, days_before(cutoff, -FORECAST_DAYS))
    daily_sales = materialize(
        daily_category_sales(sales, products, date_range).withColumn(
            "weekday", weekday("order_date")
        )
    )
    history = daily_sales.filter(col("order_date") <= day(cutoff))
    is_train = datediff(day(cutoff), "order_date") < 7 * learning_weeks

    # Exclude days with no orders, e.g. before the shop opened, as they carry no demand signal.
    daily_totals = (
        history.filter(is_train)
        .groupBy("order_date", "weekday")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .filter("orders > 0")
    )
    weekday_medians = daily_totals.groupBy("weekday").agg(
        median("revenue").alias("shop_revenue")
    )
    is_recent = datediff(day(cutoff), "order_date") < BASELINE_DAYS
    recent_revenue = F.sum(when(is_recent, col("revenue")))
    total_revenue = history.filter(is_train).agg(F.sum("revenue")).first()[0]
    category_stats = history.groupBy("category").agg(
        ratio(F.sum(when(is_train, col("revenue"))), lit(total_revenue)).alias("share"),
        ratio(recent_revenue, lit(BASELINE_DAYS)).alias("recent_mean"),
    )

    test_df = daily_sales.filter(col("order_date") > day(cutoff))
    test_df = join_dimensions(test_df, "category", {"weekday": weekday_medians})
    scored = test_df.join(category_stats, "category").select(
        "category",
        "order_date",
        col("revenue").alias("actual_revenue"),
        greatest(col("shop_revenue") * col("share"), lit(0.0)).alias(
            "predicted_revenue"
        ),
        "recent_mean",
    )
    score, baseline = scored.agg(
        F.sum(F.abs(col("actual_revenue") - col("predicted_revenue"))),
        F.sum(F.abs(col("actual_revenue") - col("recent_mean"))),
    ).first()
    model_tables = {"weekdays": weekday_medians, "categories": category_stats}
    return Backtest(
        scored.drop("recent_mean"),
        "absolute error",
        score,
        baseline,
        tables=model_tables,
    )
