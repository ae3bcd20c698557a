"""Customer analytics: change history, order sequences, cohorts, RFM scores and rankings."""

from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    struct,
    trunc,
    when,
)

from shopmart.functions.dates import day, days_between
from shopmart.functions.money import coalesce_zero, ratio, sum_or_zero
from shopmart.operators.marts import aggregate_sales
from shopmart.operators.running import with_running_aggregates
from shopmart.operators.staging import clean, deduplicate
from shopmart.schemas import CUSTOMERS, MONEY_TOTAL
from shopmart.sources.scratch import materialize

TRACKED_COLUMNS = ("email", "address", "city", "country")
SCORE_LEVELS = 5


def history(raw_customers: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of customer emails and addresses."""
    # Deduplicate to one row per load date first to bound the window for frequently resent accounts.
    daily = deduplicate(
        clean(raw_customers, CUSTOMERS), ["customer_id", "_execution_date"], "last"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("_execution_date")
    tracked = struct(*TRACKED_COLUMNS)
    return (
        daily.withColumn(
            "is_change", ~tracked.eqNullSafe(lag(tracked).over(customer_window))
        )
        .filter("is_change")
        .select(
            "customer_id",
            row_number().over(customer_window).cast("long").alias("version"),
            *TRACKED_COLUMNS,
            col("_execution_date").alias("valid_from"),
            lead("_execution_date").over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def order_sequence(sales: DataFrame) -> DataFrame:
    """Number dated orders per customer, with days since the previous order and a running total."""
    orders = sales.select("order_id", "customer_id", "order_date", "total_amount")
    return with_running_aggregates(
        orders.dropna(subset=["customer_id", "order_date"]),
        group_by=["customer_id"],
        order_by=[asc("order_date"), asc("order_id")],
        sums={"orders_before": lit(1), "value_before": col("total_amount")},
        maxima={"previous_date": col("order_date")},
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        (col("orders_before") + 1).alias("order_number"),
        days_between("previous_date", "order_date").alias("days_since_previous"),
        (col("value_before") + coalesce_zero("total_amount"))
        .cast(MONEY_TOTAL)
        .alias("running_value"),
    )


def cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    dated_sales = sales.filter(col("order_date").isNotNull())
    sales_with_month = dated_sales.withColumn("month", trunc("order_date", "month"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return (
        aggregate_sales(sales_with_month, "customer_id", "month")
        .join(customers.select("customer_id"), "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", months_between("month", "cohort_month").cast("long")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            ratio(col("active_customers"), cohort_size).alias("retention"),
            "revenue",
            ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def compute_rfm_values(customer_ltv: DataFrame, run_date: date | None) -> DataFrame:
    """Compute recency, frequency and monetary value for each buyer with a dated order."""
    return customer_ltv.filter(col("last_order_date").isNotNull()).select(
        "customer_id",
        greatest(days_between("last_order_date", day(run_date)), lit(0)).alias(
            "recency_days"
        ),
        col("total_orders").alias("frequency"),
        coalesce_zero("lifetime_value").alias("monetary"),
    )


def compute_rfm_scores(customer_ltv: DataFrame, run_date: date | None) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the exact share of buyers who rank strictly lower."""
    buyers = materialize(compute_rfm_values(customer_ltv, run_date))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    thresholds = _compute_score_thresholds(buyers, metrics)

    def score_metric(name: str) -> Column:
        scores = [
            when(metrics[name] >= threshold, score)
            for score, threshold in thresholds[name].items()
        ]
        return array_max(array(lit(1), *scores))

    return buyers.withColumns({name: score_metric(name) for name in metrics})


def rank_by_lifetime_value(customer_ltv: DataFrame) -> DataFrame:
    """All buyers ranked by lifetime value, with deciles and cumulative shares."""
    buyers = materialize(
        customer_ltv.select(
            "customer_id", coalesce_zero("lifetime_value").alias("lifetime_value")
        )
    )
    num_buyers, total_value = buyers.agg(count("*"), F.sum("lifetime_value")).first()
    cumulative_value = (col("value_ahead") + col("lifetime_value")).cast(MONEY_TOTAL)
    return with_running_aggregates(
        buyers,
        group_by=[],
        order_by=[desc("lifetime_value"), asc("customer_id")],
        sums={"ahead": lit(1), "value_ahead": col("lifetime_value")},
    ).select(
        *buyers.columns,
        (col("ahead") + 1).alias("rank"),
        _quantile_bucket("ahead", num_buyers, 10).alias("decile"),
        cumulative_value.alias("cumulative_value"),
        ratio(cumulative_value, lit(total_value)).alias("cumulative_share"),
    )


def _quantile_bucket(preceding_col: str, num_rows: int, num_buckets: int) -> Column:
    """Return a row's 1-based quantile bucket, given the number of rows that precede it."""
    return expr(f"1 + ({num_buckets} * {preceding_col}) div {max(num_rows, 1)}").cast(
        "int"
    )


def _compute_score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column]
) -> dict[str, dict]:
    """Collect the minimum value for each metric and score (at most 15 values in total)."""
    values = buyers.select(
        *[metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items()]
    )
    counts = (
        values.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    ranked = with_running_aggregates(
        counts, ["merit"], [asc("value")], {"worse": col("count")}
    )
    min_values = ranked.groupBy(
        "merit", _quantile_bucket("worse", buyers.count(), SCORE_LEVELS)
    ).min("value")
    thresholds = defaultdict(dict)
    for metric, score, threshold in min_values.collect():
        thresholds[metric][score] = threshold
    return thresholds
