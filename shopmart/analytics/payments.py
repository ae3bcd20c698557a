"""Payment analytics: reconciliation, receivables aging and payment method metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, when

from shopmart.functions.dates import day
from shopmart.functions.money import coalesce_zero, ratio, sum_or_zero
from shopmart.operators.marts import is_revenue
from shopmart.schemas import MONEY, MONEY_TOTAL


def has_status(status: str) -> Column:
    return col("payment_status") == status


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare amounts due and paid for every sale and every order ID with a completed payment."""
    order_totals = orders.select(
        "order_id", "total_amount", is_revenue().alias("is_sale")
    )
    is_sale = col("is_sale")
    balance = col("balance")
    state = (
        when(is_sale.isNull(), "no_order")
        .when(~is_sale, "not_revenue")
        .when(balance.isNull(), "unknown_total")
        .when(balance == 0, "settled")
        .when(col("payments") == 0, "unpaid")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        order_totals.join(_aggregate_completed_payments(payments), "order_id", "full")
        .filter(is_sale | col("payments").isNotNull())
        .withColumns(
            {
                "payments": coalesce("payments", lit(0)),
                "paid": coalesce_zero("paid"),
                "due": when(is_sale, col("total_amount")).otherwise(0).cast(MONEY),
            }
        )
        .withColumn("balance", (col("due") - col("paid")).cast(MONEY_TOTAL))
        .select("order_id", "payments", "paid", "due", "balance", state.alias("state"))
    )


def compute_receivables_aging(
    sales: DataFrame, payments: DataFrame, run_date: date | None
) -> DataFrame:
    """Compute each customer's outstanding balance, bucketed by order age in days.

    Overpayment on one order does not offset another. Future-dated orders fall in the first bucket.
    """
    age = datediff(day(run_date), "order_date")
    balance = col("total_amount") - coalesce_zero("paid")
    buckets = {
        "days_to_30": age <= 30,
        "days_31_to_60": age.between(31, 60),
        "days_61_to_90": age.between(61, 90),
        "days_over_90": age > 90,
        "undated": age.isNull(),
    }
    return (
        sales.join(_aggregate_completed_payments(payments), "order_id", "left")
        .filter(balance > 0)
        .groupBy("customer_id")
        .agg(
            count("*").alias("open_orders"),
            sum_or_zero(balance).alias("owed"),
            *[
                sum_or_zero(when(cond, balance)).alias(name)
                for name, cond in buckets.items()
            ],
        )
    )


def daily_metrics_by_method(payments: DataFrame) -> DataFrame:
    """Compute attempts, amount collected and failure rate per payment date and method."""
    completed = count_if(has_status("COMPLETED"))
    failed = count_if(has_status("FAILED"))
    return payments.groupBy("payment_date", "payment_method").agg(
        count("*").alias("payments"),
        completed.alias("completed"),
        count_if(has_status("PENDING")).alias("pending"),
        failed.alias("failed"),
        sum_or_zero(when(has_status("COMPLETED"), col("payment_amount"))).alias(
            "collected"
        ),
        ratio(failed, completed + failed).alias("failure_rate"),
    )


def _aggregate_completed_payments(payments: DataFrame) -> DataFrame:
    return (
        payments.filter(has_status("COMPLETED") & col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count("*").alias("payments"), F.sum("payment_amount").alias("paid"))
    )
