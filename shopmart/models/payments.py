"""Predict payment failures from the payment method, amount and customer's payment history."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, log1p, when

from shopmart.analytics.payments import has_status
from shopmart.functions.dates import day
from shopmart.models.backtest import Backtest, area_under_roc, is_within_days_after
from shopmart.models.linear import LinearModel
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import materialize

# Pseudo-count of payments used to smooth each method's failure rate towards the overall rate.
METHOD_PRIOR = 20


def backtest_payment_failures(
    payments: DataFrame, orders: DataFrame, cutoff: date | None
) -> Backtest:
    """Predict failure probabilities for completed or failed payments in the 30 days after `cutoff`.

    The baseline ranks payments by their method's failure rate up to the cutoff.
    """
    is_train = col("payment_date") <= day(cutoff)
    resolved_payments = payments.filter(has_status("COMPLETED") | has_status("FAILED"))
    attempts = resolved_payments.filter(
        is_train | is_within_days_after("payment_date", cutoff)
    ).select(
        "payment_id",
        "order_id",
        "payment_amount",
        coalesce("payment_method", lit("")).alias("method"),
        has_status("FAILED").alias("failed"),
        is_train.alias("is_known"),
    )
    order_customers = orders.select("order_id", "customer_id")
    attempts = materialize(
        join_dimensions(attempts, "payment_id", {"order_id": order_customers})
    )

    train_df = attempts.filter("is_known")
    num_failures, num_attempts = train_df.agg(count_if("failed"), count("*")).first()
    overall_rate = (num_failures + 1) / (num_attempts + 2)
    observed_rate = count_if("failed") / count("*")
    smoothed_rate = (count_if("failed") + METHOD_PRIOR * overall_rate) / (
        count("*") + METHOD_PRIOR
    )
    method_stats = materialize(
        train_df.groupBy("method").agg(
            smoothed_rate.alias("method_rate"), observed_rate.alias("observed_rate")
        )
    )
    customer_stats = materialize(
        join_dimensions(train_df, "payment_id", {"method": method_stats})
        .groupBy("customer_id")
        .agg(
            count_if("failed").alias("failures"), F.sum("method_rate").alias("expected")
        )
    )

    features_df = join_dimensions(
        attempts, "payment_id", {"method": method_stats, "customer_id": customer_stats}
    )
    features_df = features_df.fillna(
        {"method_rate": overall_rate, "observed_rate": 0.0}
    )
    model = LinearModel.fit(
        features_df.filter("is_known"), col("failed"), _features(), "binomial"
    )
    scored = materialize(
        features_df.filter("NOT is_known").select(
            "payment_id",
            "failed",
            model.predict(_features()).alias("probability"),
            "observed_rate",
        )
    )
    return Backtest(
        scored.drop("observed_rate"),
        "area under the ROC curve",
        score=area_under_roc(scored, "failed", col("probability")),
        baseline=area_under_roc(scored, "failed", col("observed_rate")),
        model=asdict(model) | {"overall_rate": overall_rate},
        tables={"methods": method_stats, "customers": customer_stats},
    )


def _features() -> dict[str, Column]:
    rate = col("method_rate")

    def leave_one_out(total_col: str, contribution: Column) -> Column:
        """Exclude the current payment from the customer's total to avoid target leakage."""
        adjusted_total = col(total_col) - when(col("is_known"), contribution).otherwise(
            0
        )
        return coalesce(adjusted_total, lit(0))

    failures = leave_one_out("failures", col("failed").cast("int"))
    return {
        "method_log_odds": log(rate / (1 - rate)),
        "log_amount": log1p(F.abs("payment_amount")),
        "has_no_amount": col("payment_amount") == 0,
        "customer_excess": log1p(failures) - log1p(leave_one_out("expected", rate)),
    }
