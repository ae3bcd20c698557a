"""Predict each customer's repeat purchase probability and revenue over the next 30 days.

Both models train on features as of the start of earlier 30-day periods, labelled with the purchases
that followed, and then score the features as of the cutoff. `learning_periods` is the number of
training periods before the cutoff, and `habit_days` is the feature lookback window.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    when,
)

from shopmart.functions.dates import Span, day, days_before, days_between
from shopmart.functions.money import sum_or_zero
from shopmart.models.backtest import HORIZON_DAYS, Backtest, area_under_roc
from shopmart.models.linear import LinearModel
from shopmart.operators.joins import join_dimensions
from shopmart.operators.marts import aggregate_sales
from shopmart.sources.scratch import materialize

TRAINING_PERIODS = 2
# Limit the feature window so that a single order dated 1970 cannot distort an order rate.
LOOKBACK_DAYS = 90
# Added to every observation window so that a first order yesterday does not imply daily orders.
SETTLING_DAYS = 7
# Daily order volume above this multiple of the median is a demand spike, e.g. from a promotion.
SPIKE_FACTOR = 2
# Order count at which a customer's average order value has the same weight as the global average.
ORDER_VALUE_PRIOR = 10


def backtest_repeat_purchases(
    sales: DataFrame,
    cutoff: date | None,
    learning_periods: int = TRAINING_PERIODS,
    habit_days: int = LOOKBACK_DAYS,
) -> Backtest:
    """Predict each customer's probability of ordering in the 30 days after `cutoff`.

    The baseline ranks customers by recency.
    """
    train_df, test_df = _build_train_test_sets(
        _daily_customer_totals(sales), cutoff, learning_periods, habit_days
    )
    label = col("next_demand") > 0
    features = _churn_features(habit_days) | {"log_pace": log("pace")}
    model = LinearModel.fit(train_df, label, features, "binomial")
    predictions = test_df.select(
        "customer_id",
        "recency_days",
        label.alias("bought"),
        model.predict(features).alias("probability"),
    )
    return Backtest(
        predictions,
        "area under the ROC curve",
        score=area_under_roc(predictions, "bought", col("probability")),
        baseline=area_under_roc(predictions, "bought", -col("recency_days")),
        model=asdict(model),
    )


def backtest_value_forecast(
    sales: DataFrame,
    cutoff: date | None,
    learning_periods: int = TRAINING_PERIODS,
    habit_days: int = LOOKBACK_DAYS,
) -> Backtest:
    """Forecast each customer's revenue in the 30 days after `cutoff`.

    The forecast is expected order count times expected order value. The count is the customer's own
    order rate with a fitted correction, so it applies to resellers and one-time buyers alike.
    The baseline is the customer's revenue in the previous 30 days.
    """
    daily_totals = _dampen_demand_spikes(
        materialize(_daily_customer_totals(sales)), cutoff, habit_days
    )
    train_df, test_df = _build_train_test_sets(
        daily_totals, cutoff, learning_periods, habit_days
    )
    features = _churn_features(habit_days)
    log_order_rate = log("pace")
    model = LinearModel.fit(
        train_df, col("next_demand"), features, "poisson", log_order_rate
    )

    total_revenue, total_orders = test_df.agg(F.sum("revenue"), F.sum("orders")).first()
    avg_order_value = float(total_revenue / total_orders) if total_orders else 0.0
    smoothed_revenue = (
        col("revenue").cast("double") + ORDER_VALUE_PRIOR * avg_order_value
    )
    order_value = greatest(
        smoothed_revenue / (col("orders") + ORDER_VALUE_PRIOR), lit(0.0)
    )
    predictions = test_df.select(
        "customer_id",
        "previous_value",
        "actual_value",
        (model.predict(features, log_order_rate) * order_value).alias(
            "predicted_value"
        ),
    )
    score, baseline = predictions.agg(
        avg(F.abs(col("actual_value") - col("predicted_value"))),
        avg(F.abs(col("actual_value") - col("previous_value")).cast("double")),
    ).first()
    model_params = {"orders": asdict(model), "typical_order_value": avg_order_value}
    return Backtest(predictions, "mean absolute error", score, baseline, model_params)


def _daily_customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer and day. `demand` is the order count used for order rates."""
    keys = ["customer_id", "order_date"]
    totals = aggregate_sales(sales.dropna(subset=keys), *keys)
    return totals.select(*keys, "orders", "revenue", col("orders").alias("demand"))


def _dampen_demand_spikes(
    daily_totals: DataFrame, cutoff: date | None, lookback_days: int
) -> DataFrame:
    """Downweight demand on spike days, which reflect one-off events rather than usual behaviour."""
    volumes = materialize(
        daily_totals.groupBy("order_date").agg(F.sum("orders").alias("volume"))
    )
    lookback = Span(days_before(cutoff, lookback_days - 1), cutoff)
    median_volume = (
        volumes.filter(lookback.contains("order_date")).agg(median("volume")).first()[0]
    )
    weight = least(lit(1.0), SPIKE_FACTOR * lit(median_volume) / col("volume"))
    daily_totals = join_dimensions(daily_totals, "customer_id", {"order_date": volumes})
    return daily_totals.withColumn("demand", col("demand") * weight)


def _build_train_test_sets(
    daily_totals: DataFrame,
    cutoff: date | None,
    training_periods: int,
    lookback_days: int,
) -> tuple[DataFrame, DataFrame]:
    """Build customer features and 30-day labels as of earlier dates (train) and `cutoff` (test)."""
    as_of_dates = [
        day(days_before(cutoff, n * HORIZON_DAYS)) for n in range(training_periods + 1)
    ]
    age_days = days_between("order_date", "as_of")
    is_past = age_days >= 0
    is_in_horizon = age_days.between(-HORIZON_DAYS, -1)

    def value_if(condition: Column, column: str) -> Column:
        return when(condition, col(column))

    recent_demand = F.sum(value_if(is_past & (age_days < lookback_days), "demand"))
    features_df = materialize(
        daily_totals.withColumn("as_of", explode(array(*as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(when(is_past, age_days)).alias("recency_days"),
            (least(F.max(age_days), lit(lookback_days)) + SETTLING_DAYS).alias(
                "watched_days"
            ),
            greatest(recent_demand, lit(1)).alias("demand"),
            F.sum(value_if(is_past, "orders")).alias("orders"),
            sum_or_zero(value_if(is_past, "revenue")).alias("revenue"),
            sum_or_zero(value_if(is_past & (age_days < HORIZON_DAYS), "revenue")).alias(
                "previous_value"
            ),
            coalesce(F.sum(value_if(is_in_horizon, "demand")), lit(0)).alias(
                "next_demand"
            ),
            sum_or_zero(value_if(is_in_horizon, "revenue")).alias("actual_value"),
        )
        .filter(col("recency_days").isNotNull())
        .withColumn("pace", col("demand") * HORIZON_DAYS / col("watched_days"))
    )
    return features_df.filter(col("as_of") < day(cutoff)), features_df.filter(
        col("as_of") == day(cutoff)
    )


def _churn_features(lookback_days: int) -> dict[str, Column]:
    """Return features indicating churn or a noisy order rate, all bounded even for resellers."""
    inactive_days = least("recency_days", lit(lookback_days))
    missed_orders = least(col("pace") * inactive_days / HORIZON_DAYS, lit(20))
    return {
        "missed_orders": missed_orders,
        "log_missed_orders": log1p(missed_orders),
        "silent_share": inactive_days / col("watched_days"),
        "few_orders": 1 / col("demand"),
        "small_account": 50 / (col("demand") + 50),
        "short_history": SETTLING_DAYS / col("watched_days"),
    }
