"""Entry points for training and backtesting models on a directory of raw tables.

Each saves its artifacts to `model_dir`, a new directory, or to scratch space by default. Where
accepted, `windows` sets the lookback windows; see each model's module for the parameter names.
"""

from pyspark.sql import DataFrame, SparkSession

from shopmart.analytics.customers import compute_rfm_values
from shopmart.functions.dates import days_before
from shopmart.models import payments, purchases, recommendations, revenue
from shopmart.models.backtest import HORIZON_DAYS
from shopmart.models.segments import Segmentation
from shopmart.schemas import CUSTOMER_LTV, ORDERS, PAYMENTS, PRODUCTS
from shopmart.sizing import EXPANDING_TASK_BYTES, bounded_tasks
from shopmart.snapshot import Snapshot
from shopmart.sources.files import Location
from shopmart.sources.scratch import Scratch, materialize


def customer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster customers with purchases into five segments, numbered by ascending spend."""
    snapshot = Snapshot(spark, data_dir)
    rfm_df = materialize(
        compute_rfm_values(snapshot.mart(CUSTOMER_LTV), snapshot.run_date())
    )
    model = Segmentation.fit(rfm_df)
    model.save(_folder(spark, model_dir) / "model.json")
    return model.assign(rfm_df)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, **windows: int
) -> DataFrame:
    """Predict each customer's repeat purchase probability, backtested on the latest 30 days."""
    snapshot = Snapshot(spark, data_dir)
    cutoff = days_before(snapshot.run_date(), HORIZON_DAYS)
    return purchases.backtest_repeat_purchases(
        snapshot.sales(), cutoff, **windows
    ).save(_folder(spark, model_dir))


def customer_value_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, **windows: int
) -> DataFrame:
    """Forecast each customer's 30-day revenue, backtested on the latest 30 days."""
    snapshot = Snapshot(spark, data_dir)
    cutoff = days_before(snapshot.run_date(), HORIZON_DAYS)
    return purchases.backtest_value_forecast(snapshot.sales(), cutoff, **windows).save(
        _folder(spark, model_dir)
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, **windows: int
) -> DataFrame:
    """Forecast daily revenue per category two weeks ahead, backtested on the latest two weeks."""
    snapshot = Snapshot(spark, data_dir)
    cutoff = days_before(snapshot.run_date(), revenue.FORECAST_DAYS)
    backtest = revenue.revenue_forecast(
        snapshot.sales(), snapshot.staged(PRODUCTS), cutoff, **windows
    )
    return backtest.save(_folder(spark, model_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend ten unpurchased products per customer, backtested on the latest 30 days."""
    snapshot = Snapshot(spark, data_dir)
    cutoff = days_before(snapshot.run_date(), HORIZON_DAYS)
    num_rows = snapshot.raw(ORDERS).count() + snapshot.raw(PRODUCTS).count()
    with bounded_tasks(spark, num_rows, EXPANDING_TASK_BYTES):
        backtest = recommendations.backtest_recommendations(
            snapshot.sales(), snapshot.staged(PRODUCTS), cutoff
        )
        return backtest.save(_folder(spark, model_dir))


def payment_failure_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each payment attempt's failure probability, backtested on the latest 30 days."""
    snapshot = Snapshot(spark, data_dir)
    cutoff = days_before(snapshot.span(PAYMENTS).last, HORIZON_DAYS)
    backtest = payments.backtest_payment_failures(
        snapshot.staged(PAYMENTS), snapshot.staged(ORDERS), cutoff
    )
    return backtest.save(_folder(spark, model_dir))


def _folder(spark: SparkSession, model_dir: str | None) -> Location:
    return Location(spark, model_dir) if model_dir else Scratch(spark, "model")
