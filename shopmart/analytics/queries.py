"""Analytics queries that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shopmart.analytics import (
    affinity,
    customers,
    identity,
    payments,
    products,
    revenue,
    sketches,
)
from shopmart.schemas import CUSTOMER_LTV, CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from shopmart.sizing import EXPANDING_TASK_BYTES, bounded_tasks
from shopmart.snapshot import Snapshot
from shopmart.sources.releases import PublishedTables
from shopmart.sources.scratch import Scratch, materialize


def late_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-load restatements of daily revenue caused by late-arriving orders."""
    return revenue.compute_restatements(Snapshot(spark, data_dir).sales())


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spikes and drops in daily revenue, against the same weekday of recent weeks."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.detect_daily_anomalies(snapshot.sales(), snapshot.span())


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per category, with rolling and month-to-date metrics."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.compute_revenue_trend(
        snapshot.sales(), snapshot.staged(PRODUCTS), snapshot.span()
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by month, country and category, with all subtotals."""
    snapshot = Snapshot(spark, data_dir)
    num_rows = snapshot.raw(ORDERS).count() + snapshot.raw(CUSTOMERS).count()
    with bounded_tasks(spark, num_rows, EXPANDING_TASK_BYTES):
        cube = revenue.build_sales_cube(
            snapshot.sales(), snapshot.staged(CUSTOMERS), snapshot.staged(PRODUCTS)
        )
        return materialize(cube)


def top_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by revenue for each week."""
    snapshot = Snapshot(spark, data_dir)
    return products.rank_weekly_top_products(
        snapshot.sales(), snapshot.staged(PRODUCTS)
    )


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by gross profit within each category."""
    snapshot = Snapshot(spark, data_dir)
    return products.compute_gross_profit(snapshot.sales(), snapshot.staged(PRODUCTS))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's days of supply at its recent sales rate."""
    snapshot = Snapshot(spark, data_dir)
    return products.stock_cover(
        snapshot.sales(), snapshot.raw(PRODUCTS), snapshot.run_date()
    )


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's catalogue price as of its order date, and its discount."""
    snapshot = Snapshot(spark, data_dir)
    return products.join_prices_as_of(snapshot.staged(ORDERS), snapshot.raw(PRODUCTS))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought by the same customers, with their lift."""
    return affinity.product_pairs(Snapshot(spark, data_dir).sales())


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders and completed payments: settled, unpaid, under/overpaid or unmatched."""
    snapshot = Snapshot(spark, data_dir)
    return payments.reconcile_payments(
        snapshot.staged(ORDERS), snapshot.staged(PAYMENTS)
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's outstanding balance, bucketed by order age."""
    snapshot = Snapshot(spark, data_dir)
    return payments.compute_receivables_aging(
        snapshot.sales(), snapshot.staged(PAYMENTS), snapshot.run_date()
    )


def payment_method_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempts, amount collected and failure rate per day and payment method."""
    return payments.daily_metrics_by_method(Snapshot(spark, data_dir).staged(PAYMENTS))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the change history of each customer's email and address."""
    versions = customers.history(Snapshot(spark, data_dir).raw(CUSTOMERS))
    tables = PublishedTables(Scratch(spark, "history"))
    tables.publish({"customer_history": versions})
    return tables.read("customer_history", versions.schema)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, with days between orders and a running total."""
    return customers.order_sequence(Snapshot(spark, data_dir).sales())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and value for monthly cohorts of first-time buyers."""
    snapshot = Snapshot(spark, data_dir)
    return customers.cohort_retention(snapshot.sales(), snapshot.staged(CUSTOMERS))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    snapshot = Snapshot(spark, data_dir)
    return customers.compute_rfm_scores(
        snapshot.mart(CUSTOMER_LTV), snapshot.run_date()
    )


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All buyers ranked by lifetime value, showing how concentrated revenue is."""
    return customers.rank_by_lifetime_value(
        Snapshot(spark, data_dir).mart(CUSTOMER_LTV)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by shared emails or phone numbers."""
    accounts = Snapshot(spark, data_dir).staged(CUSTOMERS)
    return identity.with_cluster_sizes(identity.assign_clusters(accounts))


def customer_identity_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value per resolved identity, after merging linked accounts."""
    snapshot = Snapshot(spark, data_dir)
    members = identity.assign_clusters(snapshot.staged(CUSTOMERS))
    return identity.cluster_ltv(members, snapshot.mart(CUSTOMER_LTV))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for each day."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.estimate_active_buyers(snapshot.sales(), snapshot.span())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per month and category."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.estimate_order_value_quantiles(
        snapshot.sales(), snapshot.staged(PRODUCTS)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product keys in the raw orders."""
    return sketches.find_hot_keys(Snapshot(spark, data_dir).raw(ORDERS))
