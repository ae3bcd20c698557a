"""Staging tables, marts and reports, computed from a directory of raw tables.

Tables are written to a temporary warehouse and read back before they are returned.
"""

from pyspark.sql import DataFrame, SparkSession

from shopmart.operators import marts, reports
from shopmart.profiles import CLEAN, MINIMAL, Profile
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    MARTS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVENUE_DAILY,
    TOP_PRODUCTS,
    Entity,
    Table,
)
from shopmart.snapshot import Snapshot
from shopmart.sources.warehouse import Warehouse


def _materialize_staging(
    spark: SparkSession, data_dir: str, entity: Entity, profile: Profile
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_staging(entity, Snapshot(spark, data_dir, profile).staged(entity))
    return warehouse.read(entity.staging)


def _materialize_mart(
    spark: SparkSession, data_dir: str, table: Table, profile: Profile = CLEAN
) -> DataFrame:
    return Snapshot(spark, data_dir, profile).stored_marts(table)[0]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per order, keeping the first in load order."""
    return _materialize_staging(spark, data_dir, ORDERS, CLEAN)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per customer, with a full name."""
    return _materialize_staging(spark, data_dir, CUSTOMERS, CLEAN)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per product, with its margin."""
    return _materialize_staging(spark, data_dir, PRODUCTS, CLEAN)


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per payment attempt."""
    return _materialize_staging(spark, data_dir, PAYMENTS, CLEAN)


def stg_orders_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order, without trimming or defaults."""
    return _materialize_staging(spark, data_dir, ORDERS, MINIMAL)


def stg_customers_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per customer, without trimming or defaults."""
    return _materialize_staging(spark, data_dir, CUSTOMERS, MINIMAL)


def stg_products_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per product, without trimming or defaults."""
    return _materialize_staging(spark, data_dir, PRODUCTS, MINIMAL)


def stg_payments_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per payment attempt, without trimming or defaults."""
    return _materialize_staging(spark, data_dir, PAYMENTS, MINIMAL)


def revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged orders that count as revenue."""
    return Snapshot(spark, data_dir).sales().drop("shipping_address", "_loaded_at")


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders, denormalized with product and customer columns."""
    snapshot = Snapshot(spark, data_dir)
    return marts.enrich_orders(
        snapshot.staged(ORDERS), snapshot.staged(CUSTOMERS), snapshot.staged(PRODUCTS)
    )


def mart_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, quantity, revenue and average order value per day."""
    return _materialize_mart(spark, data_dir, REVENUE_DAILY)


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by revenue."""
    return _materialize_mart(spark, data_dir, TOP_PRODUCTS)


def mart_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's lifetime value, order counts and tenure."""
    return _materialize_mart(spark, data_dir, CUSTOMER_LTV)


def mart_revenue_daily_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue mart under the minimal profile."""
    return _materialize_mart(spark, data_dir, REVENUE_DAILY, MINIMAL)


def mart_top_products_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue under the minimal profile."""
    return _materialize_mart(spark, data_dir, TOP_PRODUCTS, MINIMAL)


def mart_customer_ltv_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime value mart under the minimal profile."""
    return _materialize_mart(spark, data_dir, CUSTOMER_LTV, MINIMAL)


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary KPIs."""
    return reports.compute_kpis(*Snapshot(spark, data_dir).stored_marts(*MARTS))


def report_recent_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 rows of the daily revenue mart."""
    return reports.recent_revenue(_materialize_mart(spark, data_dir, REVENUE_DAILY))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return reports.select_top_products(_materialize_mart(spark, data_dir, TOP_PRODUCTS))


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime value."""
    return reports.select_top_customers(
        _materialize_mart(spark, data_dir, CUSTOMER_LTV)
    )


def run_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-run digest: recent daily revenue, top products and top customers."""
    return reports.digest(*Snapshot(spark, data_dir).stored_marts(*MARTS))


def run_digest_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shorter end-of-run digest for the minimal profile."""
    snapshot = Snapshot(spark, data_dir, MINIMAL)
    return reports.digest(*snapshot.stored_marts(*MARTS), style=MINIMAL.digest)
