"""Data quality checks and audits over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shopmart.functions.frames import union_by_name
from shopmart.quality import checks
from shopmart.schemas import CUSTOMERS, ENTITIES, MARTS, ORDERS, PAYMENTS, PRODUCTS
from shopmart.snapshot import Snapshot


def dq_raw_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw layer checks: non-empty tables, non-null order keys and order dates in range."""
    snapshot = Snapshot(spark, data_dir)
    return checks.raw_suite(snapshot.raw_layer(), latest=snapshot.run_date())


def dq_mart_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart checks: non-negative amounts, unique dates, products present and freshness."""
    snapshot = Snapshot(spark, data_dir)
    return checks.mart_suite(*snapshot.stored_marts(*MARTS), snapshot.run_date())
