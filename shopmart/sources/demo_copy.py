"""Generate a synthetic copy of a shop's data for demos and testing, preserving only its keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and

from shopmart.functions.dates import utc_now
from shopmart.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from shopmart.snapshot import Snapshot
from shopmart.sources import synthetic
from shopmart.sources.landing import validate_folder
from shopmart.sources.scratch import Scratch


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic customer for each staged customer ID."""
    snapshot = Snapshot(spark, data_dir)
    return synthetic.customers(snapshot.staged(CUSTOMERS), snapshot.run_date())


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic product for each staged product ID."""
    return synthetic.products(Snapshot(spark, data_dir).staged(PRODUCTS))


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic order per staged order ID, referencing staged customers and products."""
    snapshot = Snapshot(spark, data_dir)
    staged_dfs = [snapshot.staged(entity) for entity in (ORDERS, CUSTOMERS, PRODUCTS)]
    return synthetic.orders(*staged_dfs, snapshot.run_date())


def generate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic payment for each staged order."""
    snapshot = Snapshot(spark, data_dir)
    return synthetic.payments(snapshot.staged(ORDERS), snapshot.run_date())


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all synthetic tables as landing files and return a validation summary per entity."""
    generators = {
        ORDERS: generate_orders,
        CUSTOMERS: generate_customers,
        PRODUCTS: generate_products,
        PAYMENTS: generate_payments,
    }
    tables = {
        entity: generate(spark, data_dir) for entity, generate in generators.items()
    }
    landing_dir = Scratch(spark, "landing")
    run_date = Snapshot(spark, data_dir).run_date()
    synthetic.write_landing_files(tables, run_date or utc_now().date(), landing_dir)
    return (
        validate_folder(landing_dir)
        .groupBy("entity")
        .agg(F.sum("records").alias("records"), bool_and("is_valid").alias("is_valid"))
    )
