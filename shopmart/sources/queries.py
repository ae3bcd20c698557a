"""Export queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import day
from shopmart.functions.frames import union_by_name
from shopmart.schemas import ENTITIES, ORDERS, Entity
from shopmart.session import run_concurrently
from shopmart.snapshot import Snapshot
from shopmart.sources.csv_batches import read_batches, write_batches
from shopmart.sources.scratch import Scratch, materialize


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four raw tables as daily CSV batches and read the orders back."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = Scratch(spark, "csv")
    run_concurrently(
        spark,
        lambda entity: write_batches(snapshot.raw(entity), entity, output_dir),
        ENTITIES,
    )
    return read_batches(ORDERS, output_dir)
