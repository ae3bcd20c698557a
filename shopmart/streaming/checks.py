"""Streaming data quality checks for raw orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import BooleanType

from shopmart.functions.dates import day
from shopmart.functions.parsing import iso_date
from shopmart.quality.checks import EARLIEST_ORDER_DATE, is_bad_order_date
from shopmart.schemas import DATE, INTEGER, ORDERS, columns
from shopmart.streaming.base import MicroBatch, LiveTable, RawStreams

LOAD_CHECKS_SCHEMA = columns(
    execution_date=DATE,
    row_count=INTEGER,
    null_keys=INTEGER,
    bad_dates=INTEGER,
    late_rows=INTEGER,
    passed=BooleanType(),
)


class LiveLoadChecks(LiveTable):
    """Order quality check results per execution date. A failed check does not stop the stream."""

    # The state is only one row per execution date, so every batch can write it in full.
    output_mode = "complete"

    def updates(self, raw_streams: RawStreams) -> DataFrame:
        execution_date = col("_execution_date")
        has_bad_date = is_bad_order_date(day(EARLIEST_ORDER_DATE), execution_date)
        is_late = ~has_bad_date & (iso_date(col("order_date")) < execution_date)
        return (
            raw_streams[ORDERS]
            .groupBy(execution_date.alias("execution_date"))
            .agg(
                count("*").alias("row_count"),
                count_if(col("order_id").isNull()).alias("null_keys"),
                count_if(has_bad_date).alias("bad_dates"),
                count_if(is_late).alias("late_rows"),
            )
            .withColumn("passed", col("null_keys") + col("bad_dates") == 0)
        )

    def changes(self, batch: MicroBatch) -> dict[str, DataFrame]:
        return {"load_checks": batch.rows}

    def read(self) -> DataFrame:
        return self.tables.read("load_checks", LOAD_CHECKS_SCHEMA)
