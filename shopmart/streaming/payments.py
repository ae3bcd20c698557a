"""Match the order and payment streams to flag sales that are not paid on time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    datediff,
    inline,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType

from shopmart.analytics.payments import has_status
from shopmart.functions.dates import day
from shopmart.functions.frames import union_by_name
from shopmart.functions.money import sum_or_zero
from shopmart.operators.marts import revenue_orders
from shopmart.schemas import (
    DATE,
    INTEGER,
    LOAD_ORDER,
    MONEY_TOTAL,
    ORDERS,
    PAYMENTS,
    columns,
    extend_schema,
)
from shopmart.sources.files import Location
from shopmart.sources.releases import Change, Patch
from shopmart.streaming.base import MicroBatch, RawStreams
from shopmart.streaming.versions import DeduplicatedTable, build_feed, filter_by_feed

# An event is either an order's sale or the daily total of its completed payments.
EVENT_SCHEMA = columns(
    is_sale=BooleanType(), day=DATE, count=INTEGER, amount=MONEY_TOTAL
)
MATCHES_SCHEMA = columns(
    order_id=INTEGER,
    order_date=DATE,
    payments=INTEGER,
    paid=MONEY_TOTAL,
    first_payment_date=DATE,
)
MATCH_STATE_SCHEMA = extend_schema(MATCHES_SCHEMA, events=ArrayType(EVENT_SCHEMA))
WATERMARK_SCHEMA = columns(_execution_date=DATE)


class LivePaymentMatches(DeduplicatedTable):
    """Match each dated sale to its completed payments from the order date to `days` days later.

    Each order ID has one state row holding its events, whichever stream arrives first. A batch
    rematches only the orders it references. An unpaid sale is classified as 'open' or 'overdue'
    at read time, so advancing the watermark does not rewrite any order state.
    """

    def __init__(self, folder: Location, days: int = 7):
        super().__init__(folder)
        self.days = days

    def feeds(self, raw: RawStreams) -> dict[str, DataFrame]:
        load_day = unix_date("_execution_date").cast("long").alias("load_day")
        payment_cols = ("order_id", "payment_amount", "payment_date", "payment_status")
        return {
            "orders": build_feed(raw, ORDERS, "order_date", "order_status"),
            "payments": build_feed(raw, PAYMENTS, *payment_cols),
            # Duplicate and null-key orders also advance the watermark, so load dates get their own feed.
            "loads": raw[ORDERS].select(load_day, *LOAD_ORDER),
        }

    def effects(self, batch: MicroBatch) -> dict[str, Change]:
        events = batch.keep(_extract_events(batch.rows))
        order_ids = events.select("order_id")
        stored_events = batch.stored("ledger", MATCH_STATE_SCHEMA, order_ids).select(
            "order_id", inline("events")
        )
        load_dates = union_by_name(
            [
                batch.stored("clock", WATERMARK_SCHEMA),
                filter_by_feed(batch.rows, "loads"),
            ]
        )
        return {
            "ledger": Patch(
                None, self._matched(union_by_name([stored_events, events]))
            ),
            "clock": load_dates.agg(F.max("_execution_date")).toDF(
                *WATERMARK_SCHEMA.names
            ),
        }

    def read(self) -> DataFrame:
        release = self.tables.release()
        watermark = self.tables.read("clock", WATERMARK_SCHEMA, release=release).first()
        is_overdue = datediff(day(watermark and watermark[0]), "order_date") > self.days
        is_paid = col("payments") > 0
        state = when(is_paid, "matched").when(is_overdue, "overdue").otherwise("open")
        sales = self.tables.read("ledger", MATCHES_SCHEMA, release=release).dropna(
            subset="order_date"
        )
        return sales.withColumn("state", state)

    def _matched(self, events: DataFrame) -> DataFrame:
        def is_on_time_payment(event: Column) -> Column:
            return ~event["is_sale"] & datediff(event["day"], "order_date").between(
                0, self.days
            )

        def sum_matches(field: str) -> Column:
            values = col("matches")[field]
            data_type = EVENT_SCHEMA[field].dataType
            return aggregate(
                values, lit(0).cast(data_type), lambda acc, x: (acc + x).cast(data_type)
            )

        # An order whose events are all retracted keeps an empty row to supersede its previous state.
        is_active = col("count") > 0
        order_date = F.max(when(is_active & col("is_sale"), col("day"))).alias(
            "order_date"
        )
        # Pre-aggregate by day to keep the event array small even for orders with many payments.
        return (
            events.groupBy("order_id", "is_sale", "day")
            .agg(F.sum("count").alias("count"), sum_or_zero("amount").alias("amount"))
            .groupBy("order_id")
            .agg(
                order_date,
                collect_list(when(is_active, struct(*EVENT_SCHEMA.names))).alias(
                    "events"
                ),
            )
            .withColumn("matches", F.filter("events", is_on_time_payment))
            .withColumns(
                {"payments": sum_matches("count"), "paid": sum_matches("amount")}
            )
            .withColumn("first_payment_date", array_min("matches.day"))
            .select(MATCH_STATE_SCHEMA.names)
        )


def _extract_events(changes: DataFrame) -> DataFrame:
    """Return signed events for the dated sales and completed payments being added or retracted."""
    sales = revenue_orders(filter_by_feed(changes, "orders")).selectExpr(
        "order_id", "true AS is_sale", "order_date AS day", "_sign AS count"
    )
    completed = filter_by_feed(changes, "payments").filter(has_status("COMPLETED"))
    payments = completed.selectExpr(
        "order_id",
        "false AS is_sale",
        "payment_date AS day",
        "_sign AS count",
        "_sign * payment_amount AS amount",
    )
    return union_by_name([sales, payments]).dropna(subset=["order_id", "day"])
