"""Test that live tables match batch results after each micro-batch, despite reordering or failures."""

import os
import random
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopmart.catalog import LIVE_TABLES
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVENUE_DAILY,
    TOP_PRODUCTS,
)
from shopmart.snapshot import Snapshot
from shopmart.sources import releases
from shopmart.sources.files import Location
from shopmart.sources.scratch import materialize
from shopmart.streaming.base import LiveTable, raw_stream
from shopmart.streaming.checks import LiveLoadChecks
from shopmart.streaming.ingest import watch_landing
from shopmart.streaming.marts import LiveCustomerLtv, LiveRevenueDaily, LiveTopProducts
from shopmart.streaming.payments import LivePaymentMatches
from shopmart.streaming.staging import LiveStagedOrders
from tests.awkward import generate_dirty_rows
from tests.support import (
    Stopped,
    write_landing_file,
    make_order,
    make_raw_df,
    raw_table,
    rows_moved,
    collect_sorted_rows,
    stop,
)


class RawStreamSource(Snapshot):
    """Streaming test source that appends to raw tables one Parquet file at a time."""

    def add(self, entity, *rows) -> None:
        folder = Path(str(self.folder(entity)))
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(raw_table(entity, rows), folder / f"{uuid4()}.parquet")

    def catch_up(self, table: LiveTable) -> None:
        streams = {
            entity: raw_stream(entity, self.folder(entity)) for entity in ENTITIES
        }
        table.start(streams).awaitTermination()

    def drain(self, table: LiveTable) -> list[tuple]:
        self.catch_up(table)
        return collect_sorted_rows(table.read())

    def crash(self, table: LiveTable, monkeypatch) -> None:
        """Fail a batch between table writes, before publishing, and before the checkpoint commit."""
        original_apply = table.apply

        def apply_and_fail(batch, batch_id):
            original_apply(batch, batch_id)
            raise Stopped

        def write_one_table_and_fail(_spark, write, table_names):
            write(next(iter(table_names)))
            raise Stopped

        failure_points = [
            (releases, "concurrently", write_one_table_and_fail),
            (Location, "replace_text", stop),
            (table, "apply", apply_and_fail),
        ]
        for failure_point in failure_points:
            with monkeypatch.context() as patch:
                patch.setattr(*failure_point)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    self.drain(table)


@pytest.fixture
def shop(spark, tmp_path) -> RawStreamSource:
    source = RawStreamSource(spark, str(tmp_path / "raw"))
    for entity in ENTITIES:
        source.add(entity)
    return source


def loaded_on(day: int, row: dict) -> dict:
    return row | {"_execution_date": date(2024, 3, day)}


@pytest.mark.parametrize(
    ("make_table", "batch_result"),
    [
        (lambda folder, _: LiveStagedOrders(folder), lambda shop: shop.staged(ORDERS)),
        (
            lambda folder, _: LiveRevenueDaily(folder),
            lambda shop: shop.mart(REVENUE_DAILY),
        ),
        (
            lambda folder, _: LiveCustomerLtv(folder),
            lambda shop: shop.mart(CUSTOMER_LTV),
        ),
        (
            lambda folder, shop: LiveTopProducts(folder, shop.staged(PRODUCTS)),
            lambda shop: shop.mart(TOP_PRODUCTS).drop("period_start", "period_end"),
        ),
    ],
    ids=["staged orders", "daily revenue", "lifetime value", "top products"],
)
def test_matches_batch_result_with_out_of_order_data_and_failures(
    shop, folder, monkeypatch, make_table, batch_result
):
    rows = generate_dirty_rows()
    shop.add(PRODUCTS, *rows[PRODUCTS])
    table = make_table(folder / "live", shop)
    for entity in (ORDERS, CUSTOMERS):
        random.Random(5).shuffle(rows[entity])
    for batch_index in range(3):
        for entity in (ORDERS, CUSTOMERS):
            shop.add(entity, *rows[entity][batch_index::3])
        if batch_index == 1:
            shop.crash(table, monkeypatch)
        assert shop.drain(table) == collect_sorted_rows(batch_result(shop))
    assert shop.drain(table) == collect_sorted_rows(batch_result(shop))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", sorted(set(LIVE_TABLES) - {"load_checks"}))
def test_micro_batch_cost_does_not_grow_with_history(spark, shop, folder, name):
    def add_history(ids: range) -> None:
        foreign_keys = [{"customer_id": str(n), "product_id": str(n)} for n in ids]
        shop.add(
            ORDERS,
            *(
                loaded_on(5, make_order(n, **keys))
                for n, keys in zip(ids, foreign_keys)
            ),
        )
        shop.add(CUSTOMERS, *(loaded_on(5, {"customer_id": str(n)}) for n in ids))
        shop.drain(table)

    def measure_batch_cost(order_id: int) -> int:
        """Count rows shuffled and written by a micro-batch that updates one order.

        Adds an earlier and a later duplicate so the order is replaced whether
        deduplication keeps the first or the last record.
        """
        shop.add(
            ORDERS,
            *(
                loaded_on(day, make_order(order_id, "50", customer_id="2"))
                for day in (1, 9)
            ),
        )
        with rows_moved(spark) as metrics:
            shop.catch_up(table)
        return metrics["shuffled"] + metrics["written"]

    shop.add(PRODUCTS, *({"product_id": str(n)} for n in range(4000)))
    table = LIVE_TABLES[name](folder / "live", shop)
    add_history(range(200))
    baseline_cost = measure_batch_cost(100)
    add_history(range(200, 4000))
    assert measure_batch_cost(101) <= 1.2 * baseline_cost + 5


def test_product_enters_top_n_when_ranked_product_loses_revenue(shop, folder):
    shop.add(PRODUCTS, *({"product_id": str(n)} for n in (1, 2, 3)))
    table = LiveTopProducts(
        folder / "live", materialize(shop.staged(PRODUCTS)), limit=2
    )
    shop.add(
        ORDERS, *(make_order(n, str(10 * n), product_id=str(n)) for n in (1, 2, 3))
    )
    shop.drain(table)
    shop.add(ORDERS, make_order(4, "-25", product_id="3"))
    assert [(row[0], row[-1]) for row in shop.drain(table)] == [(1, 2), (2, 1)]


def test_updates_retract_previous_versions_from_aggregates(shop, folder):
    table = LiveRevenueDaily(folder / "live", keep="last")
    initial_orders = [
        make_order(1),
        make_order(2, None),
        make_order(3, order_date="2024-02-01"),
        make_order(4, order_date=None),
    ]
    shop.add(ORDERS, *(loaded_on(2, row) for row in initial_orders))
    assert shop.drain(table) == [
        (None, 1, 1, "10.00", "10.00"),
        ("2024-02-01", 1, 1, "10.00", "10.00"),
        ("2024-03-01", 2, 2, "10.00", "5.00"),
    ]
    cancelled_order = make_order(1, order_status="CANCELLED")
    updated_order = make_order(3, "7", order_date=None)
    shop.add(
        ORDERS,
        loaded_on(3, cancelled_order),
        loaded_on(3, updated_order),
        loaded_on(1, make_order(4, "99")),
    )
    assert shop.drain(table) == [
        (None, 2, 2, "17.00", "8.50"),
        ("2024-03-01", 1, 1, None, None),
    ]


def test_payments_match_within_window_regardless_of_arrival_order(
    shop, folder, monkeypatch
):
    def make_payment(
        payment_id: int, order_id: int, payment_date: str, status: str = "COMPLETED"
    ) -> dict:
        values = (
            str(payment_id),
            str(order_id),
            "WALLET",
            "4.00",
            payment_date,
            status,
        )
        return loaded_on(5, dict(zip(PAYMENTS.delivered.names, values)))

    table = LivePaymentMatches(folder / "live")
    payment_dates = [
        "2024-02-29",
        "2024-03-01",
        "2024-03-08",
        "2024-03-09",
        "0001-01-01",
        None,
    ]
    shop.add(
        PAYMENTS,
        *(
            make_payment(payment_id, 1, day)
            for payment_id, day in enumerate(payment_dates)
        ),
    )
    shop.add(PAYMENTS, make_payment(20, 2, "2024-03-08"))
    orders = [make_order(2), make_order(3), make_order(4, order_date="1970-01-01")]
    shop.add(ORDERS, *(loaded_on(8, row) for row in orders))
    assert shop.drain(table) == [
        (2, "2024-03-01", 1, "4.00", "2024-03-08", "matched"),
        (3, "2024-03-01", 0, "0.00", None, "open"),
        (4, "1970-01-01", 0, "0.00", None, "overdue"),
    ]

    shop.add(ORDERS, make_order(1), make_order(4, order_status="PENDING"))
    shop.crash(table, monkeypatch)
    shop.drain(table)
    shop.add(PAYMENTS, loaded_on(4, make_payment(20, 2, "2024-03-08", "PENDING")))
    shop.add(ORDERS, loaded_on(9, make_order(None)))
    assert shop.drain(table) == [
        (1, "2024-03-01", 2, "8.00", "2024-03-01", "matched"),
        (2, "2024-03-01", 0, "0.00", None, "overdue"),
        (3, "2024-03-01", 0, "0.00", None, "overdue"),
    ]


def test_load_checks_update_as_rows_arrive(shop, folder, monkeypatch):
    table = LiveLoadChecks(folder / "live")
    shop.add(ORDERS, make_order(1), make_order("", order_date="2000-01-01"))
    assert shop.drain(table) == [("2024-03-01", 2, 0, 0, 1, True)]
    invalid_date_orders = [
        make_order(2, order_date=day) for day in ("1999-12-31", "2024-03-02", "tbd")
    ]
    shop.add(
        ORDERS, make_order(None), *invalid_date_orders, loaded_on(2, make_order(3))
    )
    shop.crash(table, monkeypatch)
    assert shop.drain(table) == [
        ("2024-03-01", 6, 1, 3, 1, False),
        ("2024-03-02", 1, 0, 0, 1, True),
    ]


def test_landing_files_are_ingested_exactly_once_and_feed_live_mart(
    spark, landing, warehouse, folder
):
    def run_ingestion() -> list[tuple]:
        watch_landing(landing, warehouse).awaitTermination()
        return collect_sorted_rows(warehouse.read(ORDERS.raw), "order_id", "_row_seq")

    assert run_ingestion() == []
    streams = {ORDERS: raw_stream(ORDERS, warehouse.raw_table(ORDERS).folder)}

    header = "order_id,order_status"
    write_landing_file(landing, "orders_2024-03-01.csv", header, "1,PAID", "2,PAID")
    write_landing_file(landing, "orders_2024-03-01.csv.tmp", header, "8,PAID")
    write_landing_file(landing, "orders_2024-03-01_9.csv", "order_id,channel", "9,web")
    # Simulate an earlier attempt that failed after writing the file's first record.
    warehouse.raw_table(ORDERS).append(
        make_raw_df(spark, ORDERS, [make_order(1, order_date=None)])
    )
    assert run_ingestion() == [("1", 1), ("2", 2)]

    write_landing_file(landing, "orders_2024-03-01_1.csv", header, "3,PAID")
    assert run_ingestion() == run_ingestion() == [("1", 1), ("2", 2), ("3", 1)]
    assert warehouse.quarantine(ORDERS).read().count() == 2

    revenue_daily = LiveRevenueDaily(folder / "live")
    revenue_daily.start(streams).awaitTermination()
    assert collect_sorted_rows(revenue_daily.read(), "order_date", "total_orders") == [
        (None, 3)
    ]


def test_ingestion_skips_unrelated_files_and_subfolders_but_loads_old_files(
    folder, warehouse
):
    landing = folder / "new deliveries"
    for subfolder in (
        "archive",
        "orders/execution_date=2024-03-01",
        "products/shelf=1",
    ):
        (landing / subfolder).make_folder()
        write_landing_file(
            landing / subfolder, "orders_2024-03-09.csv", "order_id", "9"
        )
    for file_name in ("export 06:00.csv", "[draft].csv", "orders_2024-03-02.csv"):
        write_landing_file(landing, file_name, "order_id", "2")
    watch_landing(landing, warehouse).awaitTermination()

    write_landing_file(landing, "orders_2024-03-01.csv", "order_id", "1")
    os.utime(str(landing / "orders_2024-03-01.csv"), (1, 1))
    watch_landing(landing, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read(ORDERS.raw), "order_id") == [
        ("1",),
        ("2",),
    ]


def drain_without_a_state_store(shop: RawStreamSource, table: LiveTable) -> list[tuple]:
    rows = shop.drain(table)
    assert not (table.folder / "checkpoint" / "state").exists()
    return rows


def test_earlier_non_revenue_duplicate_removes_order_from_payment_matches(shop, folder):
    table = LivePaymentMatches(folder / "live")
    shop.add(ORDERS, *(loaded_on(2, make_order(order_id)) for order_id in (1, 2)))
    shop.catch_up(table)
    pending_orders = [
        make_order(order_id, order_status="PENDING") for order_id in (1, 2)
    ]
    shop.add(ORDERS, loaded_on(1, pending_orders[0]), loaded_on(3, pending_orders[1]))
    assert drain_without_a_state_store(shop, table) == [
        (2, "2024-03-01", 0, "0.00", None, "open")
    ]


def test_rejects_checkpoint_with_state_store(shop, folder):
    (folder / "live" / "checkpoint" / "state").make_folder()
    with pytest.raises(RuntimeError, match="use a new folder"):
        shop.catch_up(LivePaymentMatches(folder / "live"))


def test_order_and_customer_with_same_id_are_deduplicated_separately(shop, folder):
    table = LiveCustomerLtv(folder / "live")
    for _ in range(2):
        shop.add(ORDERS, make_order(1))
        shop.add(CUSTOMERS, {"customer_id": "1"})
        assert [row[5:8] for row in drain_without_a_state_store(shop, table)] == [
            (1, 1, "10.00")
        ]


def test_staged_orders_use_output_table_as_deduplication_state(shop, folder):
    table = LiveStagedOrders(folder / "live")
    shop.add(ORDERS, *(loaded_on(2, make_order(order_id)) for order_id in (1, 2)))
    shop.catch_up(table)
    shop.add(ORDERS, loaded_on(1, make_order(1, "7")), loaded_on(3, make_order(2, "8")))
    assert drain_without_a_state_store(shop, table) == collect_sorted_rows(
        shop.staged(ORDERS)
    )
    assert list(table.tables.release().live) == [ORDERS.staging.name]
