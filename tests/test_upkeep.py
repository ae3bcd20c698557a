"""Tests for incremental loads, repairs, previews and erasures.

Partial updates must match a full rebuild. All customer data and landing files are synthetic.
"""

import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopmart.functions.dates import utc_now
from shopmart.operators.reports import union_marts
from shopmart.plans import erasure, repair
from shopmart.plans.incremental import apply_increment, init_running_totals
from shopmart.plans.ingest import load_files, load_rows
from shopmart.plans.preview import preview_load
from shopmart.plans.transform import build_marts, build_staging
from shopmart.profiles import CLEAN, MINIMAL
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    MARTS,
    ORDERS,
    PRODUCTS,
    TOP_PRODUCTS,
)
from shopmart.snapshot import Snapshot
from shopmart.sources.landing import list_landing_files
from shopmart.sources.partitions import PartitionedTable
from shopmart.sources.scratch import materialize
from shopmart.sources.warehouse import OutOfSyncError, Warehouse
from tests.support import (
    Stopped,
    data_files,
    write_landing_file,
    executed_plans,
    make_order,
    make_raw_df,
    rows_moved,
    collect_sorted_rows,
    stop,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
HEADER = "order_id,customer_id,product_id,total_amount,order_date,order_status"


def load(warehouse, entity, execution_date: date, *rows: dict) -> None:
    dated_rows = [row | {"_execution_date": execution_date} for row in rows]
    load_rows(make_raw_df(warehouse.spark, entity, dated_rows), entity, warehouse)


def build_latest_marts(warehouse, profile=CLEAN) -> None:
    warehouse.create_tables()
    build_staging(warehouse, profile)
    build_marts(warehouse, warehouse.latest_load(), profile)


def assert_matches_full_rebuild(warehouse, profile=CLEAN) -> None:
    snapshot = Snapshot(warehouse.spark, str(warehouse.location / "raw"), profile)
    for entity in (ORDERS, CUSTOMERS, PRODUCTS):
        assert collect_sorted_rows(warehouse.staged(entity)) == collect_sorted_rows(
            snapshot.staged(entity)
        )
    for mart in MARTS:
        assert collect_sorted_rows(
            warehouse.read(mart).drop("_updated_at")
        ) == collect_sorted_rows(snapshot.mart(mart))


def test_incremental_load_preserves_profile_and_catches_up_missed_runs(warehouse):
    load(warehouse, PRODUCTS, JANUARY, *({"product_id": str(n)} for n in range(30)))
    load(
        warehouse,
        ORDERS,
        JANUARY,
        *(make_order(n, str(n), product_id=str(n)) for n in range(30)),
    )
    build_latest_marts(warehouse, MINIMAL)
    top_product_refund = make_order(41, "-99", product_id="29")
    load(
        warehouse,
        ORDERS,
        FEBRUARY,
        make_order(40, order_status="PAID"),
        top_product_refund,
    )
    load(
        warehouse,
        ORDERS,
        MARCH,
        make_order(42, order_status=" SHIPPED"),
        make_order(43, None),
    )
    with pytest.raises(OutOfSyncError, match="up to 2024-01-01"):
        apply_increment(warehouse, FEBRUARY)
    apply_increment(warehouse)
    load(warehouse, CUSTOMERS, FEBRUARY, {"customer_id": "1", "email": " A "})
    apply_increment(warehouse)
    assert warehouse.read(TOP_PRODUCTS).count() == 20
    assert_matches_full_rebuild(warehouse, MINIMAL)


def test_incremental_load_repairs_reloaded_date_and_rejects_out_of_sync_marts(
    warehouse,
):
    load(warehouse, CUSTOMERS, JANUARY, {"customer_id": "1"})
    load(warehouse, ORDERS, FEBRUARY, make_order(1), make_order(2))
    build_latest_marts(warehouse)
    load(warehouse, ORDERS, FEBRUARY, make_order(2, "5"))
    load(warehouse, ORDERS, MARCH, make_order(1, "7"))
    apply_increment(warehouse)
    load(warehouse, ORDERS, APRIL, make_order(3))
    apply_increment(warehouse)
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER_LTV), "total_orders", "lifetime_value"
    ) == [(3, "22.00")]

    build_staging(warehouse, MINIMAL, [ORDERS])
    with pytest.raises(OutOfSyncError, match="run a transform"):
        apply_increment(warehouse)


@pytest.mark.usefixtures("without_broadcasts")
def test_incremental_load_prunes_partitions_and_limits_shuffles_and_writes(
    spark, warehouse
):
    load(warehouse, CUSTOMERS, JANUARY, *({"customer_id": str(n)} for n in range(5000)))
    load(
        warehouse,
        ORDERS,
        JANUARY,
        *(make_order(n, customer_id=str(n)) for n in range(5000)),
    )
    build_latest_marts(warehouse)
    init_running_totals(warehouse)
    load(warehouse, ORDERS, MARCH, make_order(4999, "99"), make_order(5000))
    with rows_moved(spark) as metrics, executed_plans(spark) as plans:
        apply_increment(warehouse)
    assert metrics["shuffled"] + metrics["written"] < 200
    assert re.search(
        r"PartitionFilters: .*_load_month#\d+ >= 2024-01-01", "".join(plans)
    )
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER_LTV).filter("total_orders > 1"), "customer_id"
    ) == [(1,)]


@pytest.fixture
def redelivered(landing, warehouse) -> Warehouse:
    """Return a warehouse with redelivered February files waiting to be loaded.

    Once loaded, order 1 keeps its January version, 2 is updated, 3 is deleted, 4 falls back to its
    March version, and 5 moves from the March load to the February load.
    """
    load(warehouse, CUSTOMERS, JANUARY, *({"customer_id": str(n)} for n in (1, 2, 3)))
    load(warehouse, CUSTOMERS, FEBRUARY, {"customer_id": "4"})
    load(warehouse, PRODUCTS, JANUARY, {"product_id": "1"})
    load(
        warehouse,
        ORDERS,
        JANUARY,
        make_order(1, customer_id="4", order_date="2024-01-01"),
    )
    undated_order = make_order(3, customer_id="2", order_date=None)
    load(warehouse, ORDERS, FEBRUARY, make_order(2), undated_order, make_order(4))
    load(warehouse, ORDERS, MARCH, make_order(4, "1"), make_order(5))
    build_latest_marts(warehouse)
    rows = [(1, 1, 99), (2, 1, 12), (5, 1, 10), (6, 3, 3)]
    csv_lines = [
        f"{order_id},{customer_id},1,{total},2024-03-01, completed"
        for order_id, customer_id, total in rows
    ]
    write_landing_file(landing, "orders_2024-02-01.csv", HEADER, *csv_lines)
    write_landing_file(landing, "customers_2024-02-01.csv", "customer_id")
    write_landing_file(landing, "orders_2024-04-01.csv", HEADER, "7", ",1")
    return warehouse


def test_preview_lists_changes_without_applying_them(redelivered, landing, folder):
    files_before = data_files(folder)
    assert collect_sorted_rows(preview_load(landing, redelivered)) == [
        ("stg_customers", 4, "deleted", "", "2024-02-01", None),
        ("stg_orders", 2, "updated", "total_amount", "2024-02-01", "2024-02-01"),
        ("stg_orders", 3, "deleted", "", "2024-02-01", None),
        ("stg_orders", 4, "updated", "total_amount", "2024-02-01", "2024-03-01"),
        ("stg_orders", 6, "inserted", "", None, "2024-02-01"),
        ("stg_orders", 7, "inserted", "", None, "2024-04-01"),
    ]
    assert data_files(folder) == files_before


def test_repair_recovers_from_interruption_after_each_layer(
    redelivered, landing, monkeypatch
):
    marts_before_df = materialize(union_marts(*redelivered.read_marts()))
    january_partition = redelivered.staging_table(ORDERS).partition(JANUARY)
    files_before = data_files(january_partition)
    for target, attr_name in [
        (repair, "_restage"),
        (Warehouse, "publish"),
        (Warehouse, "mark_repaired"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(target, attr_name, stop)
            repair.load_redeliveries(landing, redelivered)
    repair.repair(redelivered)

    assert collect_sorted_rows(
        repair.diff_marts(marts_before_df, union_marts(*redelivered.read_marts()))
    ) == [
        ("mart_customer_ltv", "1", 3, 3, "23.00", "30.00", "updated"),
        ("mart_customer_ltv", "2", None, None, None, "10.00", "deleted"),
        ("mart_customer_ltv", "3", 1, 1, "3.00", None, "inserted"),
        ("mart_customer_ltv", "4", None, None, None, "10.00", "deleted"),
        ("mart_revenue_daily", "2024-01-01", 1, 1, "10.00", "10.00", "unchanged"),
        ("mart_revenue_daily", "2024-03-01", 4, 4, "26.00", "30.00", "updated"),
        ("mart_revenue_daily", "none", None, None, None, "10.00", "deleted"),
        ("mart_top_products", "1", 5, 5, "36.00", "50.00", "updated"),
    ]
    assert_matches_full_rebuild(redelivered)
    assert data_files(january_partition) == files_before
    assert not redelivered.reloaded_dates(ORDERS)


def test_erasure_purges_pii_and_reload_does_not_restore_it(
    spark, landing, warehouse, monkeypatch
):
    def read_warehouse_text() -> str:
        files = Path(str(warehouse.location)).rglob("part-*.parquet")
        return str([pq.ParquetFile(file).read().to_pylist() for file in files]).lower()

    customers = [
        "007,Gone,Gone,gone@example.org,FR",
        "7.0,Gone,Again,,DE",
        "8,Stays,Here,,FR",
    ]
    header = "customer_id,first_name,last_name,email,country"
    write_landing_file(landing, "customers_2024-01-01.csv", header, *customers)
    write_landing_file(
        landing,
        "customers_2024-01-02.csv",
        "nickname,customer_id",
        "Gone, 7",
        "Aside,8",
    )
    orders = ["1,7,1,10,2024-01-01,PAID,Gone St", "2,8,1,10,2024-01-01,PAID,Main St"]
    write_landing_file(
        landing, "orders_2024-01-01.csv", f"{HEADER},shipping_address", *orders
    )
    load_files(list_landing_files(landing), warehouse)
    for _ in range(2):
        build_latest_marts(warehouse)
    mart_rows_before = collect_sorted_rows(union_marts(*warehouse.read_marts()))
    ids_to_erase_df = spark.range(7, 8).toDF("customer_id")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "_write", stop)
        erasure.erase_customers(ids_to_erase_df, warehouse)
    erasure.erase_customers(ids_to_erase_df, warehouse)
    assert "gone" not in read_warehouse_text()
    assert all(
        value in read_warehouse_text() for value in ("stays here", "aside", "main st")
    )
    assert collect_sorted_rows(union_marts(*warehouse.read_marts())) == mart_rows_before
    assert_matches_full_rebuild(warehouse)

    tomorrow = utc_now().date() + timedelta(days=1)
    write_landing_file(
        landing, f"customers_{tomorrow}.csv", "customer_id,first_name", "7,Returned"
    )
    load_files(list_landing_files(landing), warehouse)
    assert "gone" not in read_warehouse_text()
    assert "returned" in read_warehouse_text()
