"""Tests for batch jobs from landing files to marts, including reruns and failure recovery."""

import json
from datetime import date

import pytest

from shopmart.plans import incremental, ingest, runs
from shopmart.plans import backfill as backfill_job
from shopmart.plans.dashboard import export_dashboard
from shopmart.plans.transform import control_totals, transform
from shopmart.quality.checks import QualityError
from shopmart.schemas import CUSTOMER_LTV, CUSTOMERS, ORDERS, PRODUCTS, REVENUE_DAILY
from shopmart.sources.landing import list_landing_files
from shopmart.sources.warehouse import MissingTableError
from tests.support import (
    Stopped,
    data_files,
    write_landing_file,
    make_order,
    make_raw_df,
    collect_sorted_rows,
)

HEADER = "order_id,total_amount,order_date,order_status"
FIRST, SECOND, THIRD, FOURTH = (date(2024, 3, day) for day in (1, 2, 3, 4))


def load(warehouse, entity, *rows) -> None:
    ingest.load_rows(make_raw_df(warehouse.spark, entity, rows), entity, warehouse)


def write_orders_file(landing, day: date, *order_ids: int) -> None:
    write_landing_file(
        landing,
        f"orders_{day}.csv",
        HEADER,
        *(f"{order_id},10,{day},PAID" for order_id in order_ids),
    )


def daily_order_counts(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.read(REVENUE_DAILY), "order_date", "total_orders"
    )


def test_load_files_overwrites_only_matching_date_partitions(landing, warehouse):
    days = (FIRST, SECOND, THIRD, FOURTH)
    load(
        warehouse,
        ORDERS,
        *(make_order("old", _execution_date=day, _row_seq=1) for day in days),
    )
    write_landing_file(landing, "orders_2024-03-02_1.csv", HEADER, "a", "b")
    write_landing_file(landing, "orders_2024-03-02_2.csv", HEADER, "c")
    write_landing_file(landing, "orders_2024-03-03.csv", HEADER)
    write_landing_file(landing, "orders_2024-03-04.csv", "order_id,channel", "d,web")
    write_landing_file(
        landing, "orders_2024-03-04_1.csv", "order_id,order_id", "", '"e\r\n", f\r'
    )
    first_partition = warehouse.raw_table(ORDERS).folder / f"_execution_date={FIRST}"
    original_files = data_files(first_partition)

    for _ in range(2):
        ingest.load_files(list_landing_files(landing), warehouse)
        assert collect_sorted_rows(
            warehouse.read(ORDERS.raw), "_source_file", "_row_seq", "order_id"
        ) == [
            ("orders_2024-03-01.csv", 1, "old"),
            ("orders_2024-03-02_1.csv", 1, "a"),
            ("orders_2024-03-02_1.csv", 2, "b"),
            ("orders_2024-03-02_2.csv", 1, "c"),
            ("orders_2024-03-04.csv", 1, "old"),
        ]
    assert data_files(first_partition) == original_files
    unknown_column_error = ("orders", "2024-03-04", "unknown_column", "channel")
    repeated_column_error = ("orders", "2024-03-04", "repeated_column", "order_id")
    assert collect_sorted_rows(ingest.refused_records(warehouse)) == [
        ("orders_2024-03-04.csv", 0, *unknown_column_error, "order_id,channel"),
        ("orders_2024-03-04.csv", 1, *unknown_column_error, "d,web"),
        ("orders_2024-03-04_1.csv", 0, *repeated_column_error, "order_id,order_id"),
        ("orders_2024-03-04_1.csv", 1, *repeated_column_error, '"e\r\n", f'),
    ]
    assert len(landing.file_names()) == 5


def test_load_rows_allows_missing_columns_rejects_unknown_and_ignores_empty_input(
    spark, warehouse
):
    orders_df = make_raw_df(spark, ORDERS, [make_order(1)])
    ingest.load_rows(orders_df.drop("total_amount", "_loaded_at"), ORDERS, warehouse)
    load(warehouse, ORDERS)
    assert collect_sorted_rows(
        warehouse.read(ORDERS.raw), "order_id", "total_amount"
    ) == [("1", None)]
    with pytest.raises(ValueError, match="channel"):
        ingest.load_rows(
            orders_df.withColumnRenamed("quantity", "channel"), ORDERS, warehouse
        )


def test_ingest_day_loads_single_date_and_returns_summary(landing, warehouse, caplog):
    write_landing_file(
        landing, "orders_2024-03-01_1.csv", ",".join(ORDERS.delivered.names)
    )
    write_landing_file(landing, "orders_2024-03-01_2.csv", "order_id,channel", "9,web")
    write_orders_file(landing, FIRST, 1, 1)
    write_orders_file(landing, SECOND, 2)
    assert collect_sorted_rows(ingest.ingest_day(FIRST, landing, warehouse)) == [
        ("customers", "2024-03-01", 0, 0, 0, 0, 0, False),
        ("orders", "2024-03-01", 3, 2, 1, 2, 2, True),
        ("payments", "2024-03-01", 0, 0, 0, 0, 0, False),
        ("products", "2024-03-01", 0, 0, 0, 0, 0, False),
    ]
    assert "orders_2024-03-01_2.csv is refused" in caplog.text
    assert "count_check on raw_payments failed" in caplog.text


def test_daily_run_transforms_only_after_successful_ingest(landing, warehouse):
    write_orders_file(landing, FIRST, 1, 2)
    with pytest.raises(QualityError):
        runs.run_daily(FIRST, landing, warehouse, strict=True)
    assert daily_order_counts(warehouse) == []
    runs.run_daily(FIRST, landing, warehouse)
    assert daily_order_counts(warehouse) == [("2024-03-01", 2)]


def test_transform_fully_refreshes_marts_with_shared_timestamp(warehouse):
    load(warehouse, ORDERS, make_order(1))
    load(warehouse, CUSTOMERS, {"customer_id": "1"})
    load(warehouse, PRODUCTS, {"product_id": "1"})
    assert all(check.passed for check in transform(warehouse))
    assert len({mart_df.first()._updated_at for mart_df in warehouse.read_marts()}) == 1

    warehouse.raw_table(ORDERS).clear([FIRST])
    transform(warehouse)
    non_empty_tables = collect_sorted_rows(
        control_totals(warehouse).filter("row_count > 0"), "table_name"
    )
    assert non_empty_tables == [
        ("raw_customers",),
        ("raw_products",),
        ("stg_customers",),
        ("stg_products",),
    ]


def test_backfill_resumes_and_reloads_only_missing_or_changed_dates(landing, warehouse):
    for day in (FIRST, SECOND, THIRD):
        write_orders_file(landing, day, day.day)

    def run_backfill(fail_after: str | None = None) -> list[str]:
        steps = []

        def record_step(step: str) -> None:
            steps.append(step)
            if step == fail_after:
                raise Stopped(steps)

        backfill_job.backfill(FIRST, SECOND, landing, warehouse, 1, record_step)
        return steps

    with pytest.raises(Stopped):
        run_backfill(fail_after="load")
    assert warehouse.read(ORDERS.raw).count() == 1
    with pytest.raises(Stopped, match=r"\['load', 'staging'\]"):
        run_backfill(fail_after="staging")
    assert daily_order_counts(warehouse) == []

    write_orders_file(landing, FIRST, 1, 11)
    assert run_backfill() == ["load", "staging", "marts"]
    assert daily_order_counts(warehouse) == [("2024-03-01", 2), ("2024-03-02", 1)]


def test_backfill_detects_removed_file_and_external_load(landing, warehouse):
    def backfill_and_collect_ids() -> list[tuple]:
        backfill_job.backfill(FIRST, FIRST, landing, warehouse)
        return collect_sorted_rows(warehouse.read(ORDERS.raw), "order_id")

    write_orders_file(landing, FIRST, 1)
    assert backfill_and_collect_ids() == [("1",)]
    write_landing_file(landing, "orders_2024-03-01_2.csv", HEADER, "2")
    assert backfill_and_collect_ids() == [("1",), ("2",)]
    (landing / "orders_2024-03-01_2.csv").rename(landing / "withdrawn")
    assert backfill_and_collect_ids() == [("1",)]
    load(warehouse, ORDERS, make_order(9))
    assert backfill_and_collect_ids() == [("1",)]


def test_incremental_load_matches_full_refresh_after_interruption_and_rerun(warehouse):
    initial_orders = [
        make_order(1),
        make_order(2, customer_id="2"),
        make_order(3, order_status="PENDING"),
    ]
    load(
        warehouse,
        ORDERS,
        *initial_orders,
        make_order(4, customer_id="3", order_date="2024-01-01"),
    )
    load(warehouse, CUSTOMERS, {"customer_id": "1"}, {"customer_id": "3"})
    transform(warehouse)
    initial_updated_at = warehouse.read(REVENUE_DAILY).first()._updated_at

    incoming_orders = [make_order(3), make_order(5), make_order(6, order_date=None)]
    load(
        warehouse,
        ORDERS,
        *(row | {"_execution_date": SECOND} for row in incoming_orders),
    )
    load(warehouse, CUSTOMERS, {"customer_id": "2", "_execution_date": SECOND})
    load(warehouse, PRODUCTS, {"product_id": "1", "_execution_date": SECOND})
    incremental.append_to_staging(warehouse, ORDERS, FIRST)
    for _ in range(2):
        incremental.apply_increment(warehouse, FIRST)

    def collect_mart_rows() -> list[list[tuple]]:
        return [
            collect_sorted_rows(mart_df.drop("_updated_at"))
            for mart_df in warehouse.read_marts()
        ]

    def get_unrefreshed_keys(mart) -> list:
        return [
            row[0]
            for row in collect_sorted_rows(warehouse.read(mart))
            if row[-1] == str(initial_updated_at)
        ]

    assert get_unrefreshed_keys(REVENUE_DAILY) == ["2024-01-01"]
    assert get_unrefreshed_keys(CUSTOMER_LTV) == [3]
    incremental_rows = collect_mart_rows()
    transform(warehouse)
    assert incremental_rows == collect_mart_rows()


def test_export_requires_marts_preserves_nulls_and_overwrites_output(warehouse, folder):
    output_dir = folder / "dashboard"
    with pytest.raises(MissingTableError, match="mart_revenue_daily"):
        export_dashboard(warehouse, output_dir)
    assert not output_dir.exists()

    load(warehouse, ORDERS, make_order(1, None, order_date=None), make_order(2, "2.50"))
    transform(warehouse)
    for _ in range(2):
        report_names = export_dashboard(warehouse, output_dir)
    assert report_names == ["summary", "revenue", "products", "customers"]
    (revenue_file,) = data_files(output_dir / "revenue")
    assert [json.loads(line) for line in revenue_file.read_text().splitlines()] == [
        {"date": "2024-03-01", "orders": 1, "quantity": 1, "revenue": 2.5, "aov": 2.5},
        {"date": None, "orders": 1, "quantity": 1, "revenue": None, "aov": None},
    ]


def test_restarted_backfill_reuses_staging_until_raw_table_changes(landing, warehouse):
    def fail_after_staging(step: str) -> None:
        if step == "staging":
            raise Stopped

    def backfill_and_list_staging_files() -> set:
        with pytest.raises(Stopped):
            backfill_job.backfill(
                FIRST, FIRST, landing, warehouse, 1, fail_after_staging
            )
        return data_files(warehouse.staging_table(ORDERS).folder)

    load(warehouse, ORDERS, make_order(1))
    assert (
        backfill_and_list_staging_files() == backfill_and_list_staging_files() != set()
    )
    load(warehouse, ORDERS, make_order(2))
    backfill_and_list_staging_files()
    assert collect_sorted_rows(warehouse.staged(ORDERS), "order_id") == [(2,)]
