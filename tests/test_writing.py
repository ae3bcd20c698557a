"""Test that rows already clustered by date are written without a shuffle."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from shopmart.plans import erasure, incremental, ingest
from shopmart.schemas import ORDERS
from shopmart.sources.csv_batches import read_batches, write_batches
from shopmart.sources.scratch import materialize
from tests.support import (
    data_files,
    make_order,
    make_raw_df,
    rows_moved,
    collect_sorted_rows,
    settings,
)

ROWS, DAYS = 4000, 20


@pytest.fixture
def daily_orders(spark) -> DataFrame:
    """Return materialized raw orders sorted by load date, with synthetic shipping addresses."""
    load_dates = [date(2024, 3, 1 + n * DAYS // ROWS) for n in range(ROWS)]
    rows = [
        make_order(
            n,
            customer_id=str(n % 200),
            order_date=str(load_date),
            _execution_date=load_date,
        )
        | {"shipping_address": f"{n} Test Street"}
        for n, load_date in enumerate(load_dates)
    ]
    return materialize(make_raw_df(spark, ORDERS, rows))


@pytest.mark.usefixtures("without_broadcasts")
def test_csv_batches_are_shuffled_only_when_not_clustered_by_date(
    spark, daily_orders, folder
):
    with rows_moved(spark) as metrics:
        write_batches(daily_orders, ORDERS, folder / "together")
    assert metrics["shuffled"] < ROWS / 10
    write_batches(daily_orders.repartition(16), ORDERS, folder / "scattered")
    assert len(data_files(folder / "scattered")) == DAYS
    clustered_rows = collect_sorted_rows(read_batches(ORDERS, folder / "together"))
    assert len(clustered_rows) == ROWS
    assert clustered_rows == collect_sorted_rows(
        read_batches(ORDERS, folder / "scattered")
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_upsert_does_not_shuffle_unchanged_rows(spark, daily_orders, folder):
    table = incremental.latest_orders_table(folder / "latest")
    incremental.upsert_latest_orders(daily_orders, table)
    updates_df = make_raw_df(
        spark, ORDERS, [make_order(n, "99") for n in range(0, ROWS, ROWS // DAYS)]
    )
    with rows_moved(spark) as metrics:
        incremental.upsert_latest_orders(updates_df, table)
    assert metrics["shuffled"] < ROWS / 5
    counts_by_amount = collect_sorted_rows(table.read().groupBy("total_amount").count())
    assert counts_by_amount == [("10.00", ROWS - DAYS), ("99.00", DAYS)]


def test_erasure_does_not_shuffle_rewritten_partitions(spark, daily_orders, warehouse):
    ingest.import_raw_layer({ORDERS: daily_orders}, warehouse)
    broadcast_ids_only_conf = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with settings(spark, broadcast_ids_only_conf), rows_moved(spark) as metrics:
        erasure.erase_customers(spark.range(1).toDF("customer_id"), warehouse)
    assert metrics["shuffled"] < ROWS / 10
    counts_df = warehouse.read(ORDERS.raw).selectExpr(
        "count(*)", "count(shipping_address)"
    )
    assert collect_sorted_rows(counts_df) == [(ROWS, ROWS - DAYS)]


@pytest.mark.usefixtures("without_broadcasts")
def test_raw_tables_are_written_with_zstd_and_without_shuffle(
    spark, daily_orders, warehouse
):
    with rows_moved(spark) as metrics:
        ingest.import_raw_layer({ORDERS: daily_orders}, warehouse)
    assert metrics["shuffled"] < ROWS / 10
    assert {file.suffixes[-2] for file in data_files(warehouse.location)} == {".zstd"}
    assert collect_sorted_rows(warehouse.read(ORDERS.raw)) == collect_sorted_rows(
        daily_orders
    )
