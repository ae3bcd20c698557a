"""Test that partition counts scale with input size and the session config is restored."""

import re

import pytest

from shopmart.catalog import QUERIES
from shopmart.schemas import ORDERS, PRODUCTS
from shopmart.session import shuffle_partitions
from shopmart.sizing import ROWS_PER_PARTITION, bounded_tasks
from tests.support import executed_plans, make_order, settings, write_raw_tables


@pytest.fixture
def twelve_partitions(tmp_path, monkeypatch) -> str:
    """Write a dataset sized for 12 shuffle partitions, above the session's default of 8."""
    monkeypatch.setattr("shopmart.sizing.ROWS_PER_PARTITION", 10)
    orders = [
        make_order(
            n, customer_id=str(n), product_id=str(n % 3), order_date="2024-01-05"
        )
        for n in range(120)
    ]
    products = [{"product_id": str(n)} for n in range(3)]
    return write_raw_tables(tmp_path, {ORDERS: orders, PRODUCTS: products})


def customer_partition_counts(plans: list[str]) -> set[str]:
    return set(
        re.findall(r"hashpartitioning\(customer_id[^)]*, (\d+)\)", "".join(plans))
    )


def test_overlapping_contexts_keep_stricter_settings_and_restore_config(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1MB"}):
        original_conf = spark.conf.getAll
        first_context, second_context = (
            bounded_tasks(spark, n * ROWS_PER_PARTITION) for n in (20, 30)
        )
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert shuffle_partitions(spark) == 30
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1MB"
        assert spark.conf.getAll == original_conf


def test_recommendation_partitions_scale_with_input(spark, twelve_partitions):
    with executed_plans(spark) as plans:
        assert (
            QUERIES["product_recommendations"](spark, twelve_partitions).count() == 240
        )
    assert customer_partition_counts(plans) == {"12"}


def test_revenue_cube_partitions_scale_with_input(spark, twelve_partitions):
    with executed_plans(spark) as plans:
        cells = QUERIES["revenue_cube"](spark, twelve_partitions).collect()
    assert [cell.buyers for cell in cells] == [120] * 8
    assert customer_partition_counts(plans) == {"12"}
