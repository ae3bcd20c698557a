"""Tests for marts, reports and quality checks, using a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shopmart.operators import reports
from shopmart.profiles import MINIMAL
from shopmart.quality import checks
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    MARTS,
    ORDERS,
    PRODUCTS,
    REVENUE_DAILY,
    TOP_PRODUCTS,
)
from shopmart.snapshot import Snapshot
from tests.support import collect_sorted_rows, write_raw_tables

RAW_ORDERS = [
    ("1", "1", "10", 2, "10.00", "20.00", "2024-02-28", "COMPLETED"),
    ("01", "1", "10", 9, "10.00", "90.00", "2024-02-28", "COMPLETED"),
    ("2", "1", "11", 3, "5.00", None, "2024-03-01", " shipped "),
    ("3", "2", "11", None, "5.00", None, "2024-03-01", "delivered"),
    ("4", "2", "11", 1, "5.00", "5.00", "2024-03-01", "paid"),
    ("5", "3", "10", 1, "10.00", "10.00", "2024-03-01", None),
    ("6", "99", "99", 1, "0.01", "0.01", "2024-02-28", "COMPLETED"),
    (None, "1", "10", 1, "10.00", "10.00", "2024-02-28", "COMPLETED"),
    ("7", "3", "12", 1, "8.00", "8.00", "2024-03-01", "PENDING"),
    ("7", "3", "12", 1, "8.00", "8.00", "2024-03-01", "COMPLETED"),
    ("8", "2", "12", 1, None, "-4.00", "2024-01-01", "COMPLETED"),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Snapshot:
    rows_by_entity = {
        ORDERS: [dict(zip(ORDERS.delivered.names, row)) for row in RAW_ORDERS],
        CUSTOMERS: [
            {"customer_id": n, "first_name": n, "last_name": "é" * 40} for n in "123"
        ],
        PRODUCTS: [
            {"product_id": key, "category": "Pets"} for key in ("10", "11", "12", "13")
        ],
    }
    return Snapshot(
        spark, write_raw_tables(tmp_path_factory.mktemp("by-hand"), rows_by_entity)
    )


@pytest.fixture(scope="module")
def marts(shop):
    return shop.stored_marts(*MARTS)


def test_daily_revenue_includes_orphan_orders_and_rounds_half_up(shop):
    assert collect_sorted_rows(shop.mart(REVENUE_DAILY)) == [
        ("2024-01-01", 1, 1, "-4.00", "-4.00"),
        ("2024-02-28", 2, 3, "20.01", "10.01"),
        ("2024-03-01", 3, 5, "20.00", "6.67"),
    ]


def test_minimal_profile_excludes_paid_and_padded_statuses_and_preserves_nulls(
    spark, shop
):
    daily_df = Snapshot(spark, shop.data_dir, MINIMAL).mart(REVENUE_DAILY)
    assert collect_sorted_rows(daily_df)[-1] == ("2024-03-01", 1, None, None, None)


def test_top_products_breaks_ties_by_id_and_excludes_unknown_products(shop):
    columns = (
        "rank",
        "product_id",
        "total_revenue",
        "order_count",
        "period_start",
        "period_end",
    )
    assert collect_sorted_rows(shop.mart(TOP_PRODUCTS), *columns) == [
        (1, 10, "20.00", 1, "2024-02-23", "2024-03-01"),
        (2, 11, "20.00", 3, "2024-02-23", "2024-03-01"),
        (3, 12, "-4.00", 1, "2024-02-23", "2024-03-01"),
    ]


def test_lifetime_value_includes_only_known_customers_with_purchases(shop):
    assert collect_sorted_rows(shop.mart(CUSTOMER_LTV).drop("full_name", "email")) == [
        (1, "2024-02-28", "2024-03-01", 2, 5, "35.00", "17.50", 2),
        (2, "2024-01-01", "2024-03-01", 3, 3, "1.00", "0.33", 60),
    ]


def test_kpis_use_unweighted_mean_of_daily_aov(marts):
    mean_daily_aov = pytest.approx((-4.00 + 10.01 + 6.67) / 3)
    assert collect_sorted_rows(reports.compute_kpis(*marts)) == [
        ("36.01", 6, mean_daily_aov, 2, 18.0, 3, "$36.01")
    ]


def test_digest_styles(marts):
    columns = ("section", "label", "quantity", "amount_text")
    assert collect_sorted_rows(
        reports.digest(*marts).filter("position = 1"), *columns
    ) == [
        ("customers", "1 " + "é" * 22, None, "35.00"),
        ("products", None, None, "20.00"),
        ("revenue", "2024-03-01", 5, "20.00"),
    ]
    assert collect_sorted_rows(
        reports.digest(*marts, MINIMAL.digest).filter("position = 1"), *columns
    ) == [
        ("customers", "1 " + "é" * 27, None, "$35.00"),
        ("products", None, None, "$20.00"),
        ("revenue", "2024-03-01", None, "$20.00"),
    ]


def test_raw_checks_all_run_despite_failures(shop):
    results_df = checks.raw_suite(
        shop.raw_layer(), date(2024, 3, 1), earliest=date(2024, 2, 28)
    )
    assert collect_sorted_rows(results_df) == [
        ("raw_customers", "count_check", 3, True, False),
        ("raw_orders", "count_check", 11, True, False),
        ("raw_orders", "date_valid_check", 1, False, False),
        ("raw_orders", "null_pk_check", 1, False, False),
        ("raw_payments", "count_check", 0, False, False),
        ("raw_products", "count_check", 4, True, False),
    ]


def test_mart_checks_pass_on_valid_data_and_fail_on_invalid_data(marts):
    daily_df, products_df, customers_df = marts
    positive_revenue_df = daily_df.filter("total_revenue > 0")
    passed_checks_df = checks.mart_suite(
        positive_revenue_df, products_df, customers_df, date(2024, 3, 2)
    )
    assert (
        collect_sorted_rows(passed_checks_df, "passed", "suite_passed")
        == [(True, True)] * 5
    )

    negative_ltv_df = customers_df.withColumn("lifetime_value", -col("lifetime_value"))
    failed_checks_df = checks.mart_suite(
        daily_df.union(daily_df),
        products_df.limit(0),
        negative_ltv_df,
        date(2024, 3, 3),
    )
    assert collect_sorted_rows(
        failed_checks_df, "check_name", "observed", "passed"
    ) == [
        ("freshness", 2, False),
        ("ltv_non_negative", 2, False),
        ("no_duplicates", 3, False),
        ("revenue_positive", 2, False),
        ("top_products_exist", 0, False),
    ]


def test_failed_custom_check_is_logged_and_raises_only_in_strict_mode(shop, caplog):
    bulk_order_check = checks.no_rows_where("no_bulk_orders", col("quantity") > 5)
    results_df = checks.run_checks(
        [("raw_orders", shop.raw(ORDERS), [bulk_order_check])]
    )
    assert [row.observed for row in checks.report_results(results_df)] == [1]
    assert "no_bulk_orders on raw_orders failed" in caplog.text
    with pytest.raises(checks.QualityError, match="no_bulk_orders"):
        checks.report_results(results_df, strict=True)
