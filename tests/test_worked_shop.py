"""Test queries on nine synthetic orders against results hand-computed from each query's spec.

The dataset covers ties, null dimensions, a day whose revenue nets to zero, and orders on both sides
of the boundaries of a week, a month and the 28-day window that starts on January 11.
"""

from datetime import date

import pytest

from shopmart.catalog import QUERIES
from shopmart.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from tests.support import collect_sorted_rows, write_raw_tables

EARLY, LATE = date(2024, 1, 30), date(2024, 2, 7)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip(["_execution_date", *columns.split()], row, strict=True))
        for row in rows
    ]


SHOP = {
    ORDERS: table(
        "order_id customer_id product_id order_date quantity total_amount order_status",
        (EARLY, "1", "1", "1", "2024-01-10", 2, "20", "COMPLETED"),
        (EARLY, "2", "1", "1", "2024-01-11", 4, "30", "paid"),
        (EARLY, "3", "2", "2", "2024-01-14", 1, "20", "SHIPPED"),
        (EARLY, "4", "3", "3", "2024-02-01", 1, None, "DELIVERED"),
        (EARLY, "5", "1", "1", "2024-01-30", 1, "7", "CANCELLED"),
        (LATE, "6", "1", "1", "2024-01-11", -2, "-30", "COMPLETED"),
        (LATE, "7", "9", "1", "2024-01-31", 1, "14", "COMPLETED"),
        (LATE, "8", None, "9", None, 1, "5", "COMPLETED"),
        (LATE, "9", "2", "2", "2024-02-07", 1, "0", "COMPLETED"),
        (LATE, "01", "1", "1", "2024-01-10", 2, "99", "COMPLETED"),
    ),
    CUSTOMERS: table(
        "customer_id first_name last_name email country",
        (EARLY, "0", "Ann", "Lee", "ann@example.org", "FR"),
        (EARLY, "001", "Ann", "Lee", "ann@example.org", "FR"),
        (EARLY, "2", "Bo", "Lee", "Ann@Example.org", None),
        (EARLY, "3", None, None, "cy@example.org", "fr"),
        (LATE, "3", None, None, "cy@example.org", "fr"),
    ),
    PRODUCTS: table(
        "product_id category price cost stock_quantity",
        (EARLY, "1", "Home", "10", "4", 14),
        (EARLY, "2", "Home", "10", None, -3),
        (EARLY, "3", None, None, "1", None),
        (EARLY, "4", "home", "1", "1", 5),
        (LATE, "1", "Home", "10", "4", None),
    ),
    PAYMENTS: table(
        "payment_id payment_method payment_amount payment_date payment_status",
        (LATE, "1", " wallet", "10", "2024-02-01", "completed"),
        (LATE, "1", "WALLET", "10", "2024-02-01", "FAILED"),
        (LATE, "2", "WALLET", "3", "2024-02-01", " failed "),
        (LATE, "3", "WALLET", "3", "2024-02-01", None),
        (LATE, "4", "", "3", "2024-02-01", "REFUNDED"),
        (LATE, "5", None, "3", None, "PENDING"),
    ),
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_raw_tables(tmp_path_factory.mktemp("worked"), SHOP)

    def run_query(
        query_name: str, columns: str = "", where: str = "true"
    ) -> list[tuple]:
        rows = collect_sorted_rows(
            QUERIES[query_name](spark, data_dir).filter(where), *columns.split()
        )
        return [
            tuple(round(v, 3) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def test_enriched_orders_inner_join_dimensions_without_filtering_status(result):
    ann = ("Home", "6.00", "Ann Lee", "FR")
    bo = ("Home", "10.00", "Bo Lee", "UNKNOWN")
    assert result("orders_enriched", "order_id category margin full_name country") == [
        (1, *ann),
        (2, *ann),
        (3, *bo),
        (4, None, "-1.00", None, "FR"),
        (5, *ann),
        (6, *ann),
        (9, *bo),
    ]


def test_late_arriving_return_restates_daily_revenue_to_zero(result):
    assert result("late_revenue_restatement") == [
        ("2024-01-10", "2024-01-30", 20, 1, "20.00", "20.00", 1.0),
        ("2024-01-11", "2024-01-30", 19, 1, "30.00", "30.00", None),
        ("2024-01-11", "2024-02-07", 27, 1, "-30.00", "0.00", None),
        ("2024-01-14", "2024-01-30", 16, 1, "20.00", "20.00", 1.0),
        ("2024-01-31", "2024-02-07", 7, 1, "14.00", "14.00", 1.0),
        ("2024-02-01", "2024-01-30", -2, 1, "0.00", "0.00", None),
        ("2024-02-07", "2024-02-07", 0, 1, "0.00", "0.00", None),
    ]


def test_revenue_trend_uses_seven_day_window_and_resets_month_to_date(result):
    assert [row[1:] for row in result("revenue_trend", where="category = 'Home'")] == [
        ("2024-01-30", "0.00", 0.0, "0.00", None),
        ("2024-01-31", "14.00", 7.0, "14.00", None),
        ("2024-02-01", "0.00", 4.667, "0.00", None),
        ("2024-02-02", "0.00", 3.5, "0.00", None),
        ("2024-02-03", "0.00", 2.8, "0.00", None),
        ("2024-02-04", "0.00", 2.333, "0.00", None),
        ("2024-02-05", "0.00", 2.0, "0.00", None),
        ("2024-02-06", "0.00", 2.0, "0.00", "0.00"),
        ("2024-02-07", "0.00", 0.0, "0.00", "-14.00"),
    ]


def test_revenue_cube_distinguishes_null_dimensions_from_totals(result):
    assert result("revenue_cube", where="totalled IN (0, 6, 7)") == [
        (0, None, None, None, 1, 0, 1, "5.00"),
        (0, "2024-01-01", None, "Home", 1, 1, 1, "14.00"),
        (0, "2024-01-01", "FR", "Home", 3, 1, 4, "20.00"),
        (0, "2024-01-01", "UNKNOWN", "Home", 1, 1, 1, "20.00"),
        (0, "2024-02-01", "FR", None, 1, 1, 1, "0.00"),
        (0, "2024-02-01", "UNKNOWN", "Home", 1, 1, 1, "0.00"),
        (6, None, None, None, 2, 1, 2, "5.00"),
        (6, None, None, "Home", 6, 3, 7, "54.00"),
        (7, None, None, None, 8, 4, 9, "59.00"),
    ]


def test_weekly_ranking_ends_on_sunday_breaks_ties_by_id_and_sorts_nulls_last(result):
    columns = "period_start period_end rank product_id total_quantity total_revenue order_count"
    assert result("top_products_weekly", columns) == [
        ("2024-01-08", "2024-01-14", 1, 1, 4, "20.00", 3),
        ("2024-01-08", "2024-01-14", 2, 2, 1, "20.00", 1),
        ("2024-01-29", "2024-02-04", 1, 1, 1, "14.00", 1),
        ("2024-01-29", "2024-02-04", 2, 3, 1, None, 1),
        ("2024-02-05", "2024-02-11", 1, 2, 1, "0.00", 1),
    ]


def test_profit_includes_returns_and_ranks_within_case_sensitive_categories(result):
    assert result("product_profit") == [
        (1, "Home", None, 5, "34.00", "20.00", "14.00", 2),
        (2, "Home", None, 2, "20.00", "0.00", "20.00", 1),
        (3, None, None, 1, "0.00", "1.00", "-1.00", 1),
        (4, "home", None, 0, "0.00", "0.00", "0.00", 1),
    ]


def test_days_of_supply_uses_latest_non_null_stock_and_28_day_window(result):
    assert result("stock_cover") == [
        (1, 14, "2024-01-30", 3, 130.667),
        (2, -3, "2024-01-30", 2, 0.0),
        (3, None, None, 1, None),
        (4, 5, "2024-01-30", 0, None),
    ]


def test_cohorts_exclude_unknown_customers(result):
    assert result("cohort_retention") == [
        ("2024-01-01", 0, 2, 2, 1.0, "40.00", 20.0),
        ("2024-01-01", 1, 2, 1, 0.5, "0.00", 20.0),
        ("2024-02-01", 0, 1, 1, 1.0, "0.00", 0.0),
    ]


def test_same_day_orders_are_sequenced_by_id(result):
    assert result("customer_order_sequence") == [
        (1, 1, "2024-01-10", 1, None, "20.00"),
        (2, 1, "2024-01-11", 2, 1, "50.00"),
        (3, 2, "2024-01-14", 1, None, "20.00"),
        (4, 3, "2024-02-01", 1, None, "0.00"),
        (6, 1, "2024-01-11", 3, 0, "20.00"),
        (7, 9, "2024-01-31", 1, None, "14.00"),
        (9, 2, "2024-02-07", 2, 24, "20.00"),
    ]


def test_rfm_assigns_equal_scores_to_ties(result):
    assert result("customer_rfm") == [
        (1, 27, 3, "20.00", 1, 4, 2),
        (2, 0, 2, "20.00", 4, 2, 2),
        (3, 6, 1, "0.00", 2, 1, 1),
    ]


def test_customer_value_ranking_assigns_distinct_ranks_to_ties(result):
    assert result("customer_value_ranking") == [
        (1, "20.00", 1, 1, "20.00", 0.5),
        (2, "20.00", 2, 4, "40.00", 1.0),
        (3, "0.00", 3, 7, "40.00", 1.0),
    ]


def test_account_without_orders_can_be_canonical_identity(result):
    assert result("customer_identity_ltv") == [
        (0, 3, 2, "2024-01-10", "2024-02-07", 5, "40.00", "8.00"),
        (3, 1, 1, "2024-02-01", "2024-02-01", 1, None, None),
    ]


def test_null_and_blank_payment_methods_form_separate_groups_with_null_failure_rate(
    result,
):
    assert result("payment_method_daily") == [
        (None, None, 1, 0, 1, 0, "0.00", None),
        ("2024-02-01", "", 1, 0, 0, 0, "0.00", None),
        ("2024-02-01", "WALLET", 3, 1, 1, 1, "10.00", 0.5),
    ]
