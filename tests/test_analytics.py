"""Tests for analytics and audits, using inputs small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from shopmart.analytics import customers, identity, payments, products, revenue
from shopmart.functions.dates import Span
from shopmart.operators.marts import revenue_orders
from shopmart.operators.staging import stage_entity
from shopmart.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from tests.support import make_order, make_raw_df, collect_sorted_rows


@pytest.fixture
def staged(spark):
    return lambda entity, *rows: stage_entity(make_raw_df(spark, entity, rows), entity)


def loaded_in_march(day_of_month: int, **columns: object) -> dict:
    return {"_execution_date": date(2024, 3, day_of_month), **columns}


@pytest.mark.parametrize(
    ("amount", "factor", "verdict"),
    [
        ("50.00", 2, "normal"),
        ("50.01", 2, "spike"),
        ("12.49", 2, "drop"),
        ("50.01", 3, "normal"),
    ],
)
def test_anomaly_detection_uses_four_week_median_baseline(
    staged, amount, factor, verdict
):
    days = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(5)]
    amounts = ["10", "900", "20", "30", amount]
    sales_df = staged(
        ORDERS, *(make_order(n, amounts[n], order_date=str(days[n])) for n in range(5))
    )
    result_df = revenue.detect_daily_anomalies(
        sales_df, Span(days[0], days[-1]), factor
    )
    assert collect_sorted_rows(
        result_df.filter("verdict != 'unknown'"), "baseline", "verdict"
    ) == [(25, verdict)]


def test_as_of_join_uses_latest_price_known_on_order_date(spark, staged):
    prices = [(2, "10"), (4, "11"), (4, "12"), (5, None), (7, "13")]
    product_rows = [
        loaded_in_march(day, product_id="01", price=price) for day, price in prices
    ]
    order_rows = [
        make_order(n, order_date=f"2024-03-0{n}", unit_price="11") for n in (1, 3, 4, 6)
    ]
    priced_df = products.join_prices_as_of(
        staged(ORDERS, *order_rows), make_raw_df(spark, PRODUCTS, product_rows)
    )
    assert collect_sorted_rows(
        priced_df, "order_id", "list_price", "price_date", "unit_discount"
    ) == [
        (1, None, None, None),
        (3, "10.00", "2024-03-02", "-1.00"),
        (4, "12.00", "2024-03-04", "1.00"),
        (6, "12.00", "2024-03-04", "1.00"),
    ]


def test_customer_history_versions_reverted_values_and_skips_unchanged_rows(spark):
    cities = [
        (1, None),
        (2, None),
        (3, "Fernhill"),
        (3, "Eastmere"),
        (4, "Eastmere"),
        (5, None),
    ]
    rows = [loaded_in_march(day, customer_id="1", city=city) for day, city in cities]
    history_df = customers.history(make_raw_df(spark, CUSTOMERS, rows))
    assert collect_sorted_rows(
        history_df, "version", "city", "valid_from", "valid_to", "is_current"
    ) == [
        (1, None, "2024-03-01", "2024-03-03", False),
        (2, "Eastmere", "2024-03-03", "2024-03-05", False),
        (3, None, "2024-03-05", None, True),
    ]


def test_identity_resolution_matches_on_email_or_phone_and_ignores_placeholders(staged):
    # These contact details are synthetic.
    contacts = [
        ("4", " A@shop.example", None),
        ("3", "a@SHOP.example", "+0 12"),
        ("2", "none", "(0)1-2"),
        ("1", "none", "n/a"),
        ("5", "", "n/a"),
    ]
    rows = [dict(zip(("customer_id", "email", "phone"), row)) for row in contacts]
    clusters_df = identity.with_cluster_sizes(
        identity.assign_clusters(staged(CUSTOMERS, *rows))
    )
    assert collect_sorted_rows(clusters_df) == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
    ]


def test_payment_reconciliation_states_and_receivables_aging(staged):
    edge_case_orders = [
        make_order(5, None),
        make_order(6, order_status="PENDING"),
        make_order(8, order_status="PENDING"),
    ]
    billed_orders = [
        make_order(1),
        make_order(2, order_date="2024-01-30"),
        make_order(3),
        make_order(4),
    ]
    orders_df = staged(ORDERS, *billed_orders, *edge_case_orders)
    amounts = [("1", "4"), ("1", "6"), ("3", "9"), ("4", "11"), ("6", "1"), ("7", "1")]
    payment_rows = [
        {"payment_id": str(n), "order_id": order_id, "payment_amount": amount}
        for n, (order_id, amount) in enumerate(amounts)
    ]
    payments_df = staged(
        PAYMENTS, *(row | {"payment_status": "completed"} for row in payment_rows)
    )
    assert collect_sorted_rows(
        payments.reconcile_payments(orders_df, payments_df),
        "order_id",
        "balance",
        "state",
    ) == [
        (1, "0.00", "settled"),
        (2, "10.00", "unpaid"),
        (3, "1.00", "underpaid"),
        (4, "-1.00", "overpaid"),
        (5, None, "unknown_total"),
        (6, "-1.00", "not_revenue"),
        (7, "-1.00", "no_order"),
    ]
    aging_df = payments.compute_receivables_aging(
        revenue_orders(orders_df), payments_df, date(2024, 3, 31)
    )
    assert collect_sorted_rows(aging_df) == [
        (1, 2, "11.00", "1.00", "0.00", "10.00", "0.00", "0.00")
    ]
