from datetime import date

from shopmart.operators.staging import stage_entity
from shopmart.profiles import MINIMAL
from shopmart.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, REVENUE_DAILY
from shopmart.snapshot import Snapshot
from tests.support import make_order, make_raw_df, collect_sorted_rows


def test_deduplication_orders_by_load_date_then_file_name_then_row_sequence(spark):
    def make_duplicate(
        raw_id: str, total: str, day: int, source_file: str, row_seq: int
    ) -> dict:
        load_date = date(2024, 3, day)
        return make_order(
            raw_id,
            total,
            _execution_date=load_date,
            _source_file=source_file,
            _row_seq=row_seq,
        )

    rows = [
        make_duplicate("7", "4", 2, "a", 1),
        make_duplicate("007", "3", 1, "f_9", 1),
        make_duplicate("7.0", "2", 1, "f_10", 10),
        make_duplicate(" 7", "1", 1, "f_10", 9),
        make_order(None),
    ]
    raw_df = make_raw_df(spark, ORDERS, rows)
    assert collect_sorted_rows(
        stage_entity(raw_df, ORDERS), "order_id", "total_amount"
    ) == [(7, "1.00")]
    assert collect_sorted_rows(
        stage_entity(raw_df, ORDERS, keep="last"), "order_id", "total_amount"
    ) == [(7, "4.00")]


def test_missing_total_is_derived_from_source_values_not_defaults(spark):
    rows = [
        make_order(1, None, quantity=3, unit_price="5"),
        make_order(2, None, unit_price="5"),
        make_order(3, None, quantity=3),
        make_order(4, None, quantity=2**63 - 1, unit_price="9999999999999999.99"),
    ]
    staged_df = stage_entity(make_raw_df(spark, ORDERS, rows), ORDERS)
    assert collect_sorted_rows(
        staged_df, "order_id", "quantity", "unit_price", "total_amount"
    ) == [
        (1, 3, "5.00", "15.00"),
        (2, 1, "5.00", None),
        (3, 3, "0.00", None),
        (4, 2**63 - 1, "9999999999999999.99", None),
    ]


def test_customer_staging_trims_only_spaces_and_keeps_empty_strings(spark):
    # All names and email addresses are synthetic.
    input_cols = ("customer_id", "first_name", "last_name", "email", "country")
    rows = [
        ("1", " Ada ", "Stone\t", " ÉDA@Example.COM ", " ßx "),
        ("2", "Bo", None, None, None),
        ("3", "", "Reed", "", " "),
    ]
    raw_df = make_raw_df(spark, CUSTOMERS, [dict(zip(input_cols, row)) for row in rows])
    output_cols = ("customer_id", "full_name", "email", "country")
    assert collect_sorted_rows(stage_entity(raw_df, CUSTOMERS), *output_cols) == [
        (1, "Ada Stone\t", "éda@example.com", "SSX"),
        (2, None, None, "UNKNOWN"),
        (3, " Reed", "", ""),
    ]
    assert collect_sorted_rows(
        stage_entity(raw_df, CUSTOMERS, MINIMAL), *output_cols
    ) == [
        (1, " Ada  Stone\t", " éda@example.com ", " SSX "),
        (2, None, None, None),
        (3, " Reed", "", " "),
    ]


def test_margins(spark):
    max_amount = "9999999999999999.99"
    price_cost_pairs = [
        ("8", "7.99"),
        ("5", None),
        (None, "3"),
        ("0", "1"),
        ("0.01", f"-{max_amount}"),
    ]
    rows = [
        {"product_id": str(i), "price": price, "cost": cost}
        for i, (price, cost) in enumerate(price_cost_pairs)
    ]
    raw_df = make_raw_df(spark, PRODUCTS, rows)
    assert collect_sorted_rows(
        stage_entity(raw_df, PRODUCTS), "product_id", "margin", "margin_pct"
    ) == [
        (0, "0.01", "0.13"),
        (1, "5.00", None),
        (2, "-3.00", "0.00"),
        (3, "-1.00", "0.00"),
        (4, None, None),
    ]
    minimal_profile_rows = collect_sorted_rows(
        stage_entity(raw_df, PRODUCTS, MINIMAL), "product_id", "margin", "margin_pct"
    )
    assert minimal_profile_rows[1:3] == [(1, None, None), (2, None, "0.00")]


def test_payment_defaults(spark):
    rows = [
        {"payment_id": "1", "payment_method": " wallet "},
        {"payment_id": "2", "order_id": "x"},
    ]
    staged_df = stage_entity(make_raw_df(spark, PAYMENTS, rows), PAYMENTS)
    assert collect_sorted_rows(staged_df, *PAYMENTS.staged.names) == [
        (1, None, "WALLET", "0.00", None, "PENDING"),
        (2, 0, None, "0.00", None, "PENDING"),
    ]


def test_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, small_shop, capsys
):
    Snapshot(spark, small_shop).mart(REVENUE_DAILY).explain("formatted")
    plan = capsys.readouterr().out
    assert "row_number(), 1, Partial" in plan
    assert "shipping_address" not in plan
