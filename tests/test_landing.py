"""Tests for CSV landing file discovery, parsing and validation. Data and defects are synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest

from shopmart.schemas import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from shopmart.sources.csv_batches import read_batches, write_batches
from shopmart.sources.csv_records import SKIP_BYTE_ORDER_MARK, read_records
from shopmart.sources.landing import (
    classify_files,
    list_landing_files,
    list_bad_values,
    read_delivery,
    validate_folder,
)
from shopmart.sources.scratch import Scratch
from tests.support import (
    write_landing_file,
    make_order,
    make_raw_df,
    rows_moved,
    collect_sorted_rows,
    settings,
)

PAYMENT_HEADER = (
    "payment_id,order_id,payment_method,payment_amount,payment_date,payment_status"
)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_classifies_files_as_new_resent_or_ignored(spark, landing):
    expected = {
        "orders_2024-03-01.csv": "resent",
        "orders_2024-03-01_007.csv": "new",
        "payments_2024-02-29.csv": "new",
        "orders_2023-02-29.csv": "ignored",
        "orders_2024-03-01.csv.tmp": "ignored",
        "orders_2024-03-01_.csv": "ignored",
        "orders_2024-03-01.csv ": "ignored",
        "Orders_2024-03-02.csv": "ignored",
        "refunds_2024-03-01.csv": "ignored",
        "_SUCCESS": "ignored",
        "export 06:00.csv": "ignored",
    }
    for file_name in expected:
        write_landing_file(landing, file_name, "header")
    raw_layer = {entity: make_raw_df(spark, entity, []) for entity in ENTITIES}
    loaded_orders = [
        make_order(1),
        make_order(2),
        make_order(3, _source_file="payments_2024-02-29.csv"),
    ]
    raw_layer[ORDERS] = make_raw_df(spark, ORDERS, loaded_orders)

    assert collect_sorted_rows(
        classify_files(landing, raw_layer), "file_name", "state"
    ) == sorted(expected.items())
    assert len(list_landing_files(landing, first=date(2024, 3, 1))) == 2


def test_text_rows_preserves_raw_field_values(landing):
    write_landing_file(
        landing,
        "customers_2024-03-01.csv",
        '"city",channel,customer_id,city\r',
        " NA ,web,1,second,surplus",
        "",
        '"a ""b"", c\\",,"\r\n\n"\r',
        "\r",
        '""',
        "#short",
    )
    text_df = read_delivery(landing, CUSTOMERS).text_rows()
    assert collect_sorted_rows(text_df, "row_seq", "city", "customer_id", "email") == [
        (1, " NA ", "1", None),
        (2, 'a "b", c\\', "\r\n\n", None),
        (3, "", "", None),
        (4, "#short", "", None),
    ]


@pytest.mark.parametrize(
    ("split_bytes", "block_lines"), [("97", 4096), ("997", 4), ("128m", 1)]
)
def test_parses_records_across_split_and_batch_boundaries(
    spark, landing, split_bytes, block_lines
):
    rng = random.Random(3)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "\\", " ", "é", "🎈", "\0", "text"]

    def make_random_field() -> str:
        return "".join(rng.choices(tokens, k=rng.choice([0, 0, 1, 1, 2, 5, 150])))

    columns = ["address", "city"]
    records = [[make_random_field() for _ in columns] for _ in range(120)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([columns, *records])
    Path(str(landing), "customers_2024-03-01.csv").write_bytes(
        buffer.getvalue().encode()
    )

    with settings(
        spark,
        {MAX_PARTITION_BYTES_KEY: split_bytes, ARROW_BATCH_SIZE_KEY: str(block_lines)},
    ):
        delivery = read_delivery(landing, CUSTOMERS)
    expected = [(row_seq, *record) for row_seq, record in enumerate(records, start=1)]
    assert collect_sorted_rows(delivery.text_rows(), "row_seq", *columns) == expected


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_scans_files_once_without_shuffling_single_line_records(
    spark, landing, broadcast_threshold
):
    write_landing_file(
        landing, "notes.csv", "header", '"two\nlines"', *["whole"] * 5000
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        with rows_moved(spark) as metrics:
            records_df = read_records(
                [str(landing / "notes.csv")], Scratch(spark, "test")
            )
            write_landing_file(landing, "notes.csv")
            assert len(records_df.collect()) == 5002
    assert metrics["shuffled"] < 10


@pytest.mark.parametrize("stray", ['1,12" pipe', '1,"never closed', '1,"closed"early'])
def test_stray_quote_does_not_merge_subsequent_lines(spark, landing, stray):
    lines = ["product_id,product_name", stray, *(f"{n},plain" for n in range(30_000))]
    write_landing_file(landing, "products_2024-03-01.csv", *lines)
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "100k"}):
        delivery = read_delivery(landing, PRODUCTS)
    rejected_rows = collect_sorted_rows(
        delivery.refused_records(), "row_seq", "record_text", "reason"
    )
    assert rejected_rows == [
        (row_seq, line, "stray_quote") for row_seq, line in enumerate(lines)
    ]
    assert delivery.accepted_rows().isEmpty()


def test_byte_order_mark_is_stripped_from_header_only_when_configured(spark, landing):
    for index, content in enumerate(
        ["\ufefforder_id\n1\n", "\ufefforder_id\n1", "order_id\r\n1"]
    ):
        Path(str(landing), f"orders_2024-03-01_{index}.csv").write_bytes(
            content.encode()
        )

    def get_extra_columns() -> list[str]:
        return [
            row[4]
            for row in collect_sorted_rows(read_delivery(landing, ORDERS).verdicts)
        ]

    assert get_extra_columns() == ["\ufefforder_id", "\ufefforder_id", ""]
    with settings(spark, {SKIP_BYTE_ORDER_MARK: "true"}):
        assert get_extra_columns() == ["", "", ""]


def test_lists_bad_values_with_location_and_reason(landing):
    overflow_value = "9" * 19
    records = [
        'x,two,"4,00",bad',
        "",
        f",1.5,{overflow_value}",
        f"3,{overflow_value}.0, ",
        "4, 3.0 ,4.995",
        "5,,",
    ]
    write_landing_file(
        landing,
        "orders_2024-03-01.csv",
        "order_id,quantity,unit_price,quantity",
        *records,
    )
    write_landing_file(landing, "customers_2024-03-01.csv", "customer_id", "two")
    assert [row[1:] for row in collect_sorted_rows(list_bad_values(landing))] == [
        (1, "quantity", "orders", "two", "not_a_number"),
        (1, "unit_price", "orders", "4,00", "not_a_number"),
        (2, "quantity", "orders", "1.5", "not_whole"),
        (2, "unit_price", "orders", overflow_value, "too_large"),
        (3, "quantity", "orders", f"{overflow_value}.0", "too_large"),
        (3, "unit_price", "orders", " ", "not_a_number"),
    ]
    assert collect_sorted_rows(
        read_delivery(landing, ORDERS).verdicts, "bad_values"
    ) == [(6,)]


def test_parses_large_multiline_field(landing):
    write_landing_file(
        landing, "customers_2024-03-01.csv", "address", '"' + 'a""\n' * 50_000 + '"'
    )
    delivery = read_delivery(landing, CUSTOMERS)
    assert collect_sorted_rows(delivery.accepted_rows(), "address") == [
        ('a"\n' * 50_000,)
    ]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("broadcast_limit", [1, 2])
def test_resolves_column_order_per_file(landing, monkeypatch, broadcast_limit):
    monkeypatch.setattr("shopmart.sources.landing.MAX_BROADCAST_FILES", broadcast_limit)
    write_landing_file(
        landing,
        "products_2024-03-01_1.csv",
        "product_id,price,stock_quantity",
        " 1,4.995,3.0",
    )
    write_landing_file(
        landing,
        "products_2024-03-01_2.csv",
        "stock_quantity,price,product_id",
        '2x,"4,0",""',
    )
    typed_df = read_delivery(landing, PRODUCTS).typed_rows()
    assert collect_sorted_rows(typed_df, "product_id", "price", "stock_quantity") == [
        (None, None, None),
        (" 1", "5.00", 3),
    ]


def test_validate_folder_reports_every_file(landing):
    file_contents = [
        [PAYMENT_HEADER],
        [PAYMENT_HEADER, "x,y,,$4.00,never,", "1,1,, ,,", "2,2,,,,"],
        ["payment_status,payment_amount,order_id,payment_method", "a,1,1,b"],
        [f"channel,{PAYMENT_HEADER},order_id", "web,1"],
        [PAYMENT_HEADER, '1,1,5" card', '2,2,7" card'],
        [],
        ["", "", PAYMENT_HEADER, "1"],
    ]
    for index, records in enumerate(file_contents):
        write_landing_file(landing, f"payments_2024-03-01_{index}.csv", *records)
    assert [row[2:] for row in collect_sorted_rows(validate_folder(landing))] == [
        (0, "", "", 0, True, None),
        (3, "", "", 2, False, None),
        (1, "payment_id,payment_date", "", 0, False, None),
        (1, "", "channel,order_id", 0, False, "unknown_column"),
        (2, "", "", 0, False, "stray_quote"),
        (0, PAYMENT_HEADER, "", 0, False, "no_header"),
        (2, PAYMENT_HEADER, "", 0, False, "unknown_column"),
    ]


def test_csv_batches_round_trip_and_overwrite_only_matching_date_partitions(
    spark, folder
):
    rng = random.Random(4)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "🎈",
        "null",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(2000)]
    rows = [make_order(value, shipping_address=value) for value in values]
    next_day = {"_execution_date": date(2024, 3, 2)}
    write_batches(
        make_raw_df(spark, ORDERS, [*rows, make_order("old", **next_day)]),
        ORDERS,
        folder,
    )
    write_batches(
        make_raw_df(spark, ORDERS, [make_order("new", **next_day)]), ORDERS, folder
    )

    saved_df = read_batches(ORDERS, folder)
    expected = [
        *sorted(("2024-03-01", value, value) for value in values),
        ("2024-03-02", "new", None),
    ]
    assert (
        collect_sorted_rows(saved_df, "execution_date", "order_id", "shipping_address")
        == expected
    )
