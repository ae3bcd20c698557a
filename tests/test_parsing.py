from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmart.functions.frames import create_local_df
from shopmart.functions.money import format_money
from shopmart.functions.parsing import (
    iso_date,
    leading_integer,
    money_amount,
    whole_number,
)
from shopmart.schemas import MONEY_TOTAL, TEXT, columns
from tests.support import settings

ID_CASES = {
    "007": 7,
    "12.9x": 12,
    "12 ": 12,
    "1e3": 1,
    "1 2": 1,
    " \t\n\x0b\f\r+5": 5,
    "-3": -3,
    "- 3": 0,
    "#12": 0,
    "": 0,
    "\u00a05": 0,
    "\x015": 0,
    "٣": 0,
    "0" * 30 + "8": 8,
    "9223372036854775807": 2**63 - 1,
    "9223372036854775808-b": 2**63 - 1,
    "-9223372036854775809": -(2**63),
    None: None,
}
DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    "2024-02-29T23:59:59": date(2024, 2, 29),
    "2024-02-291": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    **dict.fromkeys(
        ["2023-02-29", "2024-2-3", "2024-02-3 ", " 2024-02-03", "2024", "0000-01-01"]
    ),
    **dict.fromkeys(["03/02/2024", "", None]),
}
INTEGER_CASES = {
    " +3 ": 3,
    "3.00": 3,
    "-0": 0,
    **dict.fromkeys(
        ["1.5", "10.5", "3.", "two", "\t3", "3\n", "1e2", "9" * 19, "", None]
    ),
}
AMOUNT_CASES = {
    "4.995": Decimal("5.00"),
    " -4.995 ": Decimal("-5.00"),
    "4.99499999999999999999999999999999999999999": Decimal("4.99"),
    "9999999999999999.99": Decimal("9999999999999999.99"),
    **dict.fromkeys(
        ["9999999999999999.995", "$4.00", "4,00", ".5", "4.", "1e2", "NaN", "", None]
    ),
}


def apply_parser(spark, parser, texts) -> dict:
    df = create_local_df(spark, zip(texts), columns(text=TEXT))
    return dict(df.select("text", parser(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (leading_integer, ID_CASES),
        (iso_date, DATE_CASES),
        (whole_number, INTEGER_CASES),
        (money_amount, AMOUNT_CASES),
    ],
)
def test_parses_strings_with_and_without_ansi_mode(spark, function, cases, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_parser(spark, function, cases) == cases


def test_format_money_preserves_precision(spark):
    cases = {
        "1234.5": "$1,234.50",
        "-0.05": "$-0.05",
        "12345678901234567890.12": "$12,345,678,901,234,567,890.12",
        None: "$0.00",
    }
    formatted = apply_parser(
        spark, lambda col: format_money(col.cast(MONEY_TOTAL), "$", True), cases
    )
    assert formatted == cases
