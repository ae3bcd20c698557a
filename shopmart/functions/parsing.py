"""Parse IDs, dates and numbers from raw text without raising on malformed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    when,
)
from pyspark.sql.types import DataType

from shopmart.schemas import DATE, INTEGER, MONEY

MIN_ID = -(2**63)
MAX_ID = 2**63 - 1
_PLAIN_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def leading_integer(text: Column) -> Column:
    """Parse the leading signed integer of an ID: '007' becomes 7 and '12.9x' becomes 12.

    Text with no leading integer returns 0, values beyond 64 bits are clamped, and null stays null.
    """
    # Fast path: nearly all IDs are plain digits, and a cast is several times faster than a regex.
    use_fast_path = (text >= "0") & (text < ":") & ~text.contains(".")
    number = regexp_extract(text, r"[+-]?[0-9]+", 0).try_cast(INTEGER)
    clamped = when(text.rlike(r"^\s*-"), MIN_ID).otherwise(MAX_ID)
    return coalesce(
        when(use_fast_path, text.try_cast(INTEGER)),
        when(text.rlike(r"^\s*[+-]?[0-9]"), coalesce(number, clamped)),
        when(text.isNotNull(), 0),
    )


def iso_date(text: Column) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid."""
    return regexp_substr(text, lit(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")).try_cast(
        DATE
    )


def whole_number(text: Column) -> Column:
    """Parse a plain integer such as '3' or '3.0', returning null if invalid."""
    digits = regexp_substr(text, lit(r"^ *[+-]?[0-9]+(?=(\.0+)? *\z)"))
    return digits.try_cast(INTEGER)


def money_amount(text: Column) -> Column:
    """Parse a plain decimal, rounded to cents. Formats such as '$4.00' and '4,00' return null."""
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(MONEY))


def number_parse_error(text: Column, requires_integer: Column) -> Column:
    """Return the error code for a non-empty field that `whole_number` or `money_amount` rejects."""
    return (
        when(~text.rlike(_PLAIN_NUMBER_PATTERN), "not_a_number")
        .when(requires_integer & text.rlike(r"\.0*+[1-9]"), "not_whole")
        .otherwise("too_large")
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as its column's type. Empty and malformed fields return null."""
    if data_type == INTEGER:
        return whole_number(text)
    if data_type == MONEY:
        return money_amount(text)
    return nullif(text, lit(""))
