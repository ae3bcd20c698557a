"""Exact sums, averages and formatting for monetary amounts, which are always decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, format_number, lit, try_divide

from shopmart.schemas import MONEY, MONEY_TOTAL


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def revenue_per_order(revenue_col: str, order_count_col: str) -> Column:
    """Divide revenue by order count, rounding to cents with ties away from zero."""
    return F.round(col(revenue_col) / col(order_count_col), 2).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_money(
    amount: Column | str, currency: str = "", grouped: bool = False
) -> Column:
    """Format an amount with two decimals, such as '-12.50' or '$1,234.50'. Null becomes zero."""
    value = coalesce_zero(amount)
    formatted = format_number(value, 2) if grouped else value.cast("string")
    return concat(lit(currency), formatted)
