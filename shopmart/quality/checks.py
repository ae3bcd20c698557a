"""Pass/fail data quality checks for the raw layer and the marts.

Each check is an aggregate expression, so all checks on a table run in a single scan.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from shopmart.functions.dates import day
from shopmart.functions.frames import union_by_name
from shopmart.functions.parsing import iso_date
from shopmart.schemas import CUSTOMER_LTV, ORDERS, REVENUE_DAILY, TOP_PRODUCTS, Entity

log = logging.getLogger(__name__)

EARLIEST_ORDER_DATE = date(2000, 1, 1)
MAX_LAG_DAYS = 1


class QualityError(Exception):
    """Raised when data quality checks fail in strict mode."""


@dataclass(frozen=True)
class Check:
    """A table-level metric and its pass condition. A null condition counts as a failure."""

    name: str
    observed: Column
    passed: Column


def has_rows(name: str) -> Check:
    return Check(name, count("*"), count("*") > 0)


def no_rows_where(name: str, is_invalid: Column) -> Check:
    return Check(name, count_if(is_invalid), count_if(is_invalid) == 0)


def is_unique(name: str, column: str) -> Check:
    """Check uniqueness as the row count minus the distinct count. Nulls also fail the check."""
    violation_count = count("*") - count_distinct(column)
    return Check(name, violation_count, violation_count == 0)


def is_fresh(name: str, column: str, run_date: date | None) -> Check:
    """Check the lag in days from the latest date to `run_date`. A table without dates fails."""
    lag_days = datediff(day(run_date), F.max(column))
    return Check(name, lag_days, lag_days <= MAX_LAG_DAYS)


def is_bad_order_date(earliest: Column, latest: Column) -> Column:
    """Return whether a raw order date is missing, unparseable or outside the inclusive range."""
    return ~coalesce(iso_date(col("order_date")).between(earliest, latest), lit(False))


def run_checks(suite: Iterable[tuple[str, DataFrame, Sequence[Check]]]) -> DataFrame:
    """Evaluate (table name, DataFrame, checks) tuples into one row per check, with suite status."""

    def build_result_struct(table_name: str, check: Check) -> Column:
        return struct(
            lit(table_name).alias("table_name"),
            lit(check.name).alias("check_name"),
            check.observed.cast("long").alias("observed"),
            coalesce(check.passed, lit(False)).alias("passed"),
        )

    table_results = union_by_name(
        df.agg(
            array(*[build_result_struct(name, check) for check in checks]).alias(
                "outcomes"
            )
        )
        for name, df, checks in suite
    )
    suite_results = table_results.agg(
        flatten(collect_list("outcomes")).alias("outcomes")
    )
    return suite_results.select(
        inline(sort_array("outcomes")),
        array_min("outcomes.passed").alias("suite_passed"),
    )


def raw_suite(
    raw_layer: Mapping[Entity, DataFrame],
    latest: date | None,
    earliest: date = EARLIEST_ORDER_DATE,
) -> DataFrame:
    """Check for empty raw tables, null order keys and order dates not in [`earliest`, `latest`]."""
    checks = {entity: [has_rows("count_check")] for entity in raw_layer}
    checks[ORDERS] += [
        no_rows_where("null_pk_check", col("order_id").isNull()),
        no_rows_where(
            "date_valid_check", is_bad_order_date(day(earliest), day(latest))
        ),
    ]
    return run_checks(
        (entity.raw.name, df, checks[entity]) for entity, df in raw_layer.items()
    )


def mart_suite(
    revenue_daily: DataFrame,
    top_products: DataFrame,
    customer_ltv: DataFrame,
    run_date: date | None,
) -> DataFrame:
    """No negative revenue or lifetime value, one row per date, fresh data and some products."""
    daily_checks = [
        no_rows_where("revenue_positive", col("total_revenue") < 0),
        is_unique("no_duplicates", "order_date"),
        is_fresh("freshness", "order_date", run_date),
    ]
    ltv_check = no_rows_where("ltv_non_negative", col("lifetime_value") < 0)
    return run_checks(
        [
            (REVENUE_DAILY.name, revenue_daily, daily_checks),
            (CUSTOMER_LTV.name, customer_ltv, [ltv_check]),
            (TOP_PRODUCTS.name, top_products, [has_rows("top_products_exist")]),
        ]
    )


def report_results(results_df: DataFrame, strict: bool = False) -> list[Row]:
    """Log and return all check results. If `strict`, failures then raise `QualityError`."""
    results = results_df.collect()
    for row in results:
        level, status = (
            (logging.INFO, "passed") if row.passed else (logging.WARNING, "failed")
        )
        log.log(
            level,
            "%s on %s %s: %s",
            row.check_name,
            row.table_name,
            status,
            row.observed,
        )
    failed_checks = [
        f"{row.check_name} on {row.table_name}" for row in results if not row.passed
    ]
    if strict and failed_checks:
        raise QualityError(f"Failed checks: {', '.join(failed_checks)}")
    return results
