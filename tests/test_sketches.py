"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, collect_set, date_add, lit, trunc

from shopmart.analytics import queries, sketches
from shopmart.functions.dates import Span
from shopmart.functions.parsing import leading_integer
from shopmart.schemas import ORDERS, PRODUCTS
from shopmart.snapshot import Snapshot
from tests.support import collect_sorted_rows


@pytest.fixture(params=["large_shop", "awkward_shop", "empty_shop"])
def shop(spark, request) -> Snapshot:
    return Snapshot(spark, request.getfixturevalue(request.param))


def test_active_buyers(spark, shop):
    sales_by_date = shop.sales().dropna(subset="order_date").groupBy("order_date")
    buyers_by_date = dict(sales_by_date.agg(collect_set("customer_id")).collect())
    estimates = queries.approx_active_buyers(spark, shop.data_dir).collect()

    span = shop.span()
    assert len(estimates) == ((span.last - span.first).days + 1 if span.first else 0)
    for window_end, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts, strict=True):
            window_buyers = [
                ids
                for day, ids in buyers_by_date.items()
                if 0 <= (window_end - day).days < window_days
            ]
            exact_count = len(set().union(*window_buyers))
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_high_cardinality_buyer_estimates_ignore_duplicates_and_row_order(spark):
    span = Span(date(2024, 3, 1), date(2024, 3, 2))
    sales_df = spark.range(400_000).select(
        col("id").alias("customer_id"),
        date_add(lit(span.first), (col("id") % 2).cast("int")).alias("order_date"),
    )
    estimates = collect_sorted_rows(sketches.estimate_active_buyers(sales_df, span))
    assert estimates[1][1:] == pytest.approx((200_000, 400_000, 400_000), rel=0.05)
    assert (
        collect_sorted_rows(
            sketches.estimate_active_buyers(
                sales_df.union(sales_df).repartition(3), span
            )
        )
        == estimates
    )


def test_order_value_quantiles(spark, shop):
    sales_df = shop.sales().join(shop.staged(PRODUCTS), "product_id", "left")
    sorted_sales_df = sales_df.dropna(subset="total_amount").orderBy("total_amount")
    amounts_by_group = defaultdict(list)
    month = trunc("order_date", "month")
    for *group_key, amount in sorted_sales_df.select(
        month, "category", "total_amount"
    ).collect():
        amounts_by_group[tuple(group_key)].append(amount)
    estimates = queries.approx_order_value_quantiles(spark, shop.data_dir).collect()

    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        values = amounts_by_group[row.order_month, row.category]
        assert row.orders == len(values)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert min_rank <= ceil((quantile + 0.002) * len(values))
            assert max_rank >= floor((quantile - 0.002) * len(values))


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    sales_df = spark.range(1_000_000).selectExpr(
        "id AS order_id",
        "1L AS product_id",
        "DATE '2024-03-01' AS order_date",
        "CAST(id AS DECIMAL(18, 2)) AS total_amount",
    )
    products_df = spark.range(0).selectExpr("id AS product_id", "'' AS category")
    estimates = sketches.estimate_order_value_quantiles(sales_df, products_df).first()
    for name, quantile in sketches.QUANTILES.items():
        assert float(estimates[name]) == pytest.approx(quantile * 1_000_000, abs=2_000)


def test_hot_keys(spark, shop):
    raw_df, exact_counts = shop.raw(ORDERS), Counter()
    for column in ("customer_id", "product_id"):
        counts_df = (
            raw_df.groupBy(leading_integer(col(column)))
            .count()
            .toDF("key", "rows")
            .dropna()
        )
        exact_counts.update(
            {(column, key): count for key, count in counts_df.collect()}
        )
    total_rows = raw_df.count()
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_hot_keys(spark, shop.data_dir).collect()
    }

    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.001 * total_rows
