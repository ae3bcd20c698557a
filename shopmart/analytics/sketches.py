"""Approximate aggregations that use mergeable sketches to avoid a full shuffle or sort."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from shopmart.functions.dates import Span
from shopmart.functions.frames import union_by_name
from shopmart.functions.parsing import leading_integer
from shopmart.operators.joins import frequent_values, join_dimensions
from shopmart.schemas import MONEY

# A theta sketch with 2^14 hashes is exact up to that many buyers, with a 0.8% standard error
# above it. The estimate depends only on the set of buyers, not on input order.
THETA_PRECISION = 14
# A KLL sketch of this size has a rank error of at most 0.07% with 99% confidence.
KLL_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_buyers(
    sales: DataFrame, span: Span, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing windows ending on each day in `span`.

    Orders are aggregated into daily sketches, and only those are replicated across windows.
    """
    daily_sketches = (
        sales.dropna(subset=["customer_id", "order_date"])
        .groupBy(col("order_date").alias("sold_on"))
        .agg(theta_sketch_agg("customer_id", THETA_PRECISION).alias("sketch"))
    )
    exploded = (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(windows) - 1)))
        )
        .withColumn("order_date", date_add("sold_on", "age"))
        .filter(span.contains("order_date"))
    )

    def estimate_buyers(days: int) -> Column:
        union = theta_union_agg(when(col("age") < days, col("sketch")), THETA_PRECISION)
        return theta_sketch_estimate(union).alias(f"buyers_{days}d")

    date_spine = span.calendar(sales.sparkSession, "order_date")
    return (
        union_by_name([date_spine, exploded])
        .groupBy("order_date")
        .agg(*map(estimate_buyers, windows))
    )


def estimate_order_value_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and category.

    Amounts are sketched as integer cents, so every estimate is a value present in the input.
    """
    amounts = sales.filter(col("total_amount").isNotNull()).select(
        "order_id",
        "product_id",
        trunc("order_date", "month").alias("order_month"),
        (col("total_amount") * 100).cast("long").alias("cents"),
    )

    def get_quantile(name: str) -> Column:
        cents = kll_sketch_get_quantile_bigint("sketch", lit(QUANTILES[name]))
        return (cents.cast("decimal(18,0)") / 100).cast(MONEY).alias(name)

    return (
        join_dimensions(
            amounts,
            "order_id",
            {"product_id": products.select("product_id", "category")},
        )
        .groupBy("order_month", "category")
        .agg(
            count("*").alias("orders"),
            kll_sketch_agg_bigint("cents", KLL_SIZE).alias("sketch"),
        )
        .select("order_month", "category", "orders", *map(get_quantile, QUANTILES))
    )


def find_hot_keys(
    raw_df: DataFrame,
    id_columns: Sequence[str] = ("customer_id", "product_id"),
    guaranteed_share: float = 0.005,
    min_share: float = 0.004,
) -> DataFrame:
    """Find IDs that account for a large share of a raw table's rows, in one scan with no sort.

    IDs at or above `guaranteed_share` are always reported; IDs below `min_share` never are.
    """
    max_error = (guaranteed_share - min_share) / 2

    def find_heavy_hitters(name: str) -> Column:
        values = frequent_values(
            leading_integer(col(name)), ceil(1 / min_share), max_error
        )
        return struct(lit(name).alias("column_name"), values.alias("values"))

    return (
        raw_df.agg(
            count("*").alias("rows"),
            array(*map(find_heavy_hitters, id_columns)).alias("columns"),
        )
        .select("rows", inline("columns"))
        .select(
            "rows", "column_name", inline("values").alias("key_id", "estimated_rows")
        )
        .filter(col("estimated_rows") >= (min_share + max_error) * col("rows"))
        .dropna(subset="key_id")
        .drop("rows")
    )
