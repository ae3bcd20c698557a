"""Recommend the unpurchased products that each customer is most likely to buy next.

The model assumes that each customer makes a fixed share of purchases (`loyalty`) in one preferred
subcategory and otherwise buys by popularity. A product's score is therefore its popularity times
the customer's affinity lift for its category (the `shelf` column). The top products are always
among the most popular unpurchased ones, either overall or in a category the customer has bought
from. Scoring only those candidates gives the exact top k without a customer-product cross join.
"""

from datetime import date
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from shopmart.functions.dates import day
from shopmart.models.backtest import Backtest, is_within_days_after
from shopmart.operators.joins import join_dimensions
from shopmart.operators.running import with_running_aggregates
from shopmart.sources.scratch import materialize

# Catch-all category containing every product. Subcategory names are lowercased, so cannot collide.
ALL_CATEGORIES = "ALL"
# Purchases are bucketed by position so that no row has to hold a customer's entire history.
POSITIONS_PER_BUCKET = 256
MAX_LOYALTY = 0.95


def backtest_recommendations(
    sales: DataFrame, products: DataFrame, cutoff: date | None, top_k: int = 10
) -> Backtest:
    """Recommend `top_k` products to each customer who bought by `cutoff`, and flag holdout hits.

    The baseline recommends the most popular products that the customer has not purchased.
    """
    orders = sales.select(
        "order_id", "customer_id", "product_id", "order_date"
    ).dropna()
    purchases = materialize(
        join_dimensions(
            orders, "order_id", {"product_id": products.select("product_id")}, "inner"
        )
        .groupBy("customer_id", "product_id")
        .agg(
            bool_or(col("order_date") <= day(cutoff)).alias("is_history"),
            bool_or(is_within_days_after("order_date", cutoff)).alias("hit"),
        )
    )
    history = purchases.filter("is_history").select("customer_id", "product_id")
    positions = materialize(_assign_product_positions(history, products))
    purchased = materialize(_purchased_positions(history, positions))
    preferences = materialize(
        _category_preferences(purchased, positions, history.count())
    )
    loyalty = _estimate_loyalty(preferences)
    candidates = _generate_candidates(
        preferences.withColumn("boost", _affinity_lift(loyalty)),
        purchased,
        positions,
        top_k,
    )

    def rank_by(score_col: str) -> Column:
        window = Window.partitionBy("customer_id").orderBy(
            desc(score_col), "product_id"
        )
        return row_number().over(window)

    is_recommended = col("rank") <= top_k
    is_baseline = col("baseline_rank") <= top_k
    ranked = materialize(
        candidates.withColumns(
            {"rank": rank_by("score"), "baseline_rank": rank_by("buyers")}
        )
        .filter(is_recommended | is_baseline)
        .join(purchases.filter("hit"), ["customer_id", "product_id"], "left")
        .fillna({"hit": False})
    )
    hits = (
        ranked.filter("hit")
        .agg(count_if(is_recommended), count_if(is_baseline))
        .first()
    )
    recommendations = ranked.filter(is_recommended).select(
        "customer_id", "rank", "product_id", "hit"
    )
    return Backtest(
        recommendations,
        "hits",
        *hits,
        model={"loyalty": loyalty},
        tables={"shelves": positions}
    )


def _assign_product_positions(history: DataFrame, products: DataFrame) -> DataFrame:
    """Assign a global position to each category-product pair, by category and then popularity."""
    categories = array_compact(array(lit(ALL_CATEGORIES), lower("subcategory")))
    popularity = (
        history.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .join(products, "product_id")
        .select(explode(categories).alias("shelf"), "product_id", "buyers")
    )
    sort_order = [asc("shelf"), desc("buyers"), asc("product_id")]
    return with_running_aggregates(popularity, [], sort_order, {"place": lit(1)})


def _position_bucket(position: Column) -> Column:
    return floor(position / POSITIONS_PER_BUCKET)


def _purchased_positions(history: DataFrame, positions: DataFrame) -> DataFrame:
    positions_by_product = positions.groupBy("product_id").agg(
        collect_list(struct("shelf", "place")).alias("at")
    )
    return (
        join_dimensions(
            history, "customer_id", {"product_id": positions_by_product}, "inner"
        )
        .select("customer_id", inline("at"))
        .groupBy(
            "customer_id", "shelf", _position_bucket(col("place")).alias("stretch")
        )
        .agg(collect_list("place").alias("owned"))
    )


def _category_preferences(
    purchased: DataFrame, positions: DataFrame, num_purchases: int
) -> DataFrame:
    """Count products bought per customer and category, adding its position range and share."""
    category_stats = positions.groupBy("shelf").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        (F.sum("buyers") / max(num_purchases, 1)).alias("share"),
    )
    purchase_counts = purchased.groupBy("customer_id", "shelf").agg(
        F.sum(size("owned")).alias("bought")
    )
    return join_dimensions(
        purchase_counts, "customer_id", {"shelf": category_stats}, "inner"
    )


def _estimate_loyalty(preferences: DataFrame) -> float:
    """Estimate loyalty from how far the rate of same-category purchase pairs exceeds chance."""
    purchase_count = col("bought")
    observed_rate, expected_rate = (
        preferences.filter(col("shelf") != ALL_CATEGORIES)
        .groupBy("customer_id")
        .agg(
            F.sum(purchase_count).alias("basket"),
            F.sum(purchase_count * (purchase_count - 1)).alias("same_shelf"),
            F.sum(purchase_count * col("share")).alias("by_chance"),
        )
        .filter("basket > 1")
        .selectExpr(
            "avg(same_shelf / basket / (basket - 1))", "avg(by_chance / basket)"
        )
        .first()
    )
    if observed_rate is None or observed_rate <= expected_rate:
        return 0.0
    return round(
        min(sqrt((observed_rate - expected_rate) / (1 - expected_rate)), MAX_LOYALTY), 3
    )


def _affinity_lift(loyalty: float) -> Column:
    """Compute a customer's category lift over the average customer using Bayes' rule.

    The `ALL_CATEGORIES` row represents all categories that the customer has never bought from.
    """
    customer_window = Window.partitionBy("customer_id")
    is_purchased = col("shelf") != ALL_CATEGORIES
    share = col("share")
    unpurchased_share = 1 - F.sum(when(is_purchased, share).otherwise(0)).over(
        customer_window
    )
    prior = when(is_purchased, share).otherwise(greatest(unpurchased_share, lit(0)))
    log_likelihood = when(
        is_purchased, col("bought") * log1p(loyalty / (1 - loyalty) / share)
    )
    log_likelihood = log_likelihood.otherwise(0)
    likelihood = exp(log_likelihood - F.max(log_likelihood).over(customer_window))
    # Round so that floating-point summation order does not affect tie-breaking.
    return F.round(
        1
        - loyalty
        + loyalty * likelihood / F.sum(prior * likelihood).over(customer_window),
        6,
    )


def _generate_candidates(
    preferences: DataFrame, purchased: DataFrame, positions: DataFrame, top_k: int
) -> DataFrame:
    """Score at least the `top_k` most popular unpurchased products per customer and category."""
    first_pos = col("first_place")
    last_pos = least("last_place", first_pos + col("bought") + top_k - 1)
    bucket_start = col("stretch") * POSITIONS_PER_BUCKET
    search_range = sequence(
        greatest(first_pos, bucket_start),
        least(last_pos, bucket_start + POSITIONS_PER_BUCKET - 1),
    )
    unpurchased = F.slice(
        array_except(search_range, coalesce("owned", array())), 1, top_k
    )
    candidate_positions = (
        preferences.withColumn(
            "stretch",
            explode(sequence(_position_bucket(first_pos), _position_bucket(last_pos))),
        )
        .join(purchased, ["customer_id", "shelf", "stretch"], "left")
        .select("customer_id", "boost", explode(unpurchased).alias("place"))
    )
    return (
        join_dimensions(
            candidate_positions, "customer_id", {"place": positions}, "inner"
        )
        .groupBy("customer_id", "product_id", "buyers")
        .agg((F.max("boost") * col("buyers")).alias("score"))
    )
