"""Product affinity: frequent pairs of products bought by the same customers.

A self-join on purchases would emit every pair in every basket, which for a single reseller is
quadratic in the catalogue size. Instead, products are sharded as in Li et al., "PFP: Parallel
FP-Growth for Query Recommendation" (2008). Each pair is counted in the shard of its less frequent
product, which receives the relevant suffix of each basket once. Counts are complete within a shard,
so tasks only emit pairs that meet the minimum support. The result is exact, and no customer is
capped or excluded.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)

from shopmart.functions.kernels import frequent_pairs
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import Scratch

PURCHASES_PER_SHARD = 2_000_000
_PAIRS_SCHEMA = "product_a long, product_b long, buyers_both long"


def product_pairs(
    sales: DataFrame,
    min_buyers: int = 3,
    min_share: Fraction = Fraction(1, 2000),
    purchases_per_shard: int = PURCHASES_PER_SHARD,
) -> DataFrame:
    """Return pairs bought by at least `min_buyers` customers and `min_share` of all buyers."""
    scratch = Scratch(sales.sparkSession, "affinity")
    purchases = scratch.store(
        sales.select("customer_id", "product_id").dropna().distinct()
    )
    num_customers = purchases.select("customer_id").distinct().count()
    min_support = max(min_buyers, ceil(num_customers * min_share), 1)

    # Prune infrequent products: a pair cannot have more buyers than either of its products.
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    frequent_items = scratch.store(buyer_counts.filter(col("buyers") >= min_support))
    pruned = join_dimensions(
        purchases, "customer_id", {"product_id": frequent_items}, "inner"
    )
    sorted_products = sort_array(collect_list(struct("buyers", "product_id")))[
        "product_id"
    ]
    baskets = pruned.groupBy("customer_id").agg(sorted_products.alias("products"))
    baskets = scratch.store(baskets.select("products").filter("size(products) > 1"))
    pairs = scratch.store(_count_pair_buyers(baskets, min_support, purchases_per_shard))

    # A product has fewer pairs than there are frequent products, so these joins have no hot key.
    for side in "ab":
        pairs = pairs.join(
            frequent_items.toDF(f"product_{side}", f"buyers_{side}"), f"product_{side}"
        )
    denominator = col("buyers_a").cast("double") * col("buyers_b")
    lift = (col("buyers_both").cast("double") * num_customers / denominator).alias(
        "lift"
    )
    return pairs.select(
        "product_a", "product_b", "buyers_both", "buyers_a", "buyers_b", lift
    )


def _count_pair_buyers(
    baskets: DataFrame, min_support: int, purchases_per_shard: int
) -> DataFrame:
    num_shards = _shard_count(baskets, purchases_per_shard)
    shard_ids = transform(
        "products", lambda product: pmod(F.hash(product), lit(num_shards))
    )
    start = array_position("homes", col("shard")).cast("int")
    suffix_shards, suffix = (
        F.slice(name, start, F.size(name)) for name in ("homes", "products")
    )
    positions = transform(
        suffix_shards, lambda shard, i: when(shard == col("shard"), i)
    )
    # The most frequent products sort last, so their suffixes are short and mostly identical.
    return (
        baskets.withColumn("homes", shard_ids)
        .withColumn("shard", explode(array_distinct("homes")))
        .select(
            "shard", suffix.alias("products"), array_compact(positions).alias("places")
        )
        .filter("size(products) > 1")
        .groupBy("shard", "products", "places")
        .agg(count("*").alias("buyers"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda rows: frequent_pairs(rows, min_support), _PAIRS_SCHEMA)
    )


def _shard_count(baskets: DataFrame, purchases_per_shard: int) -> int:
    """Return the default parallelism, doubled until shards average at most the target size."""
    size_counts = baskets.groupBy(F.size("products")).count().collect()
    num_shards = baskets.sparkSession.sparkContext.defaultParallelism
    while (
        sum(n * size * min(size, num_shards) for size, n in size_counts)
        > num_shards * purchases_per_shard
    ):
        num_shards *= 2
    return num_shards
