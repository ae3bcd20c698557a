"""Test that skew-aware operators match naive implementations and keep partitions balanced."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id

from shopmart.analytics.affinity import product_pairs
from shopmart.functions.frames import create_local_df
from shopmart.operators.components import connected_components
from shopmart.operators.joins import fits_broadcast, join_dimensions, scan_by_keys
from shopmart.operators.running import with_running_aggregates
from shopmart.schemas import INTEGER, columns
from shopmart.sources.scratch import materialize
from tests.support import rows_moved, collect_sorted_rows, settings


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so small test partitions are not merged into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 1 and another third a null key."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 500 END AS key",
        "nullif(id % 11 - 5, 2) AS amount",
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("without_broadcasts", "many_tasks")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_dimension_join_spreads_hot_keys_across_partitions(spark, how):
    fact_df = skewed_rows(spark)
    dimension_df = spark.range(400).selectExpr("id AS key", "-id AS name")
    joined_df = join_dimensions(fact_df, "id", {"key": dimension_df}, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dimension_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.usefixtures("without_broadcasts")
def test_scan_by_keys_avoids_full_table_scan_and_shuffle(spark):
    df = materialize(spark.range(-(10**5), 10**6, numPartitions=50))
    lookup_keys = [-(2**63), -7, *range(0, 300, 7), 999_000, 999_999, 2**63 - 1]
    with rows_moved(spark) as metrics:
        matched_rows = collect_sorted_rows(
            scan_by_keys(
                df, create_local_df(spark, zip(lookup_keys), columns(id=INTEGER))
            )
        )
    assert matched_rows == list(zip(lookup_keys[1:-1]))
    assert metrics["read"] < 100_000
    assert metrics["shuffled"] < 300


def test_only_small_tables_are_broadcastable(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_aggregates_match_window_functions(spark, group_by):
    df, amount = skewed_rows(spark), col("amount")
    sums = {"position": lit(1), "sum": amount}
    maxima = {"peak": amount - col("id")}
    actual_df = with_running_aggregates(df, group_by, [desc("id")], sums, maxima)

    window = Window.partitionBy(*group_by).orderBy(desc("id"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            name: coalesce(F.sum(expr).over(window), lit(0))
            for name, expr in sums.items()
        }
        | {name: F.max(expr).over(window) for name, expr in maxima.items()}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert largest_task_share(actual_df) < 0.25


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, edges_per_task
):
    nodes = random.Random(1).sample(range(-(10**6), 10**6), 400)
    chain = nodes[:200]
    spokes = nodes[200:390]
    cycle = nodes[390:]
    hub = 2**63 - 1
    edges = [*zip(chain, chain[1:]), *((hub, spoke) for spoke in spokes)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        (cycle[0], cycle[0]),
        (cycle[1], cycle[0]),
    ]
    expected = {
        node: min(component)
        for component in (chain, [hub, *spokes], cycle)
        for node in component
        if node != min(component)
    }
    edges_df = create_local_df(spark, edges, columns(a=INTEGER, b=INTEGER))
    assert collect_sorted_rows(
        connected_components(edges_df, edges_per_task)
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("min_share", "per_shard"), [(0, 10_000), (0, 100), (Fraction(1, 25), 300)]
)
def test_product_pairs_match_brute_force_counts(spark, min_share, per_shard):
    rng = random.Random(2)
    purchases = [
        (rng.randint(1, 200), int(rng.paretovariate(0.6))) for _ in range(1500)
    ]
    purchases += [(0, product) for product in range(-50, 400)] + [(None, 1), (1, None)]
    baskets = defaultdict(set)
    for customer, product in purchases:
        if None not in (customer, product):
            baskets[customer].add(product)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    min_support = max(3, min_share * len(baskets))

    sales_df = create_local_df(
        spark, purchases, columns(customer_id=INTEGER, product_id=INTEGER)
    )
    pairs_df = product_pairs(sales_df, 3, min_share, per_shard)
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_support
    )
    assert expected
    assert (
        collect_sorted_rows(pairs_df, "product_a", "product_b", "buyers_both")
        == expected
    )


def test_full_catalog_basket_does_not_cause_pair_explosion(spark):
    purchases = [(0, product) for product in range(3000)]
    purchases += [
        (buyer, buyer % 50 + offset) for buyer in range(1, 101) for offset in (0, 100)
    ]
    sales_df = create_local_df(
        spark, purchases, columns(customer_id=INTEGER, product_id=INTEGER)
    )
    sales_df = sales_df.union(spark.range(6000).selectExpr("1000 + id", "id % 3000"))
    with rows_moved(spark) as metrics:
        pairs = collect_sorted_rows(
            product_pairs(sales_df, 3, 0, 3020), "product_a", "product_b", "buyers_both"
        )
    assert pairs == [(product, product + 100, 3) for product in range(50)]
    # Fully expanding customer 0's basket would produce 4.5 million pairs.
    assert metrics["shuffled"] + metrics["written"] < 60_000
