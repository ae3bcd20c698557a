"""Ranks and running totals over groups of any size, up to an entire table.

A window function sorts each group in a single task, which fails on skewed data such as a customer
with a third of all orders. Here the rows are range-partitioned evenly, the window runs within each
partition, and a group that spans partitions is offset by its aggregates from the preceding ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from shopmart.session import shuffle_partitions
from shopmart.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each group's preceding rows, excluding the current row.

    `order_by` must have no ties within a group. A group's first row gets 0 for each sum and null
    for each maximum, and summing `lit(1)` gives a zero-based row number.
    """
    maxima = maxima or {}
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offsets_df = _partition_offsets(partitioned_df, group_by, sums, maxima)
    window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col("_carry")
    aggregates = {
        name: coalesce(F.sum(expr).over(window), lit(0))
        + coalesce(offset[name], lit(0))
        for name, expr in sums.items()
    } | {
        name: greatest(F.max(expr).over(window), offset[name])
        for name, expr in maxima.items()
    }
    # Only a partition's first group can start earlier, so each partition has at most one offset.
    return (
        partitioned_df.repartitionById(shuffle_partitions(df.sparkSession), "_slice")
        .withColumn("_piece", struct("_slice", *group_by))
        .join(broadcast(offsets_df), "_piece", "left")
        .select(*df.columns, *[expr.alias(name) for name, expr in aggregates.items()])
    )


def _partition_offsets(
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """For each partition and group, aggregate the group's rows in preceding partitions, if any."""
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    partial_aggregates = partitioned_df.groupBy("_slice", *group_by).agg(
        *[
            agg_funcs[name](expr).alias(name)
            for name, expr in {**sums, **maxima}.items()
        ]
    )
    window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        agg_func(name).over(window).alias(name) for name, agg_func in agg_funcs.items()
    ]
    return (
        partial_aggregates.select(
            struct("_slice", *group_by).alias("_piece"),
            struct(*offsets).alias("_carry"),
            count("*").over(window).alias("_earlier_pieces"),
        )
        .filter("_earlier_pieces > 0")
        .drop("_earlier_pieces")
    )
