"""Distributed connected components for graphs of any size.

Each iteration repoints every edge to its parent's minimum neighbour, then contracts the edges in
each partition. These are the large-star and (a stronger form of) the small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014), so even long chains converge quickly.
"""

import logging
from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, greatest, least, posexplode

from shopmart.functions.kernels import contract_edges
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected `node` with the minimum node id in its component as `parent`.

    `input_edges` must have two non-null bigint columns. The minimum node of a component has no row
    of its own. Each iteration releases the edges stored by the previous one.
    """
    spark = input_edges.sparkSession
    endpoints = [
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("parent"),
    ]
    scratch = Scratch(spark, "components")
    edges = scratch.store(input_edges.select(*endpoints).filter("node != parent"))
    # The edge count never grows, so the initial count can size the partitions for all iterations.
    num_partitions = max(ceil(edges.count() / edges_per_task), 1)
    for iteration in count(1):
        # Edges that fit in one partition need no shuffle and are fully contracted in one pass.
        partitioned = (
            edges.repartition(num_partitions, "node")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        with scratch:
            scratch = Scratch(spark, "components")
            edges = scratch.store(
                partitioned.mapInArrow(contract_edges, "node long, parent long")
            )
        if num_partitions == 1 or _is_star_forest(edges):
            log.debug(
                "Found the components in %d passes of %d tasks",
                iteration,
                num_partitions,
            )
            return edges
        edges = _compress_paths(edges)


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return join_dimensions(edges, "node", {"parent": grandparents}).select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every non-root node has exactly one edge, i.e. all components are stars."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter("side = 0 AND edges > 1").isEmpty()
