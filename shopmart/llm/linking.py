"""Find connected components of similar documents without materializing the candidate pairs.

Candidates are compared in tiles of bounded size. Each task skips pairs that are already connected
and emits only the edges that merge two components, so its output is smaller than its input.

A group larger than one block is first hashed into overlapping tiles, which connects a large cluster
of near duplicates at linear cost. Unlinked members, those still outside the group's largest
component, are then compared with all other members block by block, so no link is missed. Groups
with many unlinked members are first split by rare shingles, which also preserves every link.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shopmart.llm.minhash import SIGNATURE_TYPE, MinHash
from shopmart.llm.rare_shingles import rare_shingle_groups
from shopmart.llm.tasks import Columns, map_groups
from shopmart.operators.components import connected_components
from shopmart.operators.joins import join_dimensions, bloom_prefilter
from shopmart.sources.scratch import Scratch

# Each block of unlinked members is compared with its whole group. Above this, splitting is cheaper.
MAX_STRAY_BLOCKS = 4
# Comparison budget per member of an overlapping tile. The rest is deferred to the second pass.
TRIES_PER_MEMBER = 16


def link_groups(
    members: DataFrame,
    sketches: DataFrame,
    minhash: MinHash,
    block_weight: int,
    get_shingles: Callable[[DataFrame], DataFrame] | None = None,
    hub: str = "doc_id",
) -> DataFrame:
    """Return the `connected_components` of the similar pairs that share a group.

    `members` must have `group`, `doc_id` and `weight`. `sketches` holds each document's
    `signature`, and pairs that pass the sequential test are linked. If it also has `shingles`,
    pairs must pass the exact comparison too. `get_shingles` returns the `shingles` for a DataFrame
    of ids and is used to split groups with many unlinked members.

    The minimum of the `hub` column identifies the member replicated to all of a group's overlapping
    tiles. By default this is the earliest document (lowest `doc_id`), the most likely original.
    """
    with Scratch(members.sparkSession, "tiles") as scratch:
        n_blocks = ceil(F.sum("weight") / block_weight).alias("blocks")
        sizes = scratch.store(
            members.groupBy("group").agg(n_blocks, F.min(hub).alias("hub"))
        )
        members = join_dimensions(
            members.drop("hub"), "doc_id", {"group": sizes}, "inner"
        )
        components = connected_components(
            _find_links(_assign_overlapping_tiles(members), sketches, minhash)
        )
        if sizes.filter("blocks > 1").isEmpty():
            return components
        large_group_members = scratch.store(
            members.filter("blocks > 1")
            .join(components.toDF("doc_id", "label"), "doc_id", "left")
            .withColumn("label", coalesce("label", "doc_id"))
        )
        disconnected = scratch.store(
            _find_disconnected_groups(large_group_members, block_weight)
        )
        if disconnected.isEmpty():
            return components

        def get_members(groups: DataFrame) -> DataFrame:
            return join_dimensions(
                large_group_members, "doc_id", {"group": groups}, "inner"
            )

        sketches = bloom_prefilter(sketches, large_group_members.select("doc_id"))
        needs_split = col("stray_blocks") > MAX_STRAY_BLOCKS
        if get_shingles and not disconnected.filter(needs_split).isEmpty():
            subgroups = _split_by_rare_shingles(
                get_members(disconnected.filter(needs_split)),
                get_shingles,
                minhash,
                scratch,
            )
            subgroup_components = link_groups(
                subgroups, sketches, minhash, block_weight, hub="hub"
            )
            components, disconnected = components.union(
                subgroup_components
            ), disconnected.filter(~needs_split)
        edges = _find_links(
            _assign_unlinked_tiles(get_members(disconnected)), sketches, minhash
        )
        return connected_components(components.union(edges))


def _split_by_rare_shingles(
    labeled_members: DataFrame,
    get_shingles: Callable[[DataFrame], DataFrame],
    minhash: MinHash,
    scratch: Scratch,
) -> DataFrame:
    """Return the members of the `rare_shingle_groups` that still span multiple components."""
    docs = scratch.store(labeled_members.select("doc_id", "weight", "label").distinct())
    groups = rare_shingle_groups(
        get_shingles(docs.select("doc_id")), minhash.ratio, scratch
    )
    members = scratch.store(groups.join(docs, "doc_id"))
    is_disconnected = (F.min("label") != F.max("label")).alias("is_open")
    disconnected = (
        members.groupBy("group").agg(is_disconnected).filter("is_open").select("group")
    )
    return join_dimensions(
        members.drop("label"), "doc_id", {"group": scratch.store(disconnected)}, "inner"
    )


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to up to two tiles, and replicate the hub to all of its group's tiles."""
    hashed_tiles = array_distinct(
        array(_hash_to_block("blocks", seed=0), _hash_to_block("blocks", seed=1))
    )
    tiles = when(col("doc_id") == col("hub"), _block_indices("blocks")).otherwise(
        hashed_tiles
    )
    return members.withColumn("tile", explode(tiles)).select(
        xxhash64("group", "tile").alias("tile"),
        (col("blocks") > 1).alias("is_preliminary"),
        lit(False).alias("is_passive"),
        "doc_id",
        col("doc_id").alias("label"),
    )


def _find_disconnected_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return multi-component groups with their largest component and the block count outside it."""
    unlinked_blocks = ceil((F.sum("weight") - F.max("weight")) / block_weight)
    return (
        members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("label", "weight").alias("largest"),
            unlinked_blocks.alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )


def _assign_unlinked_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each block of unlinked members with every block of their group."""

    def assign_tiles(
        df: DataFrame, unlinked_block: Column, group_block: Column, is_passive: bool
    ) -> DataFrame:
        return df.withColumns({"across": unlinked_block, "down": group_block}).select(
            xxhash64("group", "across", "down").alias("tile"),
            lit(False).alias("is_preliminary"),
            lit(is_passive).alias("is_passive"),
            "doc_id",
            "label",
        )

    unlinked = members.filter("label != largest")
    return assign_tiles(
        unlinked,
        _hash_to_block("stray_blocks"),
        explode(_block_indices("blocks")),
        False,
    ).union(
        assign_tiles(
            members,
            explode(_block_indices("stray_blocks")),
            _hash_to_block("blocks"),
            True,
        )
    )


def _hash_to_block(count: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "group", "doc_id"), count)


def _block_indices(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _find_links(
    assignments: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    link_fn = partial(_link_tiles, minhash=minhash)
    tile_members = assignments.join(sketches, "doc_id")
    return map_groups(
        tile_members,
        "tile",
        ["is_passive", "doc_id"],
        link_fn,
        "node long, parent long",
    )


def _link_tiles(
    seated: pa.RecordBatch, tiles: np.ndarray, minhash: MinHash
) -> Iterator[Columns]:
    """Yield the edges that merge components within each tile.

    `seated` holds the members grouped by tile, and `tiles` holds the tile offsets. Active members
    are compared with the tile's passive members, or with each other if there are none.
    """
    signatures = np.frombuffer(
        b"".join(seated["signature"].to_pylist()), SIGNATURE_TYPE
    )
    signatures = signatures.reshape(len(seated), -1)
    shingles = None
    if "shingles" in seated.schema.names:
        shingles = [
            np.frombuffer(value.as_buffer(), np.uint64) for value in seated["shingles"]
        ]
    is_passive = seated["is_passive"].to_numpy(zero_copy_only=False)
    labels = seated["label"].to_numpy().copy()
    nodes, parents = [], []
    for start, end in pairwise(tiles.tolist()):
        passive_start = end - np.count_nonzero(is_passive[start:end])
        tile_labels = labels[start:end]
        budget = (
            TRIES_PER_MEMBER * len(tile_labels)
            if seated["is_preliminary"][start].as_py()
            else np.inf
        )
        for row in range(start, passive_start):
            scan_start = passive_start if passive_start < end else row + 1
            candidates = scan_start + np.flatnonzero(
                labels[scan_start:end] != labels[row]
            )
            budget -= len(candidates)
            if budget < 0:
                break
            if len(candidates):
                candidates = minhash.survivors(signatures, row, candidates)
            if len(candidates) and shingles:
                candidates = candidates[
                    minhash.are_similar(
                        shingles[row], [shingles[i] for i in candidates]
                    )
                ]
            if len(candidates):
                merged_labels = list(set(labels[candidates].tolist()))
                nodes += merged_labels
                parents += [labels[row]] * len(merged_labels)
                tile_labels[np.isin(tile_labels, merged_labels, kind="sort")] = labels[
                    row
                ]
                if (tile_labels == labels[row]).all():
                    break
    yield {"node": nodes, "parent": parents}
