"""Split large candidate groups by prefix filtering, without losing any similar pair.

Pages dominated by one site's boilerplate collide in many MinHash bands, although few are near
duplicates. They are separated by their rare shingles, using the prefix and positional filters of
Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).

Sort each set by ascending document frequency and take the first shingle that two sets share. The
shingles before it in one set are absent from the other, so the intersection is limited to the
`left` shingles from that one onward. Their Jaccard similarity is therefore at most
`left / (size + other_position)`, where `other_position` is its zero-based index in the other set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead, min_by, row_number

from shopmart.llm.tasks import Batches, Columns, iter_blocks, map_batches
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import Scratch


def rare_shingle_groups(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return `group`, `doc_id` and `hub` rows such that every similar pair shares a group.

    `sets` has `doc_id` and `shingles` (64-bit hashes packed as bytes); duplicate rows count once.
    Each group corresponds to one shingle, and holds the documents for which it could be the first
    shingle shared with a similar set. The `hub` is the member with the fewest rarer shingles, and
    so the most likely to be similar to the others.
    """

    def may_reach_threshold(other_position: Column | int) -> Column:
        union = col("size") + other_position
        return col("left") * threshold.denominator >= union * threshold.numerator

    prefixes = scratch.store(
        _ranked_shingles(sets, scratch).filter(may_reach_threshold(0))
    )
    position = col("size") - col("left")
    # A shingle with the same predecessor in every member cannot be any pair's first shared shingle.
    can_be_first = expr("count(ahead) < count(*) OR min(ahead) != max(ahead)")
    groups = (
        prefixes.groupBy("shingle")
        .agg(
            F.min(position).alias("least_before"),
            min_by("doc_id", position).alias("hub"),
            ((count("*") > 1) & can_be_first).alias("is_needed"),
        )
        .filter("is_needed")
    )
    return (
        join_dimensions(prefixes, "doc_id", {"shingle": scratch.store(groups)}, "inner")
        .filter(may_reach_threshold(col("least_before")))
        .select(col("shingle").alias("group"), "doc_id", "hub")
    )


def _ranked_shingles(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank each document's shared shingles by document frequency.

    In rarest-first order, `left` counts the shingles from the current one onward, and `ahead` is
    the preceding shingle.
    """
    deduped = sets.groupBy("doc_id").agg(F.min("shingles").alias("shingles"))
    exploded = scratch.store(
        map_batches(deduped, _explode_shingles, "doc_id long, size long, shingle long")
    )
    doc_freqs = scratch.store(exploded.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    rank_columns = {
        "left": row_number().over(frequency_window).cast("long"),
        "ahead": lead("shingle").over(frequency_window),
    }
    return (
        join_dimensions(exploded, "doc_id", {"shingle": doc_freqs}, "inner")
        .withColumns(rank_columns)
        .drop("count")
    )


def _explode_shingles(batches: Batches) -> Iterator[Columns]:
    for block in iter_blocks(batches, column="shingles"):
        sets = [
            np.frombuffer(value.as_buffer(), np.int64) for value in block["shingles"]
        ]
        sizes = [len(shingles) for shingles in sets]
        yield {
            "doc_id": np.repeat(block["doc_id"].to_numpy(), sizes),
            "size": np.repeat(sizes, sizes),
            "shingle": np.concatenate(sets),
        }
