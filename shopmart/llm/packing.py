"""Pack documents into fixed-length training sequences with little padding or truncation.

Following Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer
than a sequence are split, and the chunks are placed by best-fit decreasing bin packing. Chunks of
equal length are interchangeable, so the plan is built from the length histogram alone, and its size
depends on the capacity rather than the corpus. Each chunk is then assigned to a slot by its rank.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from shopmart.functions.frames import create_local_df
from shopmart.llm.arrays import parent_indices, concat_ranges
from shopmart.llm.corpus import select_texts
from shopmart.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    iter_blocks,
    map_batches,
)
from shopmart.llm.tokens import TOKEN_BLOCK_BYTES, Encoder, broadcast_vocabulary
from shopmart.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
# Chunks of equal length are salted into this many buckets, which are ranked independently.
LANES = 4096


class Slots(NamedTuple):
    """Slots for `count` equal-length chunks in consecutive sequences, `abreast` per sequence."""

    length: int
    first_rank: int
    count: int
    abreast: int
    first_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Each output row has `doc_id`, the zero-based chunk index `piece`, `start` within the document,
    `length`, and `token_ids` as little-endian 32-bit integers. Only a document's first chunk can be
    shorter than `capacity`. An empty text yields just the end token. All rows are processed,
    including duplicates and rows with a null `doc_id`.
    """
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)
    chunk_fn = partial(
        _chunk_batches, vocabulary=vocabulary_bc, capacity=capacity, end_id=end_id
    )
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(select_texts(docs), chunk_fn, schema)


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, replacing those columns if they exist.

    `chunks` must have `doc_id`, `piece` and `length`. Sequences are numbered from 0 and filled
    without gaps. Ties in length are broken by a hash of the IDs, independent of partitioning.
    """
    salt = pmod(xxhash64("doc_id", "piece"), lit(LANES)).alias("lane")
    salted = chunks.drop("sequence_id", "offset").select(
        "length", salt, struct("*").alias("row")
    )
    salted = materialize(salted)
    # Clamping bounds the histogram size even if the lengths are invalid.
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    plan = plan_slots(dict(salted.groupBy(clamped_length).count().collect()), capacity)
    schema = StructType([StructField(name, LongType()) for name in Slots._fields])

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    buckets = salted.groupBy("length", "lane").count()
    buckets = buckets.select(
        "length", "lane", (running_total - col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted.join(buckets, ["length", "lane"])
        .withColumn("rank", col("earlier") + row_number().over(bucket_window) - 1)
        .join(broadcast(create_local_df(chunks.sparkSession, plan, schema)), "length")
        .filter("rank >= first_rank AND rank < first_rank + count")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV abreast AS sequence_id",
            "first_offset + (rank - first_rank) % abreast * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its chunks' `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit decreasing plan, handling each run of identically filled sequences at once.

    Each length adds at most two runs, and a run holds fewer than sqrt(2 * capacity) distinct
    lengths, so the plan has fewer than (2 * capacity) ** 1.5 entries.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    # Each run is a tuple of (free capacity, first sequence ID, number of sequences).
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, total in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < total:
            free, first_seq, run_length = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free // length, total - placed)
            n_seqs = min(run_length, (total - placed) // per_seq)
            plan.append(
                Slots(
                    length,
                    placed,
                    n_seqs * per_seq,
                    per_seq,
                    first_seq,
                    capacity - free,
                )
            )
            placed += n_seqs * per_seq
            insort(runs, (free - per_seq * length, first_seq, n_seqs))
            if n_seqs < run_length:
                insort(runs, (free, first_seq + n_seqs, run_length - n_seqs))
    return plan


def _chunk_batches(
    batches: Batches, vocabulary: Broadcast, capacity: int, end_id: int
) -> Iterator[Columns]:
    encoder = None
    for block in iter_blocks(batches, TOKEN_BLOCK_BYTES):
        encoder = encoder or Encoder(vocabulary.value)
        offsets, ids = encoder.encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)
        chunk_counts = -(-lengths // capacity)
        doc_idx = parent_indices(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        starts = np.maximum(
            lengths[doc_idx] - (chunk_counts[doc_idx] - chunk_idx) * capacity, 0
        )
        chunk_offsets = np.append(offsets[doc_idx] + starts, len(ids))
        yield {
            "doc_id": block["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": starts,
            "length": np.diff(chunk_offsets),
            "token_ids": to_binary_array(chunk_offsets, ids),
        }
