"""Exact substring deduplication using suffix arrays over content-partitioned shards.

A corpus-wide suffix array does not fit on one machine, and sharding by document would miss
cross-shard duplicates. Text is therefore partitioned so that identical windows are co-located:

1. A window's anchor is its minimizer (the substring with the lowest hash). Identical windows share
   an anchor, so text whose anchors occur only once has no duplicates and is filtered out.
2. One occurrence of each anchor is chosen as its partition key (`home`). Consecutive windows with
   the same key are shuffled as one passage, which co-locates all copies of a text unfragmented.
3. The passages of several keys form a shard. Identical windows are adjacent in its suffix array,
   and all but the earliest are duplicates. Hashes are only used for routing; matching is byte-exact.
4. A skewed key that is too large for one shard is salted across several. The earliest occurrences
   in each of those go through the same steps again, until every key fits in a shard.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shopmart.functions.frames import union_by_name
from shopmart.llm.arrays import (
    ngram_hashes,
    merge_spans,
    mix_hash,
    lengths_to_offsets,
    run_offsets,
    sliding_extreme,
)
from shopmart.llm.corpus import drop_null_ids, select_texts
from shopmart.llm.suffix_array import permuted_lcp_array, suffix_array
from shopmart.llm.tasks import (
    Batches,
    Columns,
    flatten_list_array,
    to_list_array,
    map_batches,
    map_blocks,
    map_groups,
)
from shopmart.llm.texts import TextBlock
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import Scratch, freeing_shuffles, materialize

SHARD_BYTES = 1 << 20
END, SEPARATOR, FIRST_BYTE = 0, 1, 2
SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, window: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a lower `doc_id`, or at a lower offset in the same document.
    Occurrences may overlap but never cross documents. Returns `doc_id`, `n_bytes`, the maximal
    `removed` byte spans and the `kept` bytes, which may contain partial UTF-8 characters.
    Duplicate rows count as one document and get identical results. Rows with a null `doc_id` are
    left intact and excluded from matching. `shard_bytes` bounds task memory without affecting results.
    """
    if not 1 <= 4 * window <= shard_bytes:
        raise ValueError("A shard must hold at least four windows of at least one byte")
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    passages = _split_into_passages(drop_null_ids(texts), window, shard_bytes)
    anchor = max(2 * window // 5, 1)
    duplicate_dfs = []
    with freeing_shuffles(spark), Scratch(spark, "repeats") as scratch:
        while not duplicate_dfs or not passages.isEmpty():
            classified = _classify_spans(
                passages, window, anchor, shard_bytes, scratch, seed=len(duplicate_dfs)
            )
            duplicate_dfs.append(classified.filter(col("text").isNull()))
            passages = classified.filter(col("text").isNotNull()).drop("end")
            # Any number of distinct windows can share a short anchor, so later passes use the full window.
            anchor = window
        spans = collect_list(struct("start", "end")).alias("spans")
        removed = materialize(union_by_name(duplicate_dfs).groupBy("doc_id").agg(spans))
    schema = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    return map_blocks(
        texts.join(removed, "doc_id", "left"), _remove_spans, schema, SHARD_BYTES
    )


def _split_into_passages(texts: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Split each text into overlapping passages of up to `max_windows` windows to bound row size."""

    def build_passage(start: Column) -> Column:
        text = col("text").substr(start + 1, lit(max_windows + window - 1))
        return struct(start.cast("long").alias("start"), text.alias("text"))

    last_start = length("text") - window
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(max_windows)))
    return texts.select("doc_id", inline(transform(starts, build_passage)))


def _classify_spans(
    passages: DataFrame,
    window: int,
    anchor: int,
    shard_bytes: int,
    output_scratch: Scratch,
    seed: int,
) -> DataFrame:
    """Return confirmed duplicate spans (null `text`) and unresolved spans (non-null `text`)."""
    with Scratch(passages.sparkSession, "shards") as scratch:
        routes = _route_passages(passages, window, anchor, shard_bytes, scratch)
        sizes = (
            routes.select(inline("routes"))
            .groupBy("home")
            .agg(F.sum("size").alias("size"))
        )
        salt_counts = sizes.select(
            "home", ceil(col("size") / shard_bytes).alias("parts")
        )
        routed = (
            passages.join(routes, ["doc_id", "start"])
            .select("doc_id", "start", inline(transform("routes", _extract_excerpt)))
            .withColumn("start", col("start") + col("skip"))
            .withColumn("place", xxhash64(lit(seed), "doc_id", "start"))
        )
        salted = join_dimensions(
            routed, "place", {"home": scratch.store(salt_counts.filter("parts > 1"))}
        ).select(
            xxhash64("home", pmod("place", "parts")).alias("lot"),
            col("parts").isNotNull().alias("is_split"),
            *["doc_id", "start", "text"],
        )
        search = partial(_search_shards, window=window, shard_bytes=shard_bytes)
        schema = "doc_id long, start long, end long, text binary"
        return output_scratch.store(map_groups(salted, "lot", [], search, schema))


def _extract_excerpt(route: Column) -> Column:
    text = col("text").substr(route["skip"] + 1, route["size"])
    return struct(
        route["home"].alias("home"), route["skip"].alias("skip"), text.alias("text")
    )


def _route_passages(
    passages: DataFrame,
    window: int,
    anchor: int,
    shard_bytes: int,
    output_scratch: Scratch,
) -> DataFrame:
    """Map byte ranges to partition keys (`home`) for each passage that may contain a duplicate."""
    # Sized so that one key's distinct windows fill only part of a shard, even as separate passages.
    bucket_bytes = shard_bytes // (4 * window)
    location_hash = xxhash64(
        "doc_id", floor((col("start") + col("skip")) / bucket_bytes)
    )
    schema = "doc_id long, start long, anchor long, skip int, windows int"
    with Scratch(passages.sparkSession, "anchors") as scratch:
        find_runs = partial(_anchored_runs, window=window, anchor=anchor)
        runs = scratch.store(map_blocks(passages, find_runs, schema, size=1 << 16))
        partition_keys = runs.groupBy("anchor").agg(
            F.min(location_hash).alias("home"), count("*").alias("runs")
        )
        partition_keys = scratch.store(partition_keys.filter("runs > 1").drop("runs"))
        runs_by_passage = (
            join_dimensions(
                runs.withColumn("place", location_hash),
                "place",
                {"anchor": partition_keys},
                "inner",
            )
            .groupBy("doc_id", "start")
            .agg(
                sort_array(collect_set(struct("skip", "windows", "home"))).alias("runs")
            )
        )
        schema = "doc_id long, start long, routes array<struct<home: long, skip: int, size: int>>"
        return output_scratch.store(
            map_batches(
                runs_by_passage, partial(_merge_adjacent_runs, window=window), schema
            )
        )


def _anchored_runs(block: pa.RecordBatch, window: int, anchor: int) -> Columns:
    """Return the runs of consecutive windows that share an anchor."""
    texts = TextBlock(block["text"], ending=b"")
    hashes = ngram_hashes(
        mix_hash(np.arange(256)).take(np.frombuffer(texts.data, np.uint8)), anchor
    )
    ngrams_per_window = window - anchor + 1
    minimizers = sliding_extreme(np.minimum, hashes, ngrams_per_window)
    boundaries = np.union1d(run_offsets(minimizers), texts.offsets)
    row_indices = texts.text_at(boundaries[:-1])
    counts = (
        np.minimum(boundaries[1:], texts.offsets[row_indices + 1] - window + 1)
        - boundaries[:-1]
    )
    # A run can only contain internal duplicates if its anchor occurs in it twice. Emit such runs twice.
    runs = np.flatnonzero(counts > 0)
    runs = np.repeat(
        runs,
        1
        + _is_repeated_anchor(
            hashes, minimizers, ngrams_per_window, minimizers[boundaries[runs]]
        ),
    )
    return {
        "doc_id": block["doc_id"].take(row_indices[runs]),
        "start": block["start"].take(row_indices[runs]),
        "anchor": minimizers[boundaries[runs]].view(np.int64),
        "skip": boundaries[runs] - texts.offsets[row_indices[runs]],
        "windows": counts[runs],
    }


def _is_repeated_anchor(
    hashes: np.ndarray,
    minimizers: np.ndarray,
    ngrams_per_window: int,
    anchors: np.ndarray,
) -> np.ndarray:
    """Return a mask of the anchors that are selected twice in a row at different positions."""
    if not len(anchors):
        return np.zeros(0, bool)
    selected = hashes[
        hashes
        == sliding_extreme(
            np.maximum, np.pad(minimizers, ngrams_per_window - 1), ngrams_per_window
        )
    ]
    return np.isin(anchors, selected[1:][selected[1:] == selected[:-1]])


def _merge_adjacent_runs(batches: Batches, window: int) -> Iterator[Columns]:
    """Merge adjacent runs with the same partition key into a single route."""
    for batch in batches:
        offsets, runs = flatten_list_array(batch["runs"])
        run_starts, counts, partition_keys = (
            field.to_numpy() for field in runs.flatten()
        )
        passage_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        boundaries = run_offsets(
            passage_indices,
            partition_keys,
            run_starts - lengths_to_offsets(counts)[:-1],
        )
        first_indices = boundaries[:-1]
        sizes = np.add.reduceat(counts, first_indices, dtype=np.int32) + window - 1
        routes = {
            "home": partition_keys[first_indices],
            "skip": run_starts[first_indices],
            "size": sizes,
        }
        yield {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "routes": to_list_array(np.searchsorted(boundaries, offsets), routes),
        }


def _search_shards(
    passages: pa.RecordBatch, lots: np.ndarray, window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Pack whole passage groups into shards and search each. `lots` holds the group offsets."""
    byte_offsets = lengths_to_offsets(pc.binary_length(passages["text"]).to_numpy())[
        lots[:-1]
    ]
    for low, high in pairwise(lots[run_offsets(byte_offsets // (shard_bytes // 2))]):
        yield _search_shard(passages[low:high], window)


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    texts = TextBlock(shard["text"])
    sizes = np.diff(texts.offsets)
    symbols = np.frombuffer(texts.data, np.uint8) + np.uint16(FIRST_BYTE)
    symbols[texts.offsets[1:] - 1] = SEPARATOR
    symbols[-1] = END
    remaining_bytes = np.repeat(texts.offsets[1:] - 1, sizes) - np.arange(len(symbols))
    order = suffix_array(symbols)
    group_starts = np.flatnonzero(
        permuted_lcp_array(symbols, order, remaining_bytes)[order] < window
    )

    doc_ids = shard["doc_id"].to_numpy()
    shifts = shard["start"].to_numpy() - texts.offsets[:-1]
    doc_ranks = np.searchsorted(np.sort(doc_ids), doc_ids)
    positions = np.repeat((doc_ranks << 32) + shifts, sizes)[order] + order
    earliest = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[positions > earliest]] = True
    is_split = np.repeat(shard["is_split"].to_numpy(zero_copy_only=False), sizes)
    is_unresolved = is_split & ~is_duplicate & (remaining_bytes >= window)

    boundaries = run_offsets(is_duplicate, is_unresolved)
    should_emit = (is_duplicate | is_unresolved)[boundaries[:-1]]
    starts = boundaries[:-1][should_emit]
    ends = boundaries[1:][should_emit] + window - 1
    row_indices = texts.text_at(starts)
    return {
        "doc_id": doc_ids[row_indices],
        "start": starts + shifts[row_indices],
        "end": ends + shifts[row_indices],
        "text": [
            texts.data[a:b] if is_unresolved[a] else None for a, b in zip(starts, ends)
        ],
    }


def _remove_spans(block: pa.RecordBatch) -> Columns:
    texts = TextBlock(block["text"])
    offsets, spans = flatten_list_array(block["spans"])
    shifts = np.repeat(texts.offsets[:-1], np.diff(offsets))
    starts, ends = merge_spans(
        *(field.to_numpy() + shifts for field in spans.flatten())
    )
    offsets = np.searchsorted(starts, texts.offsets)
    deduplicated_texts = []
    for (text_start, text_end), (low, high) in zip(
        pairwise(texts.offsets), pairwise(offsets)
    ):
        gaps = zip([text_start, *ends[low:high]], [*starts[low:high], text_end - 1])
        deduplicated_texts.append(b"".join(texts.data[a:b] for a, b in gaps))
    shifts = texts.offsets[texts.text_at(starts)]
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(texts.offsets) - 1,
        "removed": to_list_array(
            offsets, {"start": starts - shifts, "end": ends - shifts}
        ),
        "kept": deduplicated_texts,
    }
