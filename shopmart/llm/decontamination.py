"""Detect passages in training documents that overlap with a benchmark.

Both sides are fingerprinted as in Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for
Document Fingerprinting" (2003): each window selects the word k-gram with the minimum hash, so texts
that share a full window also share a fingerprint. Each fingerprint stores its surrounding words, so
matches can be extended in both directions after the join without rereading the text.

A Bloom filter of bounded size drops most non-matching fingerprints before the join.
The benchmark itself may be of any size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from shopmart.llm.arrays import ngram_hashes, mix_hash, concat_ranges, sliding_extreme
from shopmart.llm.corpus import drop_null_ids, select_texts
from shopmart.llm.tasks import Columns, to_list_array, map_blocks
from shopmart.llm.texts import TextBlock, WordBlock, byte_class
from shopmart.sources.scratch import Scratch, materialize

WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
MAX_BLOOM_FILTER_CELLS = 1 << 22
FINGERPRINTS_TYPE = """array<struct<
    fingerprint: long, span: long, place: long, before: array<long>, after: array<long>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Return each document's `n_words`, contaminated word `spans` and matching `item_ids`.

    `benchmark` must have `item_id` and `text`. Words are runs of letters, digits and non-ASCII
    characters, with ASCII letters lowercased. A word is contaminated if it is part of a match of
    `window` consecutive words of an item, or of an entire item that is shorter than `window`.
    Spans are maximal, zero-based, end-exclusive word ranges.

    Item ids are sorted as strings, and items with a null id still produce matches. Rows with a null
    `doc_id` are dropped, and duplicate rows get identical results. `gram`, the number of words per
    fingerprint, does not affect the result.
    """
    with Scratch(docs.sparkSession, "winnowing") as scratch:
        items = benchmark.select(
            *[col(name).cast("string") for name in ("item_id", "text")]
        )
        fingerprint_fn = partial(_item_fingerprints, window=window, gram=gram)
        items = map_blocks(
            items, fingerprint_fn, f"item_id string, prints {FINGERPRINTS_TYPE}"
        )
        items = scratch.store(items.select("item_id", inline("prints")))
        counts = dict(items.groupBy("span").count().collect()) or {window: 0}
        bloom_filter = _build_bloom_filter(items, sum(counts.values()))
        fingerprint_fn = partial(
            _document_fingerprints, spans=sorted(counts), gram=gram, sieve=bloom_filter
        )
        schema = f"doc_id long, n_words long, prints {FINGERPRINTS_TYPE}"
        fingerprinted = scratch.store(
            map_blocks(drop_null_ids(select_texts(docs)), fingerprint_fn, schema)
        )
        matches = _join_and_extend_matches(
            fingerprinted.select("doc_id", inline("prints")), items, gram
        )
        overlaps = matches.groupBy("doc_id").agg(
            sort_array(collect_set("extent")).alias("extents"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        array_cols = [
            coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
        ]
        result = fingerprinted.join(_merged(overlaps), "doc_id", "left").select(
            "doc_id", "n_words", *array_cols
        )
        return materialize(result)


def _join_and_extend_matches(
    doc_fingerprints: DataFrame, items: DataFrame, gram: int
) -> DataFrame:
    """Join on fingerprint, extend matches both ways and keep those of at least `span` words."""

    def match_length(side: str) -> Column:
        mismatches = zip_with(
            side, f"item_{side}", lambda doc_word, item_word: doc_word != item_word
        )
        return array_position(array_append(mismatches, True), True) - 1

    start = col("place") - match_length("before")
    end = col("place") + least("span", lit(gram)) + match_length("after")
    items = items.drop("place").withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    return (
        doc_fingerprints.join(items, ["fingerprint", "span"])
        .withColumn("extent", struct(start.alias("start"), end.alias("end")))
        .filter("extent.end - extent.start >= span")
    )


def _merged(overlaps: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals in the sorted `extents` into `spans`.

    With starts and ends sorted separately, a gap occurs where end i is less than start i + 1.
    """
    starts, ends = col("starts"), col("ends")
    span_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    span_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    spans = zip_with(
        span_starts, span_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    bounds = {"starts": col("extents.start"), "ends": sort_array("extents.end")}
    return overlaps.withColumns(bounds).select(
        "doc_id", spans.alias("spans"), "item_ids"
    )


def _build_bloom_filter(items: DataFrame, n_fingerprints: int) -> Broadcast:
    """Build and broadcast a blocked Bloom filter that sets three bits per fingerprint.

    The filter has one 64-bit cell per fingerprint, clamped to a minimum and maximum size.
    """
    cells = np.zeros(
        min(max(n_fingerprints, 1 << 12), MAX_BLOOM_FILTER_CELLS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {n}) & 63))" for n in (0, 6, 12)
    )
    cell_index = pmod(shiftright("fingerprint", 18), lit(len(cells)))
    cell_masks = items.groupBy(cell_index).agg(bit_or(expr(mask_sql))).toArrow()
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return items.sparkSession.sparkContext.broadcast(cells)


def _might_contain(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce([1 << (fingerprints >> n & 63) for n in (0, 6, 12)])
    return cells[(fingerprints >> 18) % len(cells)] & masks == masks


def winnow(words: WordBlock, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start indices and fingerprints of the minimum-hash k-grams per `span`-word window."""
    gram = min(gram, span)
    grams_per_window = span - gram + 1
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts() - span + 1, 0)
    )
    hashes = ngram_hashes(words.hashes, gram) | 1
    minima = np.zeros(len(hashes) + grams_per_window - 1, np.uint64)
    minima[window_starts + grams_per_window - 1] = sliding_extreme(
        np.minimum, hashes, grams_per_window
    )[window_starts]
    starts = np.flatnonzero(
        hashes == sliding_extreme(np.maximum, minima, grams_per_window)
    )
    return starts, mix_hash(hashes[starts] + span).view(np.int64)


def _item_fingerprints(block: pa.RecordBatch, window: int, gram: int) -> Columns:
    words = TextBlock(block["text"]).words(WORD_BYTES, lower=True)
    item_spans = np.repeat(np.minimum(words.counts(), window), words.counts())
    selected = {}
    for span in range(1, window + 1):
        starts, fingerprints = winnow(words, span, gram)
        matches_span = item_spans[starts] == span
        selected[span] = starts[matches_span], fingerprints[matches_span]
    return {
        "item_id": block["item_id"],
        "prints": _with_context(words, selected, gram, beyond=0),
    }


def _document_fingerprints(
    block: pa.RecordBatch, spans: list[int], gram: int, sieve: Broadcast
) -> Columns:
    words = TextBlock(block["text"]).words(WORD_BYTES, lower=True)
    selected = {}
    for span in spans:
        starts, fingerprints = winnow(words, span, gram)
        is_candidate = _might_contain(sieve.value, fingerprints)
        selected[span] = starts[is_candidate], fingerprints[is_candidate]
    doc_fingerprints = _with_context(words, selected, gram, beyond=1)
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts(),
        "prints": doc_fingerprints,
    }


def _with_context(
    words: WordBlock, selected: dict[int, tuple], gram: int, beyond: int
) -> pa.ListArray:
    """Return each text's fingerprints with the context word hashes in their span, nearest first.

    `beyond` is the padding value for positions outside the text. Documents and benchmark items use
    different values so that padding never matches.
    """
    starts, fingerprints = (np.concatenate(parts) for parts in zip(*selected.values()))
    spans = np.repeat(
        list(selected), [len(indices) for indices, _ in selected.values()]
    )
    order = np.argsort(starts)
    starts = starts[order]
    fingerprints = fingerprints[order]
    spans = spans[order]
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    context_lengths = np.maximum(spans - gram, 0)
    context_offsets = concat_ranges(0, context_lengths)
    rows = np.repeat(text_indices, context_lengths)

    def gather_context(positions: np.ndarray) -> pa.ListArray:
        in_bounds = (words.offsets[rows] <= positions) & (
            positions < words.offsets[rows + 1]
        )
        hashes = np.where(
            in_bounds, words.hashes.view(np.int64).take(positions, mode="clip"), beyond
        )
        return to_list_array(np.append(0, np.cumsum(context_lengths)), hashes)

    fields = {
        "fingerprint": fingerprints,
        "span": spans,
        "place": starts - words.offsets[text_indices],
        "before": gather_context(
            np.repeat(starts - 1, context_lengths) - context_offsets
        ),
        "after": gather_context(
            np.repeat(starts + gram, context_lengths) + context_offsets
        ),
    }
    return to_list_array(np.searchsorted(starts, words.offsets), fields)
