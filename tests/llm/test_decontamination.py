"""Test benchmark overlap detection against a brute-force reference on a synthetic corpus."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from shopmart.llm.decontamination import WORD_BYTES, find_contamination, winnow
from shopmart.llm.queries import benchmark_overlaps
from shopmart.llm.texts import TextBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_hits(texts: list, items: list[tuple]) -> list[tuple]:
    items_by_window = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, 1)):
            items_by_window[words[start : start + 10]].add(item_id)
    results = []
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, item_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if words[start:end] in items_by_window:
                    hit_positions.update(range(start, end))
                    item_ids |= items_by_window[words[start:end]]
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("gram", [3, 7, 10])
def test_finds_all_matching_windows(spark, gram):
    rng = random.Random(1)
    long_items = [generate_text(rng, rng.randint(10, 40)) for _ in range(20)]
    repetitive_texts = [" ".join(rng.choices("ab", k=30)) for _ in range(30)]
    short_items = [generate_text(rng, num_words) for num_words in range(1, 10)]
    item_texts = [
        *long_items,
        long_items[0],
        *short_items,
        *repetitive_texts[:4],
        *EDGE_CASE_TEXTS,
    ]
    items = [*enumerate(item_texts), (0, long_items[0]), (None, "an item without id")]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts[4:],
        *short_items,
        "An item, without ID!",
        generate_text(rng, 5000),
    ]
    for _ in range(100):
        words = rng.choice(long_items + short_items).split()
        start = rng.choice([0, rng.randrange(len(words))])
        excerpt = rng.choice([" ", "-", ".\n"]).join(
            words[start : start + rng.randint(8, 14)]
        )
        parts = [
            generate_text(rng, rng.choice([0, 3, 20])),
            excerpt.upper(),
            rng.choice(["", excerpt]),
        ]
        texts.append(" ".join(parts))

    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    results = collect_sorted_rows(
        find_contamination(make_documents_df(spark, texts), benchmark, gram=gram)
    )
    assert all(a.end < b.start for row in results for a, b in zip(row[2], row[2][1:]))
    actual = [
        (*row[:2], [n for span in row[2] for n in range(*span)], row[3])
        for row in results
    ]
    assert actual == brute_force_hits(texts, items)


def test_windows_do_not_cross_document_boundaries(spark):
    words = generate_text(random.Random(2), 10).split()
    fragments = [" ".join(words[:8]), " ".join(words[8:])]
    full_text = " ".join(words)
    rows = [
        *fragments,
        *({"doc_id": doc_id, "text": full_text} for doc_id in (5, 5, None)),
    ]
    docs = make_documents_df(spark, rows).coalesce(1)
    result = find_contamination(
        docs, spark.createDataFrame([(1, full_text)], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result, "doc_id", "spans") == [
        (0, []),
        (1, []),
        (5, [(0, 10)]),
        (5, [(0, 10)]),
    ]


def test_winnowing_has_expected_fingerprint_density():
    words = TextBlock(pa.array([generate_text(random.Random(3), 20_000)])).words(
        WORD_BYTES
    )
    gram_starts, _ = winnow(words, span=10, gram=5)
    assert len(gram_starts) / 20_000 == pytest.approx(2 / 7, abs=0.01)


def test_benchmark_overlaps_matches_brute_force_on_stored_corpus(spark, small_shop):
    texts = [
        row["text"]
        for row in sorted(read_parquet_rows(small_shop), key=lambda r: r["doc_id"])
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(small_shop, "benchmark")
    ]
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, num_words, hits, ids in brute_force_hits(texts, items)
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(benchmark_overlaps(spark, small_shop)) == expected
