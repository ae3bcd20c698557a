"""Tests for substring deduplication against a brute-force sliding window over synthetic text."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from shopmart.llm.queries import repeated_passages
from shopmart.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows


def reference_remove_repeats(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes)
        )
    return results


def test_handles_window_size_boundaries_and_intra_document_repeats(spark):
    rng = random.Random(1)
    unicode_text = generate_text(rng, 60, "aeioué🎈bdk")
    ascii_text = generate_text(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        ascii_text,
        f"<{ascii_text[:99]}>",
        f"[{ascii_text[5:105]}]",
        ascii_text[:60],
        ascii_text[60:130],
    ]
    texts += [
        unicode_text * 2,
        unicode_text + ascii_text,
        generate_text(rng, 30_000) + unicode_text,
    ]
    texts += [
        (generate_text(rng, 30)[:period] * 200)[: 100 + period]
        for period in range(1, 70, 3)
    ]
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, texts))
    ) == reference_remove_repeats(texts, 100)


@pytest.mark.usefixtures("without_broadcasts", "tiny_batches")
@pytest.mark.parametrize(("window", "shard_bytes"), [(20, 2000), (3, 600)])
def test_skewed_groups_exceeding_shard_size_match_reference(spark, window, shard_bytes):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 25)
    shared_substring = generate_text(rng, 5)[:14]
    texts = [duplicate_text] * 60 + [
        generate_text(rng, 3, "ab") + shared_substring + generate_text(rng, 3, "ab")
        for _ in range(150)
    ]
    texts += [generate_text(rng, 450) * 2, "ab" * 2500]
    rng.shuffle(texts)
    result = remove_repeats(make_documents_df(spark, texts), window, shard_bytes)
    assert collect_sorted_rows(result) == reference_remove_repeats(texts, window)


def test_first_occurrence_is_determined_by_doc_id(spark):
    text = generate_text(random.Random(3), 40)
    rows = [{"doc_id": doc_id, "text": text} for doc_id in (2**62, None, -5, -5, 7, 7)]
    text_bytes = text.encode()
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows)), "doc_id", "kept"
    ) == [
        (None, text_bytes),
        (-5, text_bytes),
        (-5, text_bytes),
        (7, b""),
        (7, b""),
        (2**62, b""),
    ]


def test_repeated_passages_matches_reference_on_stored_corpus(spark, small_shop):
    texts = [
        row["text"]
        for row in sorted(read_parquet_rows(small_shop), key=lambda r: r["doc_id"])
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(texts, 100)
    ]
    assert collect_sorted_rows(repeated_passages(spark, small_shop)) == expected
