"""Tests for near-duplicate detection against brute-force pairwise comparison of synthetic text."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shopmart.llm import linking
from shopmart.llm.minhash import BATCH, MinHash
from shopmart.llm.near_duplicates import drop_near_duplicates, near_duplicates
from shopmart.llm.queries import duplicate_groups
from shopmart.llm.rare_shingles import rare_shingle_groups
from shopmart.sources.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1)) if w} for w in words
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(n, len(shingles[n]), group, n == group) for n, group in enumerate(groups)]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "one two",
        "One\ttwo",
        "two one",
        "É a",
        "é a",
    ]
    # Sharing 60 of 80 shingles exactly meets the Jaccard threshold; 59 falls below it.
    for num_shared in (60, 59) * 10:
        words = generate_text(rng, 84).split()
        texts += [" ".join(words), " ".join(words[: num_shared + 4]).upper()]
    chain_words = generate_text(rng, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    long_text = generate_text(rng, 20_000)
    texts += [long_text, apply_random_edits(rng, long_text, 100)]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_groups(texts)


@pytest.mark.usefixtures("without_broadcasts", "tiny_batches")
def test_buckets_exceeding_block_size_match_brute_force(spark):
    rng = random.Random(2)
    original = generate_text(rng, 100)
    boilerplate = generate_text(rng, 60)
    texts = [original] * 30 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-40:]]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 30))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    result = near_duplicates(make_documents_df(spark, texts), block_docs=8)
    assert collect_sorted_rows(result) == brute_force_groups(texts)


def test_splits_boilerplate_buckets_without_missing_duplicates(spark, monkeypatch):
    rng, split_calls, texts = random.Random(5), [], []
    # MinHash signatures distinguish the first site's pages; the others need full shingle sets.
    for num_unique_words in (30, 11, 12):
        boilerplate = generate_text(rng, 60)
        pages = [
            f"{boilerplate} {generate_text(rng, num_unique_words)}" for _ in range(120)
        ]
        texts += pages + [f"{page} more" for page in pages[:20]]
    # The last site's boilerplate alone is a near-duplicate of each of its pages.
    texts.append(boilerplate)

    def spy_rare_shingle_groups(*args):
        split_calls.append(args)
        return rare_shingle_groups(*args)

    monkeypatch.setattr(linking, "MAX_STRAY_BLOCKS", 1)
    monkeypatch.setattr(linking, "rare_shingle_groups", spy_rare_shingle_groups)
    result = near_duplicates(make_documents_df(spark, texts), block_docs=8)
    assert collect_sorted_rows(result) == brute_force_groups(texts)
    assert len(split_calls) == 2


def split_by_rare_shingles(spark, shingle_sets: list[set[int]]) -> list[set[int]]:
    rows = [
        (n, np.array(sorted(shingles), np.uint64).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(rows + rows[:5], "doc_id long, shingles binary")
    groups = defaultdict(set)
    with Scratch(spark, "test") as scratch:
        for group, doc_id, _ in rare_shingle_groups(
            shingles_df, Fraction(3, 4), scratch
        ).collect():
            groups[group].add(doc_id)
    return sorted(groups.values(), key=sorted)


@pytest.mark.usefixtures("without_broadcasts")
def test_every_similar_pair_shares_a_rare_shingle_group(spark):
    rng = random.Random(6)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(300)]
    shingle_sets += [
        shingles | {100 + n} for n, shingles in enumerate(shingle_sets[:100])
    ]
    groups = split_by_rare_shingles(spark, shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            assert any({a, b} <= group for group in groups)


def test_shared_boilerplate_does_not_create_rare_shingle_groups(spark):
    pages = [{*range(56), *range(100 * n, 100 * n + 10)} for n in range(1, 1001)]
    similar_pages = [page | {-n % 2**32} for n, page in enumerate(pages[:3], start=1)]
    assert split_by_rare_shingles(spark, pages + similar_pages) == [
        {0, 1000},
        {1, 1001},
        {2, 1002},
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(random.Random(3), 50)
    rows = [{"doc_id": doc_id, "text": text} for doc_id in (None, 4, 4, 9)]
    docs = make_documents_df(spark, [*rows, {"doc_id": 1}, {"doc_id": 2}])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (2, None),
        (4, text),
    ]


def test_duplicate_groups_matches_brute_force_on_stored_corpus(spark, small_shop):
    texts = [
        row["text"]
        for row in sorted(read_parquet_rows(small_shop), key=lambda r: r["doc_id"])
    ]
    assert collect_sorted_rows(
        duplicate_groups(spark, small_shop)
    ) == brute_force_groups(texts)


def make_signature_pairs(
    minhash: MinHash, num_shared: int, num_pairs: int
) -> np.ndarray:
    """Return interleaved signatures for set pairs with Jaccard similarity `num_shared` / 200."""
    shingles = np.random.default_rng(4).integers(0, 2**64, (num_pairs, 200), np.uint64)
    return minhash.signatures(
        [shingle_set for row in shingles for shingle_set in (row, row[:num_shared])]
    )


def test_false_negative_rate_at_threshold_is_within_miss_probability():
    minhash = MinHash(miss_probability=0.1)
    num_pairs = 2000
    signatures = make_signature_pairs(minhash, 150, num_pairs)
    matches = (signatures[::2] == signatures[1::2])[
        :, : minhash.bands * minhash.band_rows
    ]
    is_candidate = matches.reshape(num_pairs, minhash.bands, -1).all(axis=2).any(axis=1)
    candidate_indices = 2 * np.flatnonzero(is_candidate)
    num_detected = sum(
        len(minhash.survivors(signatures, n, np.array([n + 1])))
        for n in candidate_indices
    )
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert 0.9 * num_pairs <= num_detected < num_pairs


def test_first_batch_prunes_most_dissimilar_pairs_and_later_batches_prune_the_rest():
    minhash = MinHash()
    signatures = make_signature_pairs(minhash, 30, 300)
    first_batch_matches = (signatures[::2, :BATCH] == signatures[1::2, :BATCH]).sum(
        axis=1
    )
    assert (first_batch_matches < minhash.least_matches[0]).mean() > 0.9
    for left in range(0, 600, 2):
        assert not len(minhash.survivors(signatures, left, np.array([left + 1])))
