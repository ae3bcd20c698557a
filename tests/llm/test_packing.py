"""Tests for tokenization and packing against the reference tokenizer and best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopmart.llm.packing import (
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
    assemble_sequences,
)
from shopmart.llm.queries import packing_plan
from shopmart.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows


def read_tokenizer_definition(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(
    texts: list[str | None], name: str = DEFAULT_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            n for n, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def contiguous_bin_fills(placements: list[tuple]) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("shopmart.llm.tokens.MAX_REMEMBERED_BYTES", 1000)
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x1c",
        "\x85",
        "\0",
    ]
    fragments += [
        "the",
        "A",
        "é",
        "🎈",
        "日本",
        "12",
        ".",
        ",",
        "!",
        "'s",
        "'",
        "ll",
        "<",
    ]
    fragments += ["<|endoftext|>", "×", "ßÿ", "Жя", "Ωα"]
    encoder = Encoder(read_tokenizer_definition(name))
    for _ in range(2):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=n % 25)) for n in range(3000)),
        ]
        offsets, ids = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("seed", range(30))
def test_histogram_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 32, 100])
    lengths = rng.choices(
        [rng.randint(1, capacity) for _ in range(rng.randint(1, 30))], k=300
    )
    placements, ranks = [], Counter()
    for slots in plan_slots(Counter(lengths), capacity):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.count
        for sequence_index, slot_index in (
            divmod(n, slots.abreast) for n in range(slots.count)
        ):
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
    assert ranks == Counter(lengths)
    assert contiguous_bin_fills(placements) == best_fit_fills(lengths, capacity)


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(2)
    assert (
        len(plan_slots({n: rng.randint(1, 10**11) for n in range(1, 1025)}, 1024))
        < 10_000
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_slots({9: 1}, 8)


@pytest.mark.usefixtures("without_broadcasts")
def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (14, 15, 16, 31, 32)),
        *["tied"] * 40,
        generate_text(rng, 900),
    ]
    docs = make_documents_df(spark, texts)
    packed_df = pack_chunks(tokenize_and_chunk(docs, capacity=16), capacity=16)
    chunks = collect_sorted_rows(packed_df)
    sequences = {
        n: np.frombuffer(ids, "<u4").tolist()
        for n, ids, *_ in collect_sorted_rows(assemble_sequences(packed_df))
    }
    reconstructed = [[] for _ in texts]
    for doc_id, chunk_index, start, length, _, sequence_id, offset in chunks:
        assert start == len(reconstructed[doc_id])
        assert length == 16 or chunk_index == 0
        reconstructed[doc_id] += sequences[sequence_id][offset : offset + length]
    assert reconstructed == [[*ids, 2] for ids in reference_token_ids(texts)]
    assert (
        collect_sorted_rows(pack_chunks(packed_df.repartition(5), capacity=16))
        == chunks
    )


def test_rows_with_duplicate_or_null_ids_get_separate_slots(spark):
    docs = make_documents_df(
        spark, [{"doc_id": doc_id, "text": "a"} for doc_id in (1, 1, None)]
    )
    placements = collect_sorted_rows(
        pack_chunks(tokenize_and_chunk(docs)), "sequence_id", "offset", "length"
    )
    assert placements == [(0, 0, 2), (0, 2, 2), (0, 4, 2)]


def test_packing_plan_matches_reference_on_stored_corpus(spark, small_shop):
    rows = read_parquet_rows(small_shop)
    encoded = reference_token_ids([row["text"] for row in rows])
    token_ids = {
        row["doc_id"]: np.array([*ids, 2], "<u4") for row, ids in zip(rows, encoded)
    }
    chunks = packing_plan(spark, small_shop).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    fills = contiguous_bin_fills(
        [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    )
    assert fills == best_fit_fills([chunk.length for chunk in chunks], 1024)
    assert sum(fills) == sum(map(len, token_ids.values()))
