"""Tests for format-preserving pseudonymization. All PII and keys are fake or public examples."""

import random
import re
from datetime import date, timedelta

import pytest

from shopmart.llm.feistel import FeistelCipher
from shopmart.llm.pseudonyms import pseudonymize, rewrite
from shopmart.llm.queries import pseudonymized_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

KEY = b"a key made up for the test"
FORWARD = FeistelCipher(KEY)
BACKWARD = FeistelCipher(KEY, backward=True)
VALID_IDENTIFIERS = [
    ("card", "4111111111111111"),
    ("card", "5555 5555 5555 4444"),
    ("card", "2223 0031 2200 3222"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("ip", "192.0.2.17"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
    ("date", "02/29/2024"),
    ("date", "29/02/2024"),
    ("date", "3/5/1984"),
    ("date", "25/3/1984"),
    ("date", "5.11.1984"),
    ("date", "1984-3-5"),
    ("date", "September 5, 1984"),
    ("date", "Sep. 15 1984"),
    ("date", "5 May 1984"),
    ("date", "05-Mar-1984"),
    ("email", "Jo.Doe+x41@mail.example.com"),
]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def pseudonym(value: str) -> str:
    return rewrite(value, FORWARD)[0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_cipher_is_an_invertible_permutation(size):
    ciphertexts = [FORWARD.permute(value, size, "tweak") for value in range(size)]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        BACKWARD.permute(ciphertext, size, "tweak") for ciphertext in ciphertexts
    ] == list(range(size))


def test_changing_key_or_tweak_changes_permutation():
    configs = [(FORWARD, "a"), (FORWARD, "b"), (FeistelCipher(KEY + b"!"), "a")]
    assert len({cipher.permute(7, 10**12, tweak) for cipher, tweak in configs}) == 3


@pytest.mark.parametrize(("kind", "value"), VALID_IDENTIFIERS)
def test_pseudonym_is_a_different_valid_value_with_same_format(kind, value):
    text = f"🎈 see {value}. Then"
    rewritten, spans = rewrite(text, FORWARD)
    assert spans == [(kind, 6, 6 + len(value))]
    assert rewritten != text
    assert shape(rewritten) == shape(text)
    assert rewrite(rewritten, BACKWARD) == (text, spans)


@pytest.mark.parametrize(
    "value",
    [
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "GB83 WEST 1234 5698 7654 32",
        "666-45-6789",
        "192.0.2.256",
        "1.2.3.4.5",
        "2023-02-29",
        "1789-07-14",
        "February 30, 2024",
        "Maybe 5, 2024",
        "0/5/2024",
        "version 3.0 of 2024",
    ],
)
def test_invalid_identifiers_are_unchanged(value):
    assert rewrite(value, FORWARD) == (value, [])


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(value: str) -> str:
        return re.sub("[^0-9]", "", pseudonym(value))

    assert get_pseudonym_digits("4111-1111-1111-1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert (
        get_pseudonym_digits("+1 (202) 555-0143")
        == get_pseudonym_digits("+12025550143")
        == "1" + get_pseudonym_digits("202-555-0143")
    )
    assert pseudonym("29.02.2024").split(".")[::-1] == pseudonym("2024-02-29T10:00")[
        :10
    ].split("-")
    assert pseudonym("Jo@Example.com").lower() == pseudonym("jo@example.com")


def test_abbreviated_month_and_numeric_formats_map_to_same_date():
    day = date.fromisoformat(pseudonym("1984-03-05"))
    assert pseudonym("05 Mar 1984") == f"{day:%d %b %Y}"
    assert pseudonym("Mar 05, 1984") == f"{day:%b %d, %Y}"


def test_detects_card_number_after_any_year():
    card = "4111 1111 1111 1111"
    for year in range(1900, 2100):
        assert pseudonym(f"{year} {card} {year}") == f"{year} {pseudonym(card)} {year}"


def test_adjacent_identifiers_round_trip():
    rng = random.Random(2)
    values = [*(value for _, value in VALID_IDENTIFIERS), "2024", "7", "March"]
    for _ in range(500):
        text = " ".join(rng.choices(values, k=4))
        assert rewrite(pseudonym(text), BACKWARD)[0] == text


def test_distinct_dates_do_not_collide():
    days = [str(date(1999, 1, 1) + timedelta(n)) for n in range(2000)]
    assert len({date.fromisoformat(pseudonym(day)) for day in days}) == len(days)


def test_restore_recovers_original_corpus(spark):
    rng = random.Random(1)
    values = [value for _, value in VALID_IDENTIFIERS]
    texts = [
        f" {generate_text(rng, 3)} ".join(rng.choices(values, k=5)) for _ in range(50)
    ]
    rows = [*EDGE_CASE_TEXTS, *texts, generate_text(rng, 50_000) + " " + texts[0]]
    docs = make_documents_df(spark, rows + [{"doc_id": None, "text": texts[0]}] * 2)
    pseudonymized_df = pseudonymize(docs, KEY)
    output_text = str(collect_sorted_rows(pseudonymized_df, "text"))
    assert not any(value in output_text for value in values)
    restored_df = pseudonymize(pseudonymized_df, KEY, restore=True)
    assert collect_sorted_rows(restored_df, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(docs, b"short")


def test_pseudonymized_texts_changes_only_documents_with_pii(spark, small_shop):
    text_by_id = collect_by_doc_id(pseudonymized_texts(spark, small_shop), "text")
    contact_pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}"
    for row in read_parquet_rows(small_shop):
        assert not any(
            x in text_by_id[row["doc_id"]]
            for x in re.findall(contact_pattern, row["text"])
        )
        assert (
            re.search("[0-9@]", row["text"]) or text_by_id[row["doc_id"]] == row["text"]
        )
