"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log2
from string import ascii_letters, digits

import pyarrow as pa
import pytest

from shopmart.llm.queries import secret_findings
from shopmart.llm.secrets import (
    ALLOWLIST_PATTERNS,
    SecretScanner,
    find_high_entropy_spans,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

RANDOM_KEY = "q7Zp3LxV9mKw2TfB8rYd5NcH1sGj6UeA"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_scan(text: str) -> tuple:
    assignment_spans = [
        m.span()
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    access_key_spans = [
        m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    hex_spans = [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    spans_by_kind = {
        "assign": assignment_spans,
        "access": access_key_spans,
        "hex": hex_spans,
    }
    spans = sorted(
        (a, n, f"{k}:{a}:{b}")
        for n, k in enumerate(spans_by_kind)
        for a, b in spans_by_kind[k]
    )
    digest = sha256(",".join(span for *_, span in spans).encode()).hexdigest()
    return len(assignment_spans), len(access_key_spans), len(hex_spans), digest


def scan(text: str, scanner: SecretScanner = SecretScanner()) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scanner.scan(pa.array([text]))[0]
    ]


def test_known_pattern_findings_match_regex_reference(spark, tmp_path, small_shop):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "toKen",
        "passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "🎈",
        "é ",
    ]
    fragments += ["0123abcd", "4567", "MADEUP99", "-", "\n", "token="]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1000)]
    texts += [*EDGE_CASE_TEXTS, *(row["text"] for row in read_parquet_rows(small_shop))]
    texts.append(generate_text(rng, 50_000) + " password=0123456789abcdef")
    findings = collect_sorted_rows(
        secret_findings(spark, write_corpus(tmp_path, texts))
    )
    assert [row[:5] for row in findings] == [
        (n, *reference_secret_scan(t or "")) for n, t in enumerate(texts)
    ]
    for *_, digest, spans in findings:
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("entropy")
        )
        assert sha256(pattern_spans.encode()).hexdigest() == digest


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = ['é Token = "0123456789abcdef"', "password=short"]
    findings_df = secret_findings(spark, write_corpus(tmp_path, texts))
    assert collect_sorted_rows(findings_df, "doc_id", "spans") == [
        (0, "assign:2:27,hex:11:27"),
        (1, ""),
    ]


@pytest.mark.parametrize(("window", "min_bits"), [(4, 1.7), (12, 2.3), (20, 2.45)])
def test_rolling_entropy_matches_per_window_calculation(window, min_bits):
    text = "".join(random.Random(2).choices("abcdefg", [9, 5, 3, 2, 2, 2, 2], k=3000))

    def compute_entropy(start: int) -> float:
        probabilities = [
            count / window for count in Counter(text[start : start + window]).values()
        ]
        return -sum(p * log2(p) for p in probabilities)

    starts = [
        start
        for start in range(len(text) - window + 1)
        if compute_entropy(start) >= min_bits
    ]
    covered = [
        n
        for span in find_high_entropy_spans(text, window, min_bits)
        for n in range(*span)
    ]
    assert 0 < len(covered) < len(text)
    assert covered == sorted(
        {start + offset for start in starts for offset in range(window)}
    )


def test_classifies_high_entropy_strings_by_charset():
    upper_hex = "9F3C07B1E5A8D2460C7E91B3F85A2D64"
    base32 = "MZXW6YTBOJ2GK4DSN5QXE3LH"
    assert scan(f"é {RANDOM_KEY}, {upper_hex}; {base32}") == [
        ("entropy_base64", RANDOM_KEY),
        ("entropy_hex", upper_hex),
        ("entropy_base32", base32),
    ]
    [(_, matched_text)] = scan("A" * 500 + RANDOM_KEY + "A" * 500)
    assert RANDOM_KEY in matched_text
    assert len(matched_text) < 45


def test_detects_nearly_all_random_keys_without_flagging_prose(small_shop):
    rng = random.Random(3)
    keys = ["".join(rng.choices(ascii_letters + digits, k=40)) for _ in range(500)]
    assert sum(bool(scan(key)) for key in keys) >= 490
    findings = [
        span for row in read_parquet_rows(small_shop) for span in scan(row["text"])
    ]
    assert not [text for kind, text in findings if kind.startswith("entropy")]


@pytest.mark.parametrize(
    "harmless",
    [
        "3f9c0b7e-51a8-4d26-8c7e-91b3f05a2d64",
        "QuickBrownFoxJumpsOverLazyDog",
        "org/quickly/jumping/v2/wizards_of_box",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        ascii_letters,
    ],
)
def test_allowlist_suppresses_false_positives(harmless):
    assert scan(harmless, SecretScanner(allowed=()))
    assert not scan(harmless)


def test_custom_allowlist_does_not_suppress_known_patterns():
    scanner = SecretScanner(allowed=(*ALLOWLIST_PATTERNS, "q7Z.*"))
    assert scan(f"{RANDOM_KEY} token={RANDOM_KEY}", scanner) == [("assign", RANDOM_KEY)]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark):
    row_with_secrets = {
        "doc_id": None,
        "text": f'é token = "0123456789abcdef99" and {RANDOM_KEY}',
    }
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, row_with_secrets, row_with_secrets]
    )
    redacted_df = redact_secrets(docs)
    expected = 'é token = "[SECRET]" and [SECRET]'
    assert redacted_df.dtypes == docs.dtypes
    assert (
        collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars")[:2]
        == [(None, expected, len(expected))] * 2
    )
    assert collect_sorted_rows(redacted_df)[2:] == collect_sorted_rows(docs)[2:]
