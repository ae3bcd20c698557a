"""Detect credentials in text using known patterns and Shannon entropy."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shopmart.llm.corpus import select_texts, with_text
from shopmart.llm.tasks import limit_arrow_batch_size

# Maps each kind to a regex whose last group captures the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
CANDIDATE_CHARACTERS = "[A-Za-z0-9+/_-]"

# Known false positives of the entropy check.
ALLOWLIST_PATTERNS = (
    # UUIDs, and integrity hashes of public files.
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"sha(1|256|384|512)-.*",
    # Words, identifiers and paths.
    r"([A-Z]?[a-z]{2,}+|[_/+-][a-z]*+[0-9]*+)++[0-9]*|[A-Z_/+-]++",
    # Placeholders and sequential characters.
    r"(?i).*(example|placeholder|abcdefgh|01234567).*",
)


class Alphabet(NamedTuple):
    """A character class with its `window` size and entropy threshold (`min_bits` per character)."""

    name: str
    characters: str
    window: int
    min_bits: float


# Order matters: a high-entropy span is labelled with the first alphabet that detects it.
ALPHABETS = (
    Alphabet("hex", "[0-9A-Fa-f]", 24, 3.2),
    Alphabet("base32", "[A-Z2-7]", 20, 3.6),
    Alphabet("base64", CANDIDATE_CHARACTERS, 20, 3.9),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detect `SECRET_PATTERNS` matches, plus any high-entropy spans they do not cover.

    A candidate is a run of `CANDIDATE_CHARACTERS`. Candidates that fully match an `allowed` pattern
    skip the entropy check. `SECRET_PATTERNS` matches are never suppressed.

    An assignment's span covers its value. Set `with_names` to include the name, such as `token=`.
    """

    alphabets: Sequence[Alphabet] = ALPHABETS
    allowed: Sequence[str] = ALLOWLIST_PATTERNS
    with_names: bool = False

    def scan(self, column: pa.Array) -> list[list[Span]]:
        """Return each text's spans as code point offsets, sorted by start, then detection order."""
        candidate_pattern = (
            f"{CANDIDATE_CHARACTERS}{{{min(a.window for a in self.alphabets)},}}"
        )
        spans_by_row: list[list[Span]] = [[] for _ in range(len(column))]
        group = 0 if self.with_names else 1
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for row, matches in _find_matches(column, pattern):
                spans_by_row[row] += [
                    Span(kind, *m.span(group))
                    for m in matches
                    if len(m[1]) >= min_length
                ]
        for row, matches in _find_matches(column, candidate_pattern):
            candidates = [
                m
                for m in matches
                if not any(re.fullmatch(p, m[0]) for p in self.allowed)
            ]
            if candidates:
                spans_by_row[row] += list(
                    self._random_spans(candidates, spans_by_row[row])
                )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def _random_spans(
        self, candidates: list[re.Match], known_spans: list[Span]
    ) -> Iterator[Span]:
        text = candidates[0].string
        is_covered = np.zeros(len(text), bool)
        for span in known_spans:
            is_covered[span.start : span.end] = True
        for alphabet in self.alphabets:
            run_pattern = re.compile(f"{alphabet.characters}{{{alphabet.window},}}")
            for run in (
                run
                for candidate in candidates
                for run in run_pattern.finditer(text, *candidate.span())
            ):
                for low, high in find_high_entropy_spans(
                    run[0], alphabet.window, alphabet.min_bits
                ):
                    start, end = run.start() + low, run.start() + high
                    if not is_covered[start:end].all():
                        is_covered[start:end] = True
                        yield Span(f"entropy_{alphabet.name}", start, end)


def find_high_entropy_spans(text: str, window: int, min_bits: float) -> list[list[int]]:
    """Return the merged windows of an ASCII string whose Shannon entropy is at least `min_bits`.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. As the
    window slides, only the terms for the outgoing and incoming characters need updating.
    """
    terms = [count * log2(max(count, 1)) for count in range(window + 1)]
    limit = window * (log2(window) - min_bits)
    codes = text.encode("ascii")
    counts = [0] * 128
    total = 0.0
    spans: list[list[int]] = []
    for end, incoming in enumerate(codes, start=1):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if end < window:
            continue
        if total <= limit:
            if spans and spans[-1][1] >= end - window:
                spans[-1][1] = end
            else:
                spans.append([end - window, end])
        outgoing = codes[end - window]
        total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
        counts[outgoing] -= 1
    return spans


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of `kind`, `start` and exclusive `end`.

    Spans of different kinds may overlap. Rows are scanned independently, so duplicate rows and
    null `doc_id` values need no special handling.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), pa.list_(span_type))

    limit_arrow_batch_size(docs.sparkSession)
    return select_texts(docs).select("doc_id", scan("text").alias("secrets"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous span of secrets in `docs` with `mask`. Null texts stay null."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = scanner.scan(texts)
        masked = [
            _mask_spans(texts[row].as_py(), spans, mask)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        is_masked = pa.array(map(bool, spans_by_row), pa.bool_())
        return pc.replace_with_mask(texts, is_masked, pa.array(masked, texts.type))

    limit_arrow_batch_size(docs.sparkSession)
    return with_text(docs, redact(col("text").cast("string")))


def _find_matches(
    column: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield each matching row's index and matches, prefiltering rows with Arrow's regex engine."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(column, pattern)
    ).to_pylist():
        yield row, re.finditer(pattern, column[row].as_py(), re.ASCII)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    segments = [text[: spans[0].start]]
    cursor = spans[0].end
    for span in spans:
        if span.start > cursor:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return mask.join([*segments, text[cursor:]])
