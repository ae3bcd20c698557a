"""Identify the languages in each document and estimate their proportions.

Documents are modeled as mixtures: each short segment is drawn from one language's n-gram
distribution, and expectation-maximization (EM) fits the mixture weights. As in Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014), a
language is added to the mixture only if it improves the likelihood by more than a penalty.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopmart.llm.arrays import mix_hash, lengths_to_offsets, concat_ranges
from shopmart.llm.corpus import select_texts
from shopmart.llm.tasks import Batches, Columns, iter_blocks, map_batches, map_blocks
from shopmart.llm.texts import TextBlock, byte_class

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 16
MAX_LANGUAGES = 256
SEGMENT_BYTES = 32
# Interpolation weight of the background n-gram distribution, pooled over all languages.
SMOOTHING = 0.01
# Cap on a segment's log-likelihood ratio, so that a name or a code cannot rule out a language.
MAX_EVIDENCE = 14.0
SCORES_PER_STEP = 1 << 18

LETTER = byte_class(rb"[A-Za-z\x80-\xFE]")
# 0xFF never occurs in UTF-8, so it can mark the padding that stops n-grams from spanning texts.
PADDING = b"\xff" * (max(NGRAM_ORDERS) - 1)


class LanguageModel(NamedTuple):
    """Log-probabilities of hashed byte n-grams, with a row per bucket and a column per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_languages(labeled_docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the rows with non-null `text` and `lang`, including duplicates.

    Model size is independent of corpus size. Up to `MAX_LANGUAGES` languages are supported.
    """
    examples = labeled_docs.select(
        *[col(name).cast("string") for name in ("lang", "text")]
    )
    lang_rows = (
        examples.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(row["lang"] for row in lang_rows)
    count_fn = partial(_count_ngrams, languages=languages)
    partial_counts = map_batches(
        examples.dropna(), count_fn, "bucket int, language int, count long"
    )
    totals = partial_counts.groupBy("bucket", "language").sum("count").toArrow()
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()
    observed = np.flatnonzero(counts.any(axis=0))
    frequencies = counts[:, observed] / counts[:, observed].sum(axis=0)
    background = (frequencies.sum(axis=1, keepdims=True) + 1 / len(frequencies)) / (
        len(observed) + 1
    )
    log_probs = np.log((1 - SMOOTHING) * frequencies + SMOOTHING * background)
    return LanguageModel(
        [languages[i] for i in observed], np.ascontiguousarray(log_probs, np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Return each row's `doc_id`, `languages` with their shares, and top language `lang_pred`.

    `score` is the top language's share, or its posterior probability for monolingual text. Each
    additional language must improve the log-likelihood by `penalty` plus half the log of the
    segment count. Ties are broken by language sort order. If the text has no letters or the model
    has no languages, the result is `und` with a score of 0. Rows are processed independently.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    identify_fn = partial(
        _identify_block, languages=model.languages, table=log_probs_bc, penalty=penalty
    )
    mixture_type = "array<struct<lang: string, share: double>>"
    schema = f"doc_id long, lang_pred string, score double, languages {mixture_type}"
    return map_blocks(select_texts(docs), identify_fn, schema)


def infer_mixture(log_likelihoods: np.ndarray, penalty: float) -> dict[int, float]:
    """Greedily select languages and return their mixture weights by index, largest first.

    `log_likelihoods` has one row per segment, shifted so that each row's maximum is 0.
    """
    totals = log_likelihoods.sum(axis=0)
    min_gain = penalty + np.log(len(log_likelihoods)) / 2
    selected = [int(totals.argmax())]
    weights = [1.0]
    score = totals.max()
    # A mixture's log-likelihood is at most 0, so the search can often be skipped entirely.
    while score + min_gain < 0:
        likelihoods = np.exp(log_likelihoods)
        # Upper-bound each language's gain by assigning it every segment where it beats the mixture.
        segment_scores = np.log(likelihoods[:, selected] @ weights)
        max_gains = np.maximum(log_likelihoods - segment_scores[:, None], 0).sum(axis=0)
        candidates = [
            i
            for i in np.flatnonzero(max_gains > min_gain).tolist()
            if i not in selected
        ]
        fits = {
            i: _fit_mixture_weights(likelihoods[:, [*selected, i]]) for i in candidates
        }
        best = max(fits, key=lambda i: fits[i][0], default=None)
        if best is None or fits[best][0] <= score + min_gain:
            break
        selected.append(best)
        score, weights = fits[best]
    return dict(sorted(zip(selected, weights), key=lambda entry: (-entry[1], entry[0])))


def _fit_mixture_weights(
    likelihoods: np.ndarray, tolerance: float = 1e-3
) -> tuple[float, list[float]]:
    """Return the log-likelihood and per-column weights fitted by EM. The objective is concave."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    score = -np.inf
    while True:
        marginals = likelihoods @ weights
        score, prev_score = np.log(marginals).sum(), score
        if score - prev_score < tolerance:
            return score, weights.tolist()
        weights = (likelihoods * weights / marginals[:, None]).mean(axis=0)


def _byte_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the four-byte window ending at each letter or word separator."""
    texts = TextBlock(column, ending=PADDING)
    lowered = np.frombuffer(texts.data.lower(), np.uint8)
    is_letter = texts.mask(LETTER)
    indices = np.flatnonzero(
        is_letter | np.roll(is_letter, 1) | (lowered == PADDING[0])
    )
    normalized = (
        b" " * len(PADDING)
        + np.where(is_letter, lowered, ord(" ")).take(indices).tobytes()
    )
    return np.searchsorted(indices, texts.offsets), np.ndarray(
        len(indices), "<u4", normalized, strides=(1,)
    )


def _ngram_buckets(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash bucket of every window's trailing n-gram."""
    windows = windows.copy()
    for order, multiplier in zip(
        NGRAM_ORDERS, mix_hash(np.array(NGRAM_ORDERS)).astype(np.uint32) | 1
    ):
        yield (windows >> 8 * (4 - order)) * multiplier >> (32 - BUCKET_BITS)


def _count_ngrams(batches: Batches, languages: list[str]) -> Iterator[Columns]:
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
    for block in iter_blocks(batches, size=1 << 20):
        for lang in block["lang"].unique():
            _, windows = _byte_windows(
                block["text"].filter(pc.equal(block["lang"], lang))
            )
            lang_counts = counts[languages.index(lang.as_py())]
            for buckets in _ngram_buckets(windows):
                lang_counts += np.bincount(buckets, minlength=len(lang_counts))
    language, bucket = np.nonzero(counts)
    yield {"bucket": bucket, "language": language, "count": counts[language, bucket]}


def _segment_log_likelihoods(
    column: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text segment offsets and clipped log-likelihoods relative to each segment's max."""
    offsets, windows = _byte_windows(column)
    segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
    starts = np.repeat(offsets[:-1], segment_counts) + SEGMENT_BYTES * concat_ranges(
        0, segment_counts
    )
    bounds = np.append(starts, len(windows))
    chunk_size = SCORES_PER_STEP // (SEGMENT_BYTES * table.shape[1])
    log_likelihoods = np.empty((len(starts), table.shape[1]))
    for i in range(0, len(starts), chunk_size):
        chunk_bounds = bounds[i : i + chunk_size + 1]
        buckets_by_order = _ngram_buckets(windows[chunk_bounds[0] : chunk_bounds[-1]])
        scores = sum(table.take(buckets, axis=0) for buckets in buckets_by_order)
        log_likelihoods[i : i + chunk_size] = np.add.reduceat(
            scores, chunk_bounds[:-1] - chunk_bounds[0]
        )
    # Each byte appears in sum(NGRAM_ORDERS) n-grams, so rescale to count it only once.
    log_likelihoods = (
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ) / sum(NGRAM_ORDERS)
    return lengths_to_offsets(segment_counts), np.maximum(
        log_likelihoods, -MAX_EVIDENCE
    )


def _identify_block(
    block: pa.RecordBatch, languages: list[str], table: Broadcast, penalty: float
) -> Columns:
    mixtures: list[list] = [[] for _ in range(len(block))]
    scores = np.zeros(len(block))
    if languages:
        offsets, log_likelihoods = _segment_log_likelihoods(block["text"], table.value)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(block["text"], r"\pL")
        ).to_pylist():
            doc_log_likelihoods = log_likelihoods[offsets[row] : offsets[row + 1]]
            weights = infer_mixture(doc_log_likelihoods, penalty)
            mixtures[row] = [(languages[i], weight) for i, weight in weights.items()]
            totals = doc_log_likelihoods.sum(axis=0)
            posterior = 1 / np.exp(totals - totals.max()).sum()
            scores[row] = max(weights.values()) if len(weights) > 1 else posterior
    return {
        "doc_id": block["doc_id"],
        "lang_pred": [
            mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures
        ],
        "score": scores,
        "languages": mixtures,
    }
