"""Surface-level text statistics: word, line, character and repetition counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopmart.llm.arrays import is_in_sorted, mix_hash, slice_hashes
from shopmart.llm.corpus import select_texts
from shopmart.llm.tasks import Columns, map_blocks
from shopmart.llm.texts import TextBlock, WordBlock, byte_class

REPEAT_WINDOW = 8
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)

SYMBOLS = byte_class(rb"[#*$%&|<>]")
CAPITALS = byte_class(rb"[A-Z]")
PUNCTUATION = byte_class(rb"[.,;:!?]")
WHITE_SPACE_OR_CONTINUATION = byte_class(rb"[\x20\x09-\x0D\x80-\xBF]")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang` and `source` with the `COUNT_COLUMNS` for its text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Lines are split
    on line feeds, ignoring blank lines; `n_dup_lines` counts duplicates of an earlier line.
    `n_repeat_words` counts the words covered by an 8-gram that occurs more than once in the text.
    """
    count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    schema = f"doc_id long, lang string, source string, {count_fields}"
    return map_blocks(
        select_texts(docs, "lang", "source"), _compute_block_statistics, schema
    )


def _compute_block_statistics(block: pa.RecordBatch) -> Columns:
    texts = TextBlock(block["text"])
    words = texts.words()
    n_lines, n_distinct_lines = _line_counts(texts, words)
    return {
        **{name: block[name] for name in ("doc_id", "lang", "source")},
        "n_words": words.counts(),
        "word_chars": np.diff(texts.offsets) - texts.count(WHITE_SPACE_OR_CONTINUATION),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": texts.count(CAPITALS),
        "n_punctuation": texts.count(PUNCTUATION),
    }


def _line_counts(texts: TextBlock, words: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.byte_starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    row_indices = texts.text_at(starts)
    keys = mix_hash(
        slice_hashes(texts.data, starts, ends - starts)
    ) + row_indices.astype(np.uint64)
    unique_indices = np.unique(keys, return_index=True)[1]
    return tuple(
        np.bincount(indices, minlength=len(texts))
        for indices in (row_indices, row_indices[unique_indices])
    )


def _count_repeated_words(words: WordBlock) -> np.ndarray:
    row_indices, ngram_starts, hashes = words.grams(REPEAT_WINDOW)
    keys = hashes + row_indices.astype(np.uint64)
    sorted_keys = np.sort(keys)
    is_repeated = is_in_sorted(
        keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    )
    start_deltas = np.diff(ngram_starts[is_repeated], prepend=-REPEAT_WINDOW)
    newly_covered = np.minimum(start_deltas, REPEAT_WINDOW)
    return np.bincount(
        row_indices[is_repeated], newly_covered, len(words.counts())
    ).astype(np.int64)
