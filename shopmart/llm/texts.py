"""Store a block of texts in one contiguous UTF-8 buffer for vectorized scanning."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopmart.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_hashes,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps the bytes of a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class WordBlock(NamedTuple):
    """A tokenized block. The words of text `i` span `offsets[i]` to `offsets[i + 1]`."""

    hashes: np.ndarray
    byte_starts: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each `size`-word n-gram within a text."""
        counts = np.maximum(self.counts() - size + 1, 0)
        ngram_starts = concat_ranges(self.offsets[:-1], counts)
        return (
            parent_indices(counts),
            ngram_starts,
            ngram_hashes(self.hashes, size)[ngram_starts],
        )


class TextBlock:
    """Texts concatenated in `data`, each terminated by `ending`. Null texts are treated as empty."""

    def __init__(self, column: pa.Array, ending: bytes = b"\n"):
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = ending.join([*texts, b""])
        self.offsets = lengths_to_offsets([len(text) + len(ending) for text in texts])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a `byte_class`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(byte_table)), self.offsets)
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(
        self, byte_table: bytes = NOT_WHITE_SPACE, lower: bool = False
    ) -> WordBlock:
        """Tokenize into maximal runs of a `byte_class`. `lower` lowercases ASCII before hashing."""
        boundaries = np.flatnonzero(np.diff(self.mask(byte_table), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        hashes = slice_hashes(
            self.data.lower() if lower else self.data, starts, ends - starts
        )
        return WordBlock(hashes, starts, np.searchsorted(starts, self.offsets))
