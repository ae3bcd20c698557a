"""Tokenize text with a public `tokenizers` vocabulary, caching the token ids of distinct words."""

import codecs
import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shopmart.llm.arrays import lengths_to_offsets, concat_ranges
from shopmart.llm.tasks import to_binary_array
from shopmart.llm.texts import TextBlock, byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Larger blocks contain more repeated words, so deduplication saves more work.
TOKEN_BLOCK_BYTES = 1 << 22
MAX_REMEMBERED_BYTES = 1 << 25
WORDS_PER_CALL = 256

LETTER = byte_class(rb"[A-Za-z]")
PUNCTUATION = byte_class(rb"[.,;:!?]")
# Leading bytes of all UTF-8 whitespace characters and of special tokens such as <|endoftext|>.
MAY_JOIN_SPACE = byte_class(rb"[\x00-\x20\xC2\xE1-\xE3<]")
# Matches words that the byte-level pre-tokenizer does not split further.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωА-я]+$"

# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file from the driver, defaulting to the one in `TOKENIZER_DIR`."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """A faster, caching equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`.

    Byte-level tokenizers never merge across word boundaries, so texts are split into words and only
    cache misses are tokenized. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _splits_at_words(json.loads(tokenizer_json))
        self._merger = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        texts = TextBlock(column, ending=b"")
        data = np.frombuffer(texts.data, np.uint8)
        boundaries = self._cuts(texts, data)
        words = to_binary_array(boundaries, data).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        token_counts = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        return (
            lengths_to_offsets(token_counts)[
                np.searchsorted(boundaries, texts.offsets)
            ],
            ids,
        )

    def _cuts(self, texts: TextBlock, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self._splits_at_words:
            is_before_word = ~texts.mask(MAY_JOIN_SPACE)[1:] & ~is_boundary[1:-1]
            is_last_line_feed = (data[:-1] == ord("\n")) & is_before_word
            is_boundary[:-2] |= is_last_line_feed | (
                (data[:-1] == ord(" ")) & is_before_word
            )
            is_boundary[1:-1] |= is_last_line_feed | (
                texts.mask(LETTER)[:-1] & texts.mask(PUNCTUATION)[1:]
            )
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._sizes, self._ids = np.zeros(0, np.int32), np.zeros(0, ID_TYPE)

    def _entries(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).view(pa.string()), PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._splits_at_words
        for encode, indices in (
            (self._merged, misses[is_plain]),
            (self._tokenized, misses[~is_plain]),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._remember(words.take(indices), encode)
        return cache_indices

    def _remember(self, words: pa.BinaryArray, encode: Callable) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(word_list), WORDS_PER_CALL)
        encoded = [
            encode(word_list[start : start + WORDS_PER_CALL]) for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._sizes = np.concatenate(
            [self._sizes, *(np.diff(offsets) for offsets, _ in encoded)]
        )
        self._ids = np.concatenate([self._ids, *(ids for _, ids in encoded)])

    def _tokenized(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return offsets, np.array(encoding.ids, ID_TYPE)

    def _merged(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words like `_tokenized`, skipping costly pre-tokenization and alignment."""
        lines, _ = codecs.charmap_decode(b"\n".join(words), "strict", BYTE_ALPHABET)
        byte_level_words = lines.split(BYTE_ALPHABET[ord("\n")])
        [encoding] = self._merger.encode_batch_fast(
            [byte_level_words], is_pretokenized=True
        )
        ids = np.array(encoding.ids, ID_TYPE)
        word_offsets = lengths_to_offsets(list(map(len, words)))
        return (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
            ids,
        )


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(map(_is_split_safe_token, config["added_tokens"]))
    )


def _is_split_safe_token(token: dict) -> bool:
    """Return True if word splitting cannot break up an added token or change what it matches."""
    text = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        text.startswith("<")
        and not set(text) & set(" \n.,;:!?")
        and not is_context_sensitive
    )
