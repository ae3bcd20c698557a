"""MinHash signatures over word shingles, with a sequential similarity test.

The test is BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012): it only prunes candidates, and the rest need an exact comparison.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa

from shopmart.llm.arrays import (
    ngram_hashes,
    is_in_sorted,
    mix_hash,
    lengths_to_offsets,
    run_offsets,
)
from shopmart.llm.texts import TextBlock

BATCH = 32
SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters, with methods to compute and compare signatures.

    Two texts are similar if the Jaccard similarity of their shingle sets (n-grams of
    `shingle_words` words) is at least `threshold`. `miss_probability` bounds the false negative
    rate for a pair exactly at the threshold, and is split evenly between banding and pruning. More
    similar pairs are far less likely to be missed. Increasing `band_rows` produces fewer false
    positive candidates but requires more bands.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-5
    band_rows: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        return ceil(
            log(self.miss_probability / 2) / log(1 - self.threshold**self.band_rows)
        )

    @cached_property
    def batches(self) -> int:
        return ceil(self.bands * self.band_rows / BATCH)

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        With a uniform prior and `m` of `n` hashes matching, the posterior probability that the
        similarity is at least `t` equals P(X <= m), where X ~ Binomial(n + 1, t).
        """
        t = self.ratio
        epsilon = self.miss_probability / 2 * (1 - t) / self.batches
        min_matches = []
        for trials in range(BATCH + 1, BATCH * self.batches + 2, BATCH):
            pmf = (
                comb(trials, m) * t**m * (1 - t) ** (trials - m) for m in range(trials)
            )
            min_matches.append(
                sum(posterior < epsilon for posterior in accumulate(map(float, pmf)))
            )
        return min_matches

    def shingle_sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit shingle hashes of each text.

        A text with fewer than `shingle_words` words is treated as a single shingle.
        """
        words = TextBlock(column).words(lower=True)
        size = self.shingle_words
        ngrams = ngram_hashes(words.hashes, size)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < size:
                sets.append(ngram_hashes(words.hashes[start:end], end - start))
            else:
                shingles = np.sort(ngrams[start : end - size + 1])
                sets.append(shingles[run_offsets(shingles)[:-1]])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: a 16-bit hash of its minimum under each permutation."""
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes = np.concatenate(sets).astype(np.uint32) | 1
        starts = offsets[non_empty]
        multipliers = mix_hash(np.arange(BATCH * self.batches)).astype(np.uint32) | 1
        min_hashes = np.zeros((len(sets), len(multipliers)), np.uint32)
        min_hashes.T[:, non_empty] = [
            np.minimum.reduceat(hashes * m, starts) for m in multipliers
        ]
        return mix_hash(min_hashes).astype(SIGNATURE_TYPE)

    def survivors(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the row indices in `candidates` that remain after pruning against row `query`."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            hashes = signatures[:, batch * BATCH : (batch + 1) * BATCH]
            matches += (hashes[candidates] == hashes[query]).sum(axis=1)
            is_candidate = matches >= min_matches
            candidates = candidates[is_candidate]
            matches = matches[is_candidate]
            if not len(candidates):
                break
        return candidates

    def are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidates whose Jaccard similarity to `query` meets the threshold.

        Uses exact integer arithmetic. The candidate sets must be non-empty.
        """
        offsets = lengths_to_offsets([len(shingles) for shingles in candidates])
        is_shared = is_in_sorted(np.concatenate(candidates), query)
        intersection = np.add.reduceat(is_shared, offsets[:-1], dtype=np.int64)
        union = len(query) + np.diff(offsets) - intersection
        return intersection * self.ratio.denominator >= union * self.ratio.numerator
