"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def is_in_sorted(values: np.ndarray, sorted_members: np.ndarray) -> np.ndarray:
    if not len(sorted_members):
        return np.zeros(len(values), bool)
    return (
        sorted_members.take(np.searchsorted(sorted_members, values), mode="clip")
        == values
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the rolling minimum or maximum over `window_size` consecutive values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size += step
    return values


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of each n-gram in `hashes` by repeated doubling."""
    ngrams, length = hashes, 1
    for bit in f"{ngram_size:b}"[1:]:
        ngrams = ngrams[:-length] * pow(GOLDEN_RATIO, length, 2**64) + ngrams[length:]
        length *= 2
        if bit == "1":
            ngrams = ngrams[:-1] * GOLDEN_RATIO + hashes[length:]
            length += 1
    return mix_hash(ngrams)


def slice_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of `data`, reading eight bytes at a time."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
    hashes = mix_hash(words[starts] & masks[np.minimum(lengths, 8)])
    multiword_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[multiword_idx] - 1) // 8
    slice_idx = np.repeat(multiword_idx, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_words = (
        words[starts[slice_idx] + byte_offsets]
        & masks[np.minimum(lengths[slice_idx] - byte_offsets, 8)]
    )
    hashes[multiword_idx] += np.add.reduceat(
        mix_hash(tail_words ^ mix_hash(byte_offsets)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes + lengths.astype(np.uint64) * MIX_MULTIPLIERS[0]
