"""Suffix array and longest common prefix (LCP) array construction for one shard of text.

Sorting uses SA-IS from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009). LCP computation follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009).
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shopmart.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from shopmart.llm.tasks import to_binary_array

# One vectorized NumPy step on a bucket costs about this many Python loop iterations.
TURNS_PER_STEP = 500


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only zero."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    ranks = _rank_lms_substrings(symbols, is_s_type, lms_positions)
    order = (
        suffix_array(ranks)
        if ranks.max() + 1 < len(ranks)
        else _invert_permutation(ranks)
    )
    return _induced_sort(symbols, is_s_type, lms_positions[order])


def permuted_lcp_array(
    symbols: np.ndarray, order: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    `max_lengths` is each position's distance to the next separator, which caps its LCP length.
    """
    previous = np.empty_like(order)
    previous[order] = np.roll(order, 1)
    # If both suffixes just continue the previous pair, the LCP is reducible: that pair's minus one.
    is_reducible = (previous[1:] == previous[:-1] + 1) & (
        symbols[:-1] == symbols[previous[:-1]]
    )
    irreducible = np.flatnonzero(
        np.concatenate([[True], ~is_reducible | (max_lengths[:-1] == 0)])
    )
    lcp_lengths = _match_lengths(
        symbols, irreducible, previous[irreducible], max_lengths[irreducible]
    )
    return np.repeat(
        irreducible + lcp_lengths, np.diff(irreducible, append=len(order))
    ) - np.arange(len(order))


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). The last is always S-type."""
    runs = run_offsets(symbols)
    values = symbols[runs[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], True), np.diff(runs))


def _rank_lms_substrings(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive leftmost S-type (LMS) positions.

    Shards consist of duplicated text, so most substrings recur. Only distinct substrings are ranked:
    they are concatenated after the zero sentinel and induced-sorted from their last symbols.
    """
    starts = lms_positions[:-1]
    lengths = np.diff(lms_positions) + 1
    substrings = to_binary_array(
        lengths_to_offsets(lengths), symbols[concat_ranges(starts, lengths)]
    ).dictionary_encode()
    codes = substrings.indices.to_numpy()
    unique_indices = np.empty(len(substrings.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    positions = np.append(
        lms_positions[-1],
        concat_ranges(starts[unique_indices], lengths[unique_indices]),
    )
    boundaries = lengths_to_offsets(lengths[unique_indices]) + 1
    code_by_position = np.full(len(positions), -1)
    code_by_position[boundaries[:-1]] = np.arange(len(unique_indices))
    sorted_codes = code_by_position[
        _induced_sort(
            symbols[positions], is_s_type[positions], boundaries - 1, boundaries[:-1]
        )
    ]
    return np.append(
        _invert_permutation(sorted_codes[sorted_codes >= 0])[codes] + 1, np.int32(0)
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    seeds: np.ndarray,
    string_starts: np.ndarray | int = 0,
) -> np.ndarray:
    """Place the seeds at the ends of their buckets, then induce the L-type and S-type suffixes.

    `string_starts` are the positions where a string begins, which have no predecessor.
    """
    buckets = lengths_to_offsets(np.bincount(symbols))
    runs = run_offsets(symbols)
    longest_runs = np.zeros(len(buckets), np.int64)
    np.maximum.at(longest_runs, symbols[runs[:-1]], np.diff(runs))
    should_vectorize = TURNS_PER_STEP * longest_runs.sum() < len(symbols)
    sweep = _sweep_buckets if should_vectorize else _sweep_suffixes

    order = np.zeros(len(symbols), np.int32)
    counts = np.bincount(symbols[seeds], minlength=len(buckets) - 1)
    order[concat_ranges(buckets[1:] - counts, counts)] = seeds[
        symbols[seeds].argsort(kind="stable")
    ]
    previous_symbols = np.roll(symbols, 1).astype(np.min_scalar_type(-len(buckets)))
    follows_s_type = np.roll(is_s_type, 1)
    l_targets = np.where(follows_s_type, -1, previous_symbols)
    # The right-to-left pass reuses the same sweep with the array and alphabet reversed.
    s_targets = np.where(follows_s_type, len(buckets) - 2 - previous_symbols, -1)
    l_targets[0] = s_targets[0] = l_targets[string_starts] = s_targets[
        string_starts
    ] = -1
    sweep(order, l_targets, buckets)
    sweep(order[::-1], s_targets, len(symbols) - buckets[::-1])
    return order


def _sweep_suffixes(
    order: np.ndarray, targets: np.ndarray, buckets: np.ndarray
) -> None:
    """Scan `order`, appending each suffix's predecessor to its bucket in `targets` (-1 skips it)."""
    slots = memoryview(order)
    targets = memoryview(targets)
    heads = buckets.tolist()
    for suffix in slots:
        bucket = targets[suffix]
        if bucket >= 0:
            head = heads[bucket]
            slots[head] = suffix - 1
            heads[bucket] = head + 1


def _sweep_buckets(order: np.ndarray, targets: np.ndarray, buckets: np.ndarray) -> None:
    """Run a vectorized `_sweep_suffixes`, processing all pending suffixes in a bucket at once."""
    heads = buckets.copy()

    def place_predecessors(suffixes: np.ndarray) -> None:
        target_buckets = targets.take(suffixes)
        selected = target_buckets.argsort(kind="stable")[
            np.count_nonzero(target_buckets < 0) :
        ]
        target_buckets = target_buckets[selected]
        runs = run_offsets(target_buckets)
        bucket_ids = target_buckets[runs[:-1]]
        counts = np.diff(runs)
        order[concat_ranges(heads[bucket_ids], counts)] = suffixes[selected] - 1
        heads[bucket_ids] += counts

    for bucket, (cursor, end) in enumerate(pairwise(buckets.tolist())):
        while cursor < (head := heads[bucket]):
            place_predecessors(order[cursor:head])
            cursor = head
        if cursor < end:
            place_predecessors(order[cursor:end])


def _match_lengths(
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_lengths: np.ndarray,
    max_width: int = 256,
) -> np.ndarray:
    """Return each suffix pair's LCP length, up to `max_lengths`, comparing chunks of growing width."""
    windows = sliding_window_view(np.pad(symbols, (0, max_width)), max_width)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    width = 16
    while len(active_pairs):
        chunks = windows[offset:, :width]
        is_mismatch = chunks[left[active_pairs]] != chunks[right[active_pairs]]
        first_mismatch = is_mismatch.argmax(axis=1)
        is_equal = (first_mismatch == 0) & ~is_mismatch[:, 0]
        lengths[active_pairs] = offset + np.where(is_equal, width, first_mismatch)
        offset = offset + width
        width = min(2 * width, max_width)
        active_pairs = active_pairs[is_equal & (max_lengths[active_pairs] > offset)]
    return np.minimum(lengths, max_lengths)
