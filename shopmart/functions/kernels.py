"""NumPy kernels that run on executors, each on a bounded-size chunk partitioned by Spark."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract (node, parent) edges so each non-root node points to its component's lowest ID."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    ids, endpoint_idx = np.unique(endpoints, return_inverse=True)
    endpoint_idx = endpoint_idx.reshape(endpoints.shape)
    root = np.arange(len(ids))
    while (root[endpoint_idx[0]] != root[endpoint_idx[1]]).any():
        np.minimum.at(
            root, root[endpoint_idx].max(axis=0), root[endpoint_idx].min(axis=0)
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = ids[root] != ids
    yield pa.record_batch({"node": ids[is_child], "parent": ids[root][is_child]})


def line_counters(
    line: pa.Array, part: pa.Array, odd_quotes: pa.Array, is_blank: pa.Array
) -> pa.Array:
    """Compute running counts per block, a run of consecutive lines from the same file `part`.

    For each line, return the block's first line, the quote parity before the line, and the
    cumulative counts of non-blank lines that start at even and at odd quote parity.
    """
    parts = part.to_numpy()
    has_odd_quotes = odd_quotes.to_numpy()
    starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
    block_start_idx = np.repeat(starts, np.diff(starts, append=len(parts)))

    def cumsum_by_block(values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values, dtype=np.int32)
        return sums - (sums - values)[block_start_idx]

    parity = (cumsum_by_block(has_odd_quotes) - has_odd_quotes) % 2
    is_non_blank = ~is_blank.to_numpy(zero_copy_only=False)
    counters = {
        "block": line.take(block_start_idx),
        "parity": parity,
        "even_starts": cumsum_by_block(is_non_blank & (parity == 0)),
        "odd_starts": cumsum_by_block(is_non_blank & (parity == 1)),
    }
    return pa.record_batch(counters).to_struct_array()


def frequent_pairs(baskets: pa.Table, min_buyers: int) -> pa.Table:
    """Return the product pairs assigned to this shard that have at least `min_buyers` buyers.

    Each basket has `products`, a `buyers` count and `places`, the 0-based positions of the products
    assigned to this shard. Each of those is paired with the products that follow it in the basket.
    """
    products = pc.list_flatten(baskets["products"]).to_numpy()
    basket_idx = _parent_indices(baskets["places"])
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(baskets["products"]).to_numpy())
    )
    positions = offsets[basket_idx] + pc.list_flatten(baskets["places"]).to_numpy()
    lengths = offsets[basket_idx + 1] - positions - 1
    buyers = baskets["buyers"].to_numpy()[basket_idx]
    sorted_products = products[
        np.lexsort((products, _parent_indices(baskets["products"])))
    ]

    longest_first = np.lexsort((-lengths, products[positions]))
    shard_products, starts = np.unique(
        products[positions[longest_first]], return_index=True
    )
    results = [np.empty((3, 0), np.int64)]
    for product, rows in zip(shard_products, np.split(longest_first, starts[1:])):
        oversized_rows, rows = np.split(
            rows, [_count_oversized_baskets(lengths[rows], buyers[rows], min_buyers)]
        )
        sizes = lengths[rows]
        shifts = np.repeat(positions[rows] + 1 + sizes - np.cumsum(sizes), sizes)
        candidates, candidate_idx = np.unique(
            products[shifts + np.arange(len(shifts))], return_inverse=True
        )
        counts = np.bincount(candidate_idx, np.repeat(buyers[rows], sizes)).astype(
            np.int64
        )
        for row in oversized_rows:
            basket = sorted_products[
                offsets[basket_idx[row]] : offsets[basket_idx[row] + 1]
            ]
            nearest = basket.take(basket.searchsorted(candidates), mode="clip")
            counts += buyers[row] * (nearest == candidates)
        is_frequent = counts >= min_buyers
        results.append(
            np.stack(np.broadcast_arrays(product, candidates, counts))[:, is_frequent]
        )
    left_ids, right_ids, pair_counts = np.concatenate(results, axis=1)
    pairs = {
        "product_a": np.minimum(left_ids, right_ids),
        "product_b": np.maximum(left_ids, right_ids),
    }
    return pa.table(pairs | {"buyers_both": pair_counts})


def _count_oversized_baskets(
    lengths: np.ndarray, buyers: np.ndarray, min_buyers: int
) -> int:
    """Return how many of the longest baskets to binary-search for candidates rather than scan.

    Their combined buyers must be below `min_buyers`, so they cannot form a frequent pair on their
    own, and the last of them must be longer than all remaining baskets combined.
    """
    remaining_lengths = lengths.sum() - np.cumsum(lengths)
    eligible_idx = np.flatnonzero(
        (np.cumsum(buyers) < min_buyers) & (lengths > remaining_lengths)
    )
    return eligible_idx[-1] + 1 if len(eligible_idx) else 0


def _parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
