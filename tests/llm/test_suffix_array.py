"""Tests for induced suffix sorting and permuted LCP arrays against naive implementations."""

from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmart.llm.suffix_array import permuted_lcp_array, suffix_array

SEPARATOR = 1
PIECES = st.tuples(
    st.lists(st.integers(1, 4), max_size=6), st.sampled_from([1, 1, 2, 30])
)
TEXTS = st.lists(PIECES, max_size=8).map(
    lambda parts: [x for p, n in parts for x in p * n] + [0]
)


@pytest.mark.parametrize("turns_per_step", [0, 10**9], ids=["by bucket", "by suffix"])
@settings(max_examples=200, deadline=None, database=None)
@given(text=TEXTS)
def test_suffixes_are_sorted(turns_per_step, text):
    with patch("shopmart.llm.suffix_array.TURNS_PER_STEP", turns_per_step):
        order = suffix_array(np.array(text, np.uint16))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize("alphabet", [2, 126, 127, 128, 257, 40_000])
def test_supports_any_alphabet_size(alphabet):
    text = np.append(
        np.tile(np.random.default_rng(1).integers(1, alphabet + 1, 700), 3), 0
    )
    symbols = text.tolist()
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda n: symbols[n:]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(text=TEXTS)
def test_common_prefixes_end_at_separators(text):
    truncated_suffixes = [
        bytes(text[start:-1]).split(bytes([SEPARATOR]))[0] for start in range(len(text))
    ]
    symbols = np.array(text, np.uint16)
    max_lengths = np.array([len(suffix) for suffix in truncated_suffixes])
    order = suffix_array(symbols)
    adjacent_pairs = zip(np.roll(order, 1), order)
    expected = [
        len(commonprefix([truncated_suffixes[a], truncated_suffixes[b]]))
        for a, b in adjacent_pairs
    ]
    assert permuted_lcp_array(symbols, order, max_lengths)[order].tolist() == expected
