"""Corpus preprocessing for language model training: filtering, deduplication, masking, packing.

Unless documented otherwise, operators read `doc_id` and `text` and ignore all other columns,
regardless of name. Null text is treated as empty, text is never truncated, and empty input
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
