"""Partition sizing that keeps task size bounded regardless of input size."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from shopmart.session import shuffle_partitions

ROWS_PER_PARTITION = 125_000
# Sizes are in compressed bytes. The same rows take many times more memory in a sort or hash table.
TASK_BYTES = 16 << 20
# For steps that produce multiple output rows per input row.
EXPANDING_TASK_BYTES = 4 << 20

_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(
    spark: SparkSession, rows: int = 0, shuffle_bytes: int = TASK_BYTES
) -> Iterator[None]:
    """Temporarily limit task size, so that larger inputs produce more tasks.

    The shuffle partition count is sized for `rows` input rows, and AQE coalesces partitions up to
    `shuffle_bytes`. Existing stricter settings are preserved. Contexts may overlap, including
    across threads, and the original session settings are restored when the last one exits.
    """
    try:
        with _lock:
            _active_contexts[spark] += 1
            saved_settings = _original_settings.setdefault(spark, {})
            for key, value in _tighter_settings(spark, rows, shuffle_bytes).items():
                saved_settings.setdefault(key, spark.conf.get(key, None))
                spark.conf.set(key, value)
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for key, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def _tighter_settings(
    spark: SparkSession, rows: int, shuffle_bytes: int
) -> dict[str, int]:
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        # Scale with the scan partition size so that small files are still packed into one task.
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
    }
    overrides = {
        key: limit
        for key, limit in limits.items()
        if _parse_bytes(spark.conf.get(key)) > limit
    }
    if rows // ROWS_PER_PARTITION > shuffle_partitions(spark):
        overrides["spark.sql.shuffle.partitions"] = rows // ROWS_PER_PARTITION
    return overrides


def _parse_bytes(size: str) -> int:
    """Convert a size string such as '4096', '64m' or '1GB' to bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
