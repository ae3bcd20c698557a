"""Apply Python functions to DataFrames in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmart.llm.arrays import lengths_to_offsets, run_offsets
from shopmart.session import apply_default_settings

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

# Small enough for a block's temporary arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18
BATCH_BYTES = 1 << 22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, and with long texts Spark's default
    allows much larger batches.
    """
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, converting the column mappings it yields to `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused, and an idle one would otherwise retain its peak Arrow and NumPy memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of about `size` bytes of text."""
    return map_batches(
        df, lambda batches: map(func, iter_blocks(batches, size)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    sort_cols: list[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `func` with batches of complete groups, each sorted by `sort_cols`, and the group offsets.

    The caller must bound the group size. Unlike `applyInArrow`, this has no per-group overhead.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for groups, offsets in rebatch_by_group(batches, key):
            yield from func(groups, offsets)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *sort_cols),
        process_groups,
        schema,
    )


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches sorted by integer `keys` to group boundaries, yielding each with its offsets."""

    def concat_with_offsets(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(chunks) if len(chunks) > 1 else chunks[0]
        return combined, run_offsets(*(combined[key].to_numpy() for key in keys))

    pending = []
    for batch in batches:
        last_group_start = concat_with_offsets([batch])[1][-2]
        if last_group_start or (
            pending and any(pending[0][key][0] != batch[key][0] for key in keys)
        ):
            yield concat_with_offsets([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_with_offsets(pending)


def iter_blocks(
    batches: Batches, size: int = BLOCK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices holding about `size` bytes of `column`. Only the last row can cross the limit."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for low, high in pairwise(
            run_offsets(lengths_to_offsets(lengths + 1)[:-1] // size)
        ):
            yield batch[low:high]


def to_list_array(offsets: np.ndarray, values: np.ndarray | Columns) -> pa.ListArray:
    """Build a list array, with struct elements if `values` is a mapping of fields."""
    if isinstance(values, Mapping):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list array. Null lists are treated as empty."""
    return (
        lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        column.flatten(),
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes of `values` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
