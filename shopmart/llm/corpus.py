"""Helpers for reading, filtering and updating document tables, preserving unrelated columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, length, when

from shopmart.sources.scratch import materialize

# Covers any subset of 128 million consecutive ids with a 32 MB broadcast table.
MAX_BROADCAST_CELLS = 2_000_000


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def select_texts(docs: DataFrame, *label_cols: str) -> DataFrame:
    """Select and cast only `doc_id`, `text` and `label_cols` to avoid column name collisions."""
    string_cols = [col(name).cast("string") for name in ("text", *label_cols)]
    return docs.select(col("doc_id").cast("long"), *string_cols)


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, since no edge or filter result can reference them."""
    return docs.filter(col("doc_id").isNotNull())


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` with `rejected` on `doc_id`, dropping null ids and keeping all columns.

    Rejected ids are packed into an exact bitmap of 64-bit cells. A small enough bitmap is
    broadcast to avoid shuffling the documents. A larger one falls back to a shuffle join.
    """
    cell_index = expr("shiftright(bigint(doc_id), 6)")
    mask = expr("shiftleft(1L, int(bigint(doc_id) & 63))")
    bitmap = materialize(
        rejected.groupBy(cell_index.alias("cell")).agg(bit_or(mask).alias("bits"))
    )
    is_rejected = (cell_index == bitmap["cell"]) & (
        bitmap["bits"].bitwiseAND(mask) != 0
    )
    if bitmap.count() <= MAX_BROADCAST_CELLS:
        bitmap = broadcast(bitmap)
    return drop_null_ids(docs).join(bitmap, is_rejected, "left_anti")


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` and, if `n_chars` exists, recompute it for rows whose text changed."""
    n_chars = when(new_text != col("text"), length(new_text)).otherwise(col("n_chars"))
    updates = {"text": new_text, "n_chars": n_chars}
    return docs.withColumns(
        {name: updates[name] for name in updates if name in docs.columns}
    )
