"""Helpers for small synthetic corpora, including edge cases that every operator must handle."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "é É 🎈 \u00a0 \u2028 a\0b İ",
    "a " * 300,
    "x" * 3000,
    "line\nline\n\n \nline \nline",
]
# Names that could collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "kept",
    "start",
    "spans",
    "group",
    "row",
    "count",
    "rejected_id",
    "_salt",
    "a.b",
)


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdklmnprst"
) -> str:
    """Generate sentences of random words with occasional line breaks."""
    parts, is_new_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(alphabet, k=rng.randint(2, 9)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if is_new_sentence else word) + separator)
        is_new_sentence = "." in separator
    return "".join(parts).rstrip()


def make_documents_table(rows: Sequence[str | dict | None]) -> pa.Table:
    """Build a documents table from texts or partial records. IDs start at 0 by default."""
    records = []
    for doc_id, row in enumerate(rows):
        row = row if isinstance(row, dict) else {"text": row}
        n_chars = len(row["text"]) if row.get("text") is not None else None
        records.append(
            {"doc_id": doc_id, "lang": "xx", "source": "web", "n_chars": n_chars} | row
        )
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Sequence[str | dict | None]
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions and columns that test name collisions."""
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def write_corpus(
    folder: Path, rows: Sequence, benchmark_items: Sequence[tuple] = ()
) -> str:
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    benchmark = [dict(zip(BENCHMARK_SCHEMA.names, item)) for item in benchmark_items]
    pq.write_table(
        pa.Table.from_pylist(benchmark, BENCHMARK_SCHEMA), folder / "benchmark.parquet"
    )
    return str(folder)


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in df.toArrow().to_pylist()}
