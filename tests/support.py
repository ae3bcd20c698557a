"""Test helpers for building small inputs and comparing results against reference SQL."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shopmart.schemas import ENTITIES, MONEY, Entity
from shopmart.sources.files import Location

LOAD_DAY = date(2024, 3, 1)


class Stopped(Exception):
    """Raised by tests to simulate a job failure."""


def stop(*_arguments: object, **_options: object) -> None:
    raise Stopped


def raw_table(entity: Entity, rows: Sequence[Mapping]) -> pa.Table:
    """Build a raw Arrow table from partial rows. Load order defaults to list order."""
    money_columns = [
        field.name for field in entity.delivered if field.dataType == MONEY
    ]
    records = []
    for row_seq, row in enumerate(rows, start=1):
        lineage = {
            "_loaded_at": datetime(2024, 3, 2, 6),
            "_source_file": f"{entity.name}_{row.get('_execution_date', LOAD_DAY)}.csv",
            "_execution_date": LOAD_DAY,
            "_row_seq": row_seq,
        }
        amounts = {
            name: Decimal(row[name])
            for name in money_columns
            if row.get(name) is not None
        }
        records.append({**lineage, **row, **amounts})
    return pa.Table.from_pylist(records, to_arrow_schema(entity.raw.schema))


def make_raw_df(
    spark: SparkSession, entity: Entity, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(raw_table(entity, rows), entity.raw.schema)


def make_order(
    order_id: object, total: str | None = "10.00", **overrides: object
) -> dict:
    """Build a completed raw order for customer 1 and product 1, applying any `overrides`."""
    return {
        "order_id": None if order_id is None else str(order_id),
        "customer_id": "1",
        "product_id": "1",
        "total_amount": total,
        "order_date": str(LOAD_DAY),
        "order_status": "COMPLETED",
        **overrides,
    }


def write_raw_tables(
    output_dir: Path, rows_by_entity: Mapping[Entity, Sequence[Mapping]]
) -> str:
    for entity in ENTITIES:
        table = raw_table(entity, rows_by_entity.get(entity, []))
        pq.write_table(table, output_dir / f"{entity.raw.name}.parquet")
    return str(output_dir)


def write_landing_file(landing: Location, name: str, *records: str) -> None:
    Path(str(landing), name).write_bytes(
        "".join(f"{record}\n" for record in records).encode()
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), converting decimals and dates to strings."""
    rows = sorted(df.select(*columns or "*").collect(), key=_nulls_first_key)
    return [
        tuple(str(v) if isinstance(v, Decimal | date) else v for v in row)
        for row in rows
    ]


def data_files(directory: Location) -> set[Path]:
    return set(Path(str(directory)).rglob("part-*"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows `read`, `shuffled` and `written` by Spark stages run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.outputRecords()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run inside the block, including writes."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId() + 1
            if store.executionsCount()
            else 0
        )

    first_execution_id = get_next_execution_id()
    yield plans
    executions = map(
        store.execution, range(first_execution_id, get_next_execution_id())
    )
    plans += [
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    ]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, with a tolerance for floats."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for actual_col, expected_col in zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    ):
        if actual_col.type == pa.float64():
            assert actual_col.is_null() == expected_col.is_null()
            assert actual_col.to_numpy() == pytest.approx(
                expected_col.to_numpy(), rel=1e-12, nan_ok=True
            )
        else:
            assert (
                actual_col.cast(pa.string()).to_pylist()
                == expected_col.cast(pa.string()).to_pylist()
            )


def _nulls_first_key(row: Sequence) -> list[tuple]:
    return [(value is not None, value) for value in row]
