"""Test table creation, publishing, upserts and failure recovery."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shopmart.functions.frames import create_local_df
from shopmart.operators.staging import stage_entity
from shopmart.schemas import DATE, INTEGER, ORDERS, TABLES, TEXT, columns
from shopmart.sources.partitions import PartitionedTable
from shopmart.sources.releases import Patch, PublishedTables
from shopmart.sources.scratch import Scratch, get_checkpoint_dir
from shopmart.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    Stopped,
    data_files,
    make_order,
    make_raw_df,
    collect_sorted_rows,
    stop,
)

NOTES_SCHEMA = columns(key=INTEGER, day=DATE, note=TEXT)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
FRIDAY = date(2024, 3, 8)


@pytest.fixture
def table(spark, folder) -> PartitionedTable:
    table = PartitionedTable(folder / "notes", NOTES_SCHEMA, "day")
    rows = [(1, MONDAY, "a"), (2, MONDAY, "b"), (3, TUESDAY, "c"), (4, None, "d")]
    table.upsert(create_local_df(spark, rows, NOTES_SCHEMA), "key")
    return table


def test_create_tables_preserves_existing_rows(spark, warehouse):
    warehouse.raw_table(ORDERS).replace(make_raw_df(spark, ORDERS, [make_order(1)]))
    warehouse.create_tables()
    warehouse.create_tables()
    for table in TABLES:
        stored_df = warehouse.read(table)
        assert stored_df.schema == table.schema
        assert stored_df.count() == (1 if table.name == "raw_orders" else 0)


def test_external_raw_layer_is_read_only(spark, folder, empty_shop):
    with pytest.raises(PermissionError):
        Warehouse(spark, folder, raw_location=empty_shop).raw_table(ORDERS)


def test_reading_staging_table_raises_after_failed_rebuild(spark, warehouse):
    staged_df = stage_entity(make_raw_df(spark, ORDERS, [make_order(1)]), ORDERS)
    warehouse.replace_staging(ORDERS, staged_df)
    failing_df = staged_df.withColumn(
        "quantity", raise_error("order_status").cast("long")
    )
    with pytest.raises(PySparkException):
        warehouse.replace_staging(ORDERS, failing_df)
    warehouse.create_tables()
    with pytest.raises(MissingTableError, match="has not finished"):
        warehouse.staged(ORDERS)


def test_tables_are_published_atomically(spark, folder):
    tables = PublishedTables(folder)
    schema = spark.range(1).schema

    def get_row_counts() -> list[int]:
        return [tables.read(name, schema).count() for name in "ab"]

    tables.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).select(
        raise_error(lit("boom")).cast("long").alias("id")
    )
    with pytest.raises(PySparkException):
        tables.publish({"a": spark.range(2), "b": failing_df})
    assert get_row_counts() == [1, 1]

    for _ in range(2):
        tables.publish({"a": tables.read("a", schema).union(spark.range(1))})
    assert get_row_counts() == [3, 1]


def test_patches_are_merged_compacted_and_retained_for_snapshot_reads(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("shopmart.sources.releases.PATCHES_PER_LEVEL", 3)
    rng = random.Random(1)
    tables = PublishedTables(folder, history=4)
    expected = {key: (key, None, "base") for key in range(10)}
    tables.publish({"notes": create_local_df(spark, expected.values(), NOTES_SCHEMA)})
    snapshots = []
    for version in range(20):
        deleted_key, *upserted_keys = keys = rng.sample(range(14), 3)
        upserted_rows = {key: (key, None, str(version)) for key in upserted_keys}
        expected = {
            key: row
            for key, row in (expected | upserted_rows).items()
            if key != deleted_key
        }
        keys = create_local_df(spark, zip(keys), columns(key=INTEGER))
        tables.publish(
            {
                "notes": Patch(
                    keys, create_local_df(spark, upserted_rows.values(), NOTES_SCHEMA)
                )
            }
        )
        snapshots.append(
            (tables.read("notes", NOTES_SCHEMA), sorted(expected.values()))
        )
        old_snapshot_df, expected_rows = snapshots[max(version - 3, 0)]
        assert collect_sorted_rows(old_snapshot_df) == expected_rows
    assert collect_sorted_rows(tables.read("notes", NOTES_SCHEMA, keys)) == sorted(
        upserted_rows.values()
    )
    assert len(tables.release().live["notes"]) <= 6
    assert len((folder / "_releases").file_names()) == 4
    assert len(list(Path(str(folder), "notes").iterdir())) <= 9


def test_upsert_moves_keys_and_leaves_other_partitions_untouched(spark, table):
    original_files = data_files(table.folder / f"day={TUESDAY}")
    table.upsert(
        create_local_df(spark, [(1, MONDAY, None), (4, FRIDAY, "e")], NOTES_SCHEMA),
        "key",
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "2024-03-04", None),
        (2, "2024-03-04", "b"),
        (3, "2024-03-05", "c"),
        (4, "2024-03-08", "e"),
    ]
    assert data_files(table.folder / f"day={TUESDAY}") == original_files


@pytest.mark.parametrize("moment", ["swapping partitions", "clearing a partition"])
def test_interrupted_upsert_recovers_on_retry(spark, table, monkeypatch, moment):
    batch_df = create_local_df(
        spark, [(1, MONDAY, "new"), (3, FRIDAY, "moved")], NOTES_SCHEMA
    )

    def drop_partition_and_fail(*_):
        table.clear([MONDAY])
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        if moment == "swapping partitions":
            patch.setattr(table, "_write", drop_partition_and_fail)
        else:
            patch.setattr(table, "clear", stop)
        table.upsert(batch_df, "key")
    table.upsert(batch_df, "key")
    assert collect_sorted_rows(table.read(), "key", "note") == [
        (1, "new"),
        (2, "b"),
        (3, "moved"),
        (4, "d"),
    ]


def test_scratch_cleanup_preserves_sibling_files(spark, folder):
    (folder / "precious").create_text("kept")
    with Scratch(spark, "test", parent=folder) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert not scratch.exists()
    assert Path(str(folder), "precious").read_text() == "kept"


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
