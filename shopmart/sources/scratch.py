"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopmart.session import apply_default_settings
from shopmart.sources.files import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single machine may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


class Scratch(Location):
    """A unique temporary directory under `parent`, which defaults to the checkpoint directory.

    It is deleted when its `with` block exits, or otherwise when the application ends.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, parent: Location | None = None
    ):
        parent = parent or Location(spark, get_checkpoint_dir(spark))
        super().__init__(spark, parent / f"shopmart-{purpose}-{uuid4().hex}")
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back, so later steps can scan and prune it."""
        table_dir = self / uuid4().hex
        df.write.parquet(str(table_dir))
        return table_dir.read_parquet(df.schema)


def materialize(df: DataFrame) -> DataFrame:
    """Store `df` for the lifetime of the application, truncating its lineage."""
    return Scratch(df.sparkSession, "rows").store(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for jobs that materialize every step."""
    applied = apply_default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        yield
    finally:
        for key in applied:
            spark.conf.unset(key)
