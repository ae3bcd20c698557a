"""Directory listing and small control file I/O on any Hadoop-compatible file system."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopmart.functions.frames import create_local_df


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def full_uri(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), as Spark reports it."""
        return self._file_system.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"Cannot create the folder {self}")

    def file_names(self) -> list[str]:
        """Return sorted file names (non-recursive), or an empty list for a missing directory."""
        return sorted(file.getPath().getName() for file in self._files())

    def file_versions(self) -> dict[str, tuple[int, int]]:
        """Map each file name in this directory to its size and modification time."""
        return {
            file.getPath().getName(): (file.getLen(), file.getModificationTime())
            for file in self._files()
        }

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last entry by name that matches a glob pattern, or None if none match."""
        matches = self._file_system.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read the Parquet table in schema column order, even if it is partitioned or empty."""
        return self.spark.read.schema(schema).parquet(self.uri).select(schema.names)

    def clear_table(self, schema: StructType) -> None:
        """Overwrite this location with an empty Parquet table."""
        create_local_df(self.spark, [], schema).write.parquet(
            self.uri, mode="overwrite"
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str = "") -> None:
        """Create a new file atomically, so that readers never see partial content."""
        parent_uri, _, name = self.uri.rpartition("/")
        temp_file = Location(self.spark, f"{parent_uri}/.{name}.{uuid4().hex}")
        temp_file.replace_text(text)
        temp_file.rename(self)

    def replace_text(self, text: str) -> None:
        """Overwrite a small file in place. Not atomic: readers may see an empty file mid-write."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _files(self) -> list:
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [entry for entry in entries if entry.isFile()]
