"""Write and read daily batches in a round-trippable CSV format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopmart.schemas import DATE, Entity, extend_schema
from shopmart.sources.files import Location
from shopmart.sources.writing import cluster_for_write

# Comma-delimited with a header. Double quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the reader drops NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_batches(df: DataFrame, entity: Entity, base_dir: Location) -> None:
    """Write the business columns to `ENTITY/execution_date=DATE`, overwriting those partitions.

    A large partition is split into multiple files, each with a header.
    """
    batches = df.select(
        *entity.delivered.names, col("_execution_date").alias("execution_date")
    )
    (
        cluster_for_write(batches, "execution_date")
        .write.options(**CSV_OPTIONS, partitionOverwriteMode="dynamic")
        .partitionBy("execution_date")
        .csv(str(base_dir / entity.name), mode="overwrite")
    )


def read_batches(entity: Entity, base_dir: Location) -> DataFrame:
    """Read the output of `write_batches`, including `execution_date`. Empty strings become null."""
    return (
        base_dir.spark.read.options(
            **CSV_OPTIONS, multiLine="true", enforceSchema="false"
        )
        .schema(extend_schema(entity.delivered, execution_date=DATE))
        .csv(str(base_dir / entity.name), mode="FAILFAST")
        .select("execution_date", *entity.delivered.names)
    )
