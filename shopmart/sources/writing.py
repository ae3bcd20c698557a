"""Write helpers that minimize file count and storage size without unnecessary shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from shopmart.operators.joins import fits_broadcast

COMPRESSION = "zstd"
# A shuffle is not worth its cost if it saves only a few files or the files are already large.
FILE_COUNT_THRESHOLD = 4
ROWS_PER_LARGE_FILE = 50_000


def cluster_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance `df` if a write partitioned by `column` would produce many small files.

    Data from daily files or a partitioned table is usually already clustered, which is detected by
    scanning only `column`. Other data is shuffled, with large partitions split across tasks.
    """
    if not fits_broadcast(df):
        counts_df = (
            df.select(column)
            .groupBy(spark_partition_id().alias("_task"), column)
            .count()
        )
        num_files, num_tasks, num_values, num_rows = counts_df.agg(
            count("*"), count_distinct("_task"), count_distinct(column), F.sum("count")
        ).first()
        if (
            num_files <= FILE_COUNT_THRESHOLD * (num_tasks + num_values)
            or num_rows >= ROWS_PER_LARGE_FILE * num_files
        ):
            return df
    return df.hint("rebalance", column)
