"""Helpers for creating, unioning and filtering DataFrames."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmart.functions.dates import day


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small set of in-memory rows, such as a folder listing."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_row_number(
    top_k_df: DataFrame, output_col: str, *sort_keys: Column | str
) -> DataFrame:
    """Add 1-based row numbers to a small top-k result, by descending `sort_keys` with nulls last."""
    entries = collect_list(struct(*sort_keys, struct("*").alias("row")))
    ranked_df = top_k_df.agg(sort_array(entries, asc=False).alias("all")).select(
        posexplode("all")
    )
    return ranked_df.select(
        "col.row.*", (col("pos") + 1).cast("long").alias(output_col)
    )


def ascending_key(column: str) -> Column:
    """Return an ascending integer key for `with_row_number`. Unlike negation, it cannot overflow."""
    return bitwise_not(column)


def null_safe_isin(column: str, values: Collection) -> Column:
    """Return an `isin` filter that supports predicate pushdown and in which None matches null."""
    non_null_values = [value for value in values if value is not None]
    predicate = col(column).isin(
        [day(x) if isinstance(x, date) else x for x in non_null_values]
    )
    return predicate | col(column).isNull() if None in values else predicate


def collect_distinct_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a low-cardinality column, such as a date or partition key."""
    return {row[0] for row in df.select(column).distinct().collect()}


def replace_where(
    target_df: DataFrame, updates_df: DataFrame, condition: Column
) -> DataFrame:
    """Replace the rows of `target_df` that match `condition` with `updates_df`."""
    return target_df.where(~condition.eqNullSafe(True)).unionByName(updates_df)


def replace_keys(
    target_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Replace the rows matching `keys_df` with `updates_df`. Keys with no update are deleted."""
    return target_df.join(keys_df, keys_df.columns, "left_anti").unionByName(updates_df)
