"""Read and number CSV records in parallel, even within a single large file.

Quoted fields may contain line breaks, which Spark's CSV reader supports only by reading each file
in a single task. This module reads files as text lines instead, which are splittable. A line
continues the previous record if and only if an odd number of quotes precedes it in the file. The
scan counts quotes per block of lines, and one-row summaries of the preceding blocks then determine
whether a block starts inside a quoted field. Only the lines of multiline records are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from shopmart.functions.kernels import line_counters
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import Scratch

SKIP_BYTE_ORDER_MARK = "spark.shopmart.landing.skipByteOrderMark"
# Each block's offsets take about 40 bytes and cover up to 10,000 lines.
MAX_BROADCAST_BLOCKS = 2_000_000

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_FIELD_CONTENT = rf'"?((?<="){_QUOTED_TEXT}|[^,]*+)"?,'
# Matches complete fields, except that the last one may continue on the next line.
_WELL_FORMED_LINE = rf'^(?:{_FIELD},)*+(?:{_FIELD}\r?|"{_QUOTED_TEXT})\z'


def read_records(paths: Sequence[str], scratch: Scratch) -> DataFrame:
    """Read UTF-8 CSV records as `file_name`, `row_seq`, `text` and `has_stray_quote`.

    File names must be unique. Files are read once into `scratch`, and the header has `row_seq` 0.
    Empty records are skipped and a record's trailing carriage return is stripped. A byte order
    mark is kept in the header unless the `SKIP_BYTE_ORDER_MARK` setting is true.

    Record boundaries are ambiguous if a file has a quote that does not enclose a whole field.
    Every line of such a file is treated as a record and flagged with `has_stray_quote`.
    """
    lines = _assign_record_numbers(
        scratch.store(_scan_lines(scratch.spark, paths)), scratch
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    multiline_df = (
        lines.filter(~col("is_whole"))
        .groupBy("file_name", "row_seq", "has_stray_quote")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    records = (
        lines.filter("is_whole").select(multiline_df.columns).unionByName(multiline_df)
    )
    text = col("text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records.withColumn("text", stripped_text)


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip outer quotes. Use `unescape` for inner quotes."""
    extracted_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_CONTENT))
    return when(record.contains('"'), extracted_fields).otherwise(split(record, ","))


def unescape(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with `line_counters` and validity flags for starting outside or inside quotes."""
    text = col("text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    counters_udf = arrow_udf(
        line_counters, "block long, parity int, even_starts int, odd_starts int"
    )
    split_id = xxhash64("file_name", "split")
    is_unquoted = ~text.contains('"')
    return (
        spark.read.text(list(paths), lineSep="\n")
        .select(
            "_metadata.file_name",
            "_metadata.file_size",
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            col("value").alias("text"),
        )
        .withColumns({"odd_quotes": quote_count % 2, "is_blank": text.isin("", "\r")})
        .select(
            "*",
            counters_udf("line", split_id, "odd_quotes", "is_blank").alias("counters"),
            octet_length(text).alias("size"),
            (is_unquoted | text.rlike(_WELL_FORMED_LINE)).alias("fits_outside"),
            (is_unquoted | concat(lit('"'), text).rlike(_WELL_FORMED_LINE)).alias(
                "fits_inside"
            ),
        )
        .select("*", "counters.*")
        .drop("counters")
    )


def _assign_record_numbers(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each line its record's `row_seq` and flag single-line records with `is_whole`."""
    offsets = scratch.store(_block_offsets(lines))
    lines = join_dimensions(
        lines, "line", {"block": offsets}, "inner", MAX_BROADCAST_BLOCKS
    )
    in_quotes = ~col("has_stray_quote") & (col("parity_before") + col("parity") == 1)
    is_header = col("line").eqNullSafe(col("header_line"))
    if scratch.spark.conf.get(SKIP_BYTE_ORDER_MARK, "false").lower() != "true":
        bom = when(is_header & col("has_byte_order_mark"), "\ufeff")
        lines = lines.withColumn("text", coalesce(concat(bom, "text"), "text"))
    return (
        lines.filter(~col("is_blank") | in_quotes | is_header)
        .withColumn("row_seq", col("last_seq") + _record_starts())
        .withColumn(
            "is_whole", col("has_stray_quote") | ~in_quotes & (col("odd_quotes") == 0)
        )
    )


def _record_starts() -> Column:
    """Select the record-start count for the block's initial quote parity. Both are precomputed."""
    return expr("""CASE WHEN has_stray_quote THEN even_starts + odd_starts
                WHEN parity_before = 0 THEN even_starts ELSE odd_starts END""")


def _block_offsets(lines: DataFrame) -> DataFrame:
    """Compute the quote parity and last `row_seq` preceding each block, plus file metadata."""
    block_window = Window.partitionBy("file_name").orderBy("split", "block")
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.sum(value).over(block_window) - value

    is_well_formed = bool_and(
        expr("if(parity_before = 0, sound_if_even, sound_if_odd)")
    )
    has_unclosed_quote = F.sum("odd_quotes").over(file_window) % 2 == 1
    blank_header = (col("is_first") & col("starts_blank")).cast("int")
    # Spark silently strips the BOM, so detect it from the three bytes missing from the line sizes.
    missing_bytes = col("file_size") - F.sum("size").over(file_window)
    return (
        lines.groupBy("file_name", "file_size", "split", "block")
        .agg(
            F.sum("odd_quotes").alias("odd_quotes"),
            F.max("even_starts").alias("even_starts"),
            F.max("odd_starts").alias("odd_starts"),
            expr(
                "bool_and(if(parity = 0, fits_outside, fits_inside)) AS sound_if_even"
            ),
            expr("bool_and(if(parity = 1, fits_outside, fits_inside)) AS sound_if_odd"),
            min_by("is_blank", "line").alias("starts_blank"),
            F.sum(col("size") + 1).alias("size"),
        )
        .withColumn("is_first", row_number().over(block_window) == 1)
        .withColumn("parity_before", sum_preceding(col("odd_quotes")) % 2)
        .withColumn(
            "has_stray_quote", ~is_well_formed.over(file_window) | has_unclosed_quote
        )
        .select(
            "block",
            "parity_before",
            "has_stray_quote",
            (
                sum_preceding(_record_starts())
                + F.sum(blank_header).over(block_window)
                - 1
            ).alias("last_seq"),
            when(col("is_first"), col("block")).alias("header_line"),
            (missing_bytes > 1).alias("has_byte_order_mark"),
        )
    )
