"""Write and read reports as JSON Lines, with one directory per report and one object per row."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    parse_json,
    row_number,
    schema_of_variant,
    when,
)

from shopmart.functions.frames import union_by_name
from shopmart.session import run_concurrently
from shopmart.sources.files import Location


def write_reports(reports: Mapping[str, DataFrame], base_dir: Location) -> None:
    """Write each top-k or single-row report to one file in row order, overwriting the last export.

    Null fields are included so that every object has every field.
    """

    def write_report(name: str) -> None:
        writer = reports[name].coalesce(1).write
        writer.json(str(base_dir / name), mode="overwrite", ignoreNullFields=False)

    run_concurrently(base_dir.spark, write_report, reports)


def read_fields(report_names: Iterable[str], base_dir: Location) -> DataFrame:
    """Read reports in long format: one row per JSON field, with a text or numeric value."""
    json_df = union_by_name(
        base_dir.spark.read.text(str(base_dir / name)).select(
            lit(name).alias("report"),
            monotonically_increasing_id().alias("line"),
            parse_json("value").cast("map<string, variant>").alias("fields"),
        )
        for name in report_names
    )
    position = (
        row_number().over(Window.partitionBy("report").orderBy("line")).cast("long")
    )
    value = col("value")
    is_text = schema_of_variant(value) == "STRING"
    return (
        json_df.withColumn("position", position)
        .select("report", "position", explode("fields").alias("field", "value"))
        .select(
            "report",
            "position",
            "field",
            when(is_text, value.cast("string")).alias("text_value"),
            when(~is_text, value.cast("double")).alias("number_value"),
        )
    )
