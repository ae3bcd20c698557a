"""Discover, read and validate source CSV files in the landing directory."""

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)

from shopmart.functions.frames import create_local_df, union_by_name
from shopmart.functions.parsing import iso_date, number_parse_error, parse_field
from shopmart.operators.joins import join_dimensions
from shopmart.schemas import DATE, ENTITIES, INTEGER, TEXT, Entity, columns
from shopmart.session import run_concurrently
from shopmart.sources.csv_records import read_records, split_fields, unescape
from shopmart.sources.files import Location
from shopmart.sources.scratch import Scratch

_FILE_NAME = re.compile(r"([a-z]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})(?:_[0-9]+)?\.csv")
_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
_BAD_VALUE_SCHEMA = columns(column_name=TEXT, delivered_text=TEXT)

# Column positions take about 150 bytes per file, so the broadcast stays modest at this limit.
MAX_BROADCAST_FILES = 200_000


@dataclass(frozen=True)
class LandingFile:
    """A file named ENTITY_DATE.csv or ENTITY_DATE_DIGITS.csv."""

    path: str
    name: str
    entity: Entity
    execution_date: date

    @classmethod
    def recognise(cls, landing_dir: Location, name: str) -> "LandingFile | None":
        """Parse a landing file name, returning None for an unrelated or in-progress file."""
        match = _FILE_NAME.fullmatch(name)
        if not match or match[1] not in _ENTITIES_BY_NAME:
            return None
        try:
            execution_date = date.fromisoformat(match[2])
        except ValueError:
            return None
        return cls(
            str(landing_dir / name), name, _ENTITIES_BY_NAME[match[1]], execution_date
        )


def list_landing_files(
    landing_dir: Location, first: date = date.min, last: date = date.max
) -> list[LandingFile]:
    """List the landing files with execution dates from `first` to `last`, inclusive."""
    files = (
        LandingFile.recognise(landing_dir, name) for name in landing_dir.file_names()
    )
    return [file for file in files if file and first <= file.execution_date <= last]


def classify_files(
    landing_dir: Location, raw_layer: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Classify each file in the landing directory as 'new', 'resent' or 'ignored'."""
    files = {
        name: LandingFile.recognise(landing_dir, name)
        for name in landing_dir.file_names()
    }
    files_df = create_local_df(
        landing_dir.spark,
        [
            (name, f and f.entity.name, f and f.execution_date)
            for name, f in files.items()
        ],
        columns(file_name=TEXT, entity=TEXT, execution_date=DATE),
    )
    loaded_df = union_by_name(
        raw_df.select(
            col("_source_file").alias("file_name"), lit(entity.name).alias("entity")
        )
        for entity, raw_df in raw_layer.items()
    )
    loaded_df = loaded_df.distinct().withColumn("state", lit("resent"))
    default_state = when(col("entity").isNull(), "ignored").otherwise("new")
    return files_df.join(loaded_df, ["file_name", "entity"], "left").withColumn(
        "state", coalesce("state", default_state)
    )


class Delivery:
    """The subset of `files` for one entity, read and parsed once and materialized in `scratch`.

    Columns are matched by exact header name, so column order may vary between files.
    """

    def __init__(self, entity: Entity, files: Sequence[LandingFile], scratch: Scratch):
        self.entity = entity
        self.files = {file.name: file for file in files if file.entity is entity}
        self.records = read_records(
            [file.path for file in self.files.values()], scratch
        )
        self._scratch = scratch

    def text_rows(self) -> DataFrame:
        """Return fields as raw strings, with '' for empty fields and null for missing columns."""
        return self._data_records().select(
            "file_name", "row_seq", *self.entity.delivered.names
        )

    def typed_rows(self) -> DataFrame:
        """Return records cast to the raw table's types. Empty and unparseable fields are null."""
        return self.text_rows().withColumns(self._typed_fields())

    def accepted_rows(self) -> DataFrame:
        """Return typed records from accepted files, with the metadata that defines load order."""
        return self._parsed.filter("refusal IS NULL").select(
            *self.entity.delivered.names,
            col("file_name").alias("_source_file"),
            col("row_seq").alias("_row_seq"),
            self._date_in_name().alias("_execution_date"),
        )

    def bad_values(self) -> DataFrame:
        """Return non-empty fields that fail to parse as their column's type, with the `reason`."""
        text = col("delivered_text")
        int_cols = [
            column.name
            for column in self.entity.delivered
            if column.dataType == INTEGER
        ]
        reason = number_parse_error(text, col("column_name").isin(int_cols)).alias(
            "reason"
        )
        return self._parsed.select("file_name", "row_seq", inline("bad_values")).select(
            "file_name", "row_seq", "column_name", self._entity_name(), text, reason
        )

    def refused_records(self) -> DataFrame:
        """Return the raw records of rejected files, including headers, with the `reason`.

        `customer_id` is extracted on a best-effort basis so that erasure can find the record.
        """
        headers = {"file_name": self._headers.filter("refusal IS NOT NULL")}
        rejected_df = join_dimensions(self.records, "row_seq", headers, "inner")
        position = array_position("names", "customer_id").cast("int") - 1
        customer_id = when(col("row_seq") > 0, get(split_fields(col("text")), position))
        return rejected_df.select(
            "file_name",
            "row_seq",
            self._entity_name(),
            self._date_in_name().alias("execution_date"),
            col("refusal").alias("reason"),
            "extra_columns",
            col("text").alias("record_text"),
            customer_id.alias("customer_id"),
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Validation results per file, including empty files. Only a `refusal` blocks loading."""
        files_df = create_local_df(
            self._scratch.spark, zip(self.files), columns(file_name=TEXT)
        )
        counts_df = self._parsed.groupBy("file_name").agg(
            count("*").alias("records"), F.sum(size("bad_values")).alias("bad_values")
        )
        combined_df = union_by_name([files_df, self._headers, counts_df])
        agg_exprs = [
            F.max(name).alias(name) for name in combined_df.drop("file_name").columns
        ]
        missing = array_except(
            lit(self.entity.delivered.names), coalesce("names", array())
        )
        reject_reason = when(col("names").isNull(), "no_header").otherwise(
            col("refusal")
        )
        file_stats_df = combined_df.groupBy("file_name").agg(*agg_exprs).fillna(0)
        results_df = file_stats_df.select(
            "file_name",
            self._entity_name(),
            "records",
            array_join(missing, ",").alias("missing_columns"),
            coalesce("extra_columns", lit("")).alias("extra_columns"),
            "bad_values",
            (reject_reason.isNull() & (size(missing) + col("bad_values") == 0)).alias(
                "is_valid"
            ),
            reject_reason.alias("refusal"),
        )
        return self._scratch.store(results_df)

    @cached_property
    def tallies(self) -> dict[date, Counter]:
        """Per-date counts of all `files`, `invalid` and `refused` files, and accepted `records`."""
        daily_df = self.verdicts.groupBy(self._date_in_name()).agg(
            count("*").alias("files"),
            count_if(~col("is_valid")).alias("invalid"),
            count("refusal").alias("refused"),
            expr("sum(if(refusal IS NULL, records, 0)) AS records"),
        )
        metrics = daily_df.columns[1:]
        return {
            day: Counter(dict(zip(metrics, counts)))
            for day, *counts in daily_df.collect()
        }

    @property
    def records_by_date(self) -> dict[date, int]:
        """The accepted record count for each date with at least one accepted file."""
        return {
            day: t["records"]
            for day, t in self.tallies.items()
            if t["refused"] < t["files"]
        }

    @cached_property
    def _headers(self) -> DataFrame:
        """Each file's header `names`, `extra_columns` and rejection reason (`refusal`), if any."""
        names = col("names")
        expected = lit(self.entity.delivered.names)

        def is_extra(name: Column, index: Column) -> Column:
            return ~array_contains(expected, name) | (
                array_position(names, name) <= index
            )

        extra = F.filter(names, is_extra)
        reject_reason = (
            when(size(array_except(names, expected)) > 0, "unknown_column")
            .when(size(extra) > 0, "repeated_column")
            .when(col("has_stray_quote"), "stray_quote")
        )
        headers = self.records.filter("row_seq = 0")
        headers = headers.withColumn(
            "names", transform(split_fields(col("text")), unescape)
        )
        validation_cols = [
            array_join(extra, ",").alias("extra_columns"),
            reject_reason.alias("refusal"),
        ]
        return self._scratch.store(headers.select("file_name", names, *validation_cols))

    @cached_property
    def _parsed(self) -> DataFrame:
        """The typed data records, each with its file's `refusal` and an array of `bad_values`."""
        numeric_cols = [
            column.name for column in self.entity.delivered if column.dataType != TEXT
        ]
        raw_text_cols = {f"{name}_text": col(name) for name in numeric_cols}
        parse_errors = [
            when(
                col(name).isNull() & (col(f"{name}_text") != ""),
                struct(lit(name), f"{name}_text").cast(_BAD_VALUE_SCHEMA),
            )
            for name in numeric_cols
        ]
        bad_values = array_compact(
            array(lit(None).cast(_BAD_VALUE_SCHEMA), *parse_errors)
        )
        typed_df = self._data_records().withColumns(
            raw_text_cols | self._typed_fields()
        )
        output_cols = ["file_name", "row_seq", "refusal", *self.entity.delivered.names]
        return self._scratch.store(
            typed_df.select(*output_cols, bad_values.alias("bad_values"))
        )

    def _data_records(self) -> DataFrame:
        """Return the non-header records, with one string column per business column."""
        expected = self.entity.delivered.names
        positions = array(
            *[array_position("names", name).cast("int") - 1 for name in expected]
        )
        layouts = self._headers.select(
            "file_name", "refusal", positions.alias("places")
        )
        records = self.records.filter("row_seq > 0")
        records = join_dimensions(
            records, "row_seq", {"file_name": layouts}, "inner", MAX_BROADCAST_FILES
        )

        def get_field(position: Column) -> Column:
            return when(
                position >= 0, coalesce(unescape(get("fields", position)), lit(""))
            )

        return records.withColumn("fields", split_fields(col("text"))).withColumns(
            {
                name: get_field(col("places")[index])
                for index, name in enumerate(expected)
            }
        )

    def _typed_fields(self) -> dict[str, Column]:
        return {
            c.name: parse_field(col(c.name), c.dataType) for c in self.entity.delivered
        }

    def _date_in_name(self) -> Column:
        return iso_date(substring("file_name", len(self.entity.name) + 2, 10))

    def _entity_name(self) -> Column:
        return lit(self.entity.name).alias("entity")


def read_delivery(landing_dir: Location, entity: Entity) -> Delivery:
    """Read all of an entity's landing files. The result is readable until the application ends."""
    return Delivery(
        entity, list_landing_files(landing_dir), Scratch(landing_dir.spark, entity.name)
    )


def validate_folder(landing_dir: Location) -> DataFrame:
    """Return `Delivery.verdicts` for all landing files without loading them."""
    return _union_entity_reports(landing_dir, lambda delivery: delivery.verdicts)


def list_bad_values(landing_dir: Location) -> DataFrame:
    """Return `Delivery.bad_values` for all landing files, rejected or not, without loading them."""
    return _union_entity_reports(landing_dir, Delivery.bad_values)


def _union_entity_reports(
    landing_dir: Location, report_fn: Callable[[Delivery], DataFrame]
) -> DataFrame:
    files = list_landing_files(landing_dir)
    scratch = Scratch(landing_dir.spark, "validation")

    def build_entity_report(entity: Entity) -> DataFrame:
        return report_fn(Delivery(entity, files, scratch))

    return union_by_name(
        run_concurrently(landing_dir.spark, build_entity_report, ENTITIES)
    )
