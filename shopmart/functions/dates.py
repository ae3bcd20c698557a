"""Helpers for dates, date ranges and timestamps."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lit, sequence

from shopmart.schemas import DATE, TIMESTAMP


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def day(value: date | None) -> Column:
    """Return a date literal, or a null date for None (such as the max date of an empty table).

    Unlike `lit`, this also handles sentinel dates that predate the Gregorian calendar.
    """
    return expr(f"DATE '{value}'") if value else lit(None).cast(DATE)


def days_before(value: date | None, days: int) -> date | None:
    return value and value - timedelta(days=days)


def loaded_after(cutoff: date | None) -> Column:
    """Return a predicate for execution dates after `cutoff`. With no cutoff, all rows match."""
    return col("_execution_date") > day(cutoff) if cutoff else lit(True)


def timestamp_literal(value: datetime) -> Column:
    """Return a wall-clock timestamp literal that is independent of the session time zone."""
    return lit(value.isoformat()).cast(TIMESTAMP)


def days_between(start: Column | str, end: Column | str) -> Column:
    return datediff(end, start).cast("long")


@dataclass(frozen=True)
class Span:
    """An inclusive date range from `first` to `last`. Both are None for an empty range."""

    first: date | None
    last: date | None

    @classmethod
    def of_loads(cls, df: DataFrame) -> "Span":
        """Return the range of execution dates in a raw or staged table."""
        return cls(*df.agg(F.min("_execution_date"), F.max("_execution_date")).first())

    def contains(self, column: str) -> Column:
        return col(column).between(day(self.first), day(self.last))

    def each_day(self) -> Column:
        """Return a column that explodes each row into one row per date in the range."""
        return explode(sequence(day(self.first), day(self.last)))

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a date spine with one row per date in the range."""
        return spark.range(1, numPartitions=1).select(self.each_day().alias(column))
