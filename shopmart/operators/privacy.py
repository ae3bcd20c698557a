"""PII column definitions and redaction for erased customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from shopmart.functions.parsing import leading_integer
from shopmart.operators.joins import join_dimensions
from shopmart.schemas import DATE, INTEGER, TEXT, columns

# A quarantined record cannot be parsed reliably, so its entire text is treated as PII.
PII_COLUMNS = (
    "first_name",
    "last_name",
    "full_name",
    "email",
    "phone",
    "address",
    "city",
    "shipping_address",
    "record_text",
)
ERASURES_SCHEMA = columns(customer_id=INTEGER, erased_through=DATE)


def count_pii_values(df: DataFrame) -> Column:
    """Count the non-null PII values in each row."""
    flags = [
        col(name).isNotNull().cast("long") for name in PII_COLUMNS if name in df.columns
    ]
    return sum(flags, lit(0))


def with_erasure_flag(df: DataFrame, erasures: DataFrame) -> DataFrame:
    """Add an `_erased` flag for rows whose normalized customer id is in `erasures`.

    Rows with an execution date after the customer's `erased_through` date are not flagged.
    """
    customer_id = col("customer_id")
    if df.schema["customer_id"].dataType == TEXT:
        customer_id = leading_integer(customer_id)
    is_erased = col("_erased_through").isNotNull()
    for date_column in {"_execution_date", "execution_date"} & set(df.columns):
        is_erased &= col(date_column) <= col("_erased_through")
    keyed_df = df.withColumns(
        {"_customer": customer_id, "_row": xxhash64(*df.columns[:2])}
    )
    joined_df = join_dimensions(
        keyed_df, "_row", {"_customer": erasures.toDF("_customer", "_erased_through")}
    )
    return joined_df.select(*df.columns, is_erased.alias("_erased"))


def redact_pii(df: DataFrame, erasures: DataFrame) -> DataFrame:
    """Set the PII columns to null for erased customers."""
    redactions = {
        c: when(~col("_erased"), col(c)) for c in PII_COLUMNS if c in df.columns
    }
    if not redactions:
        return df
    return with_erasure_flag(df, erasures).withColumns(redactions).drop("_erased")
