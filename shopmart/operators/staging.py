"""Build staging tables by casting, cleaning and deduplicating raw rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    desc,
    lit,
    lower,
    row_number,
    trim,
    upper,
    when,
)

from shopmart.functions.parsing import iso_date, leading_integer
from shopmart.profiles import CLEAN, Profile
from shopmart.schemas import (
    CUSTOMERS,
    LOAD_ORDER,
    MONEY,
    ORDERS,
    PAYMENTS,
    PERCENT,
    PRODUCTS,
    Entity,
)

Keep = Literal["first", "last"]


def stage_entity(
    raw_df: DataFrame, entity: Entity, profile: Profile = CLEAN, keep: Keep = "first"
) -> DataFrame:
    """Build an entity's cleaned staging table, keeping the first (or last) loaded row per key."""
    deduplicated_df = deduplicate(clean(raw_df, entity, profile), [entity.key], keep)
    return deduplicated_df.select(entity.staging.schema.names)


def clean(raw_df: DataFrame, entity: Entity, profile: Profile = CLEAN) -> DataFrame:
    """Cast and clean raw rows with a non-null key, preserving lineage. Supports streaming."""
    exprs = _RULES[entity](_ColumnCleaner(entity, profile.tidies))
    # Null keys are dropped below. A non-nullable key saves joins re-parsing it for a null check.
    exprs[entity.key] = coalesce(exprs[entity.key], lit(0))
    return raw_df.filter(col(entity.key).isNotNull()).select(
        *[
            exprs[name].alias(name) if name in exprs else name
            for name in entity.staged.names
        ],
        "_loaded_at",
        *LOAD_ORDER,
    )


def deduplicate(df: DataFrame, keys: Sequence[str], keep: Keep = "first") -> DataFrame:
    """Deduplicate by `keys`, keeping the entire first or last row in load order.

    Spark also applies the limit in each map task, so a heavily duplicated key shuffles only one
    row per task.
    """
    direction = {"first": asc, "last": desc}[keep]
    window = Window.partitionBy(*keys).orderBy(*map(direction, LOAD_ORDER))
    return (
        df.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


class _ColumnCleaner:
    """Trims source columns and fills nulls if the profile enables it; otherwise a no-op."""

    def __init__(self, entity: Entity, enabled: bool):
        self._schema = entity.delivered
        self._enabled = enabled

    def filled(self, name: str, default: Column | int | str | None) -> Column:
        if not self._enabled or default is None:
            return col(name)
        return coalesce(name, lit(default).try_cast(self._schema[name].dataType))

    def trimmed(self, name: str, default: str | None = None) -> Column:
        return trim(self.filled(name, default)) if self._enabled else col(name)


def _ids(*names: str) -> dict[str, Column]:
    return {name: leading_integer(col(name)) for name in names}


def _order_rules(tidy: _ColumnCleaner) -> dict[str, Column]:
    return _ids("order_id", "customer_id", "product_id") | {
        "quantity": tidy.filled("quantity", 1),
        "unit_price": tidy.filled("unit_price", 0),
        # Derive totals from source values only: a default quantity or price would invent revenue.
        "total_amount": tidy.filled(
            "total_amount", col("quantity") * col("unit_price")
        ),
        "order_date": iso_date(col("order_date")),
        "order_status": upper(tidy.trimmed("order_status", "UNKNOWN")),
        "shipping_address": tidy.trimmed("shipping_address"),
    }


def _customer_rules(tidy: _ColumnCleaner) -> dict[str, Column]:
    first_name = tidy.trimmed("first_name")
    last_name = tidy.trimmed("last_name")
    return _ids("customer_id") | {
        "first_name": first_name,
        "last_name": last_name,
        "full_name": concat(first_name, lit(" "), last_name),
        "email": lower(tidy.trimmed("email")),
        "country": upper(tidy.trimmed("country", "UNKNOWN")),
        "created_at": iso_date(col("created_at")),
    }


def _product_rules(tidy: _ColumnCleaner) -> dict[str, Column]:
    price = tidy.filled("price", 0)
    cost = tidy.filled("cost", 0)
    # Use the source cost, so that a null cost does not produce a 100% margin.
    margin_pct = F.round((price - col("cost")) * 100 / price, 2)
    return _ids("product_id") | {
        **{
            name: tidy.trimmed(name)
            for name in ("product_name", "category", "subcategory")
        },
        "price": price,
        "cost": cost,
        "margin": (price - cost).try_cast(MONEY),
        "margin_pct": when(price > 0, margin_pct).otherwise(0).try_cast(PERCENT),
        "stock_quantity": tidy.filled("stock_quantity", 0),
    }


def _payment_rules(tidy: _ColumnCleaner) -> dict[str, Column]:
    return _ids("payment_id", "order_id") | {
        "payment_method": upper(tidy.trimmed("payment_method")),
        "payment_amount": tidy.filled("payment_amount", 0),
        "payment_date": iso_date(col("payment_date")),
        "payment_status": upper(tidy.trimmed("payment_status", "PENDING")),
    }


# Column transformations per entity. Other staging columns pass through from the source unchanged.
_RULES = {
    ORDERS: _order_rules,
    CUSTOMERS: _customer_rules,
    PRODUCTS: _product_rules,
    PAYMENTS: _payment_rules,
}
