"""Dry-run the pending landing files to preview their effect on staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from shopmart.functions.frames import null_safe_isin, replace_where, union_by_name
from shopmart.operators.joins import matching
from shopmart.operators.staging import clean, deduplicate
from shopmart.plans.ingest import as_raw_rows
from shopmart.schemas import ENTITIES, Entity
from shopmart.session import run_concurrently
from shopmart.sources.files import Location
from shopmart.sources.landing import Delivery, LandingFile, list_landing_files
from shopmart.sources.scratch import Scratch, materialize
from shopmart.sources.warehouse import Warehouse


def preview_load(landing: Location, warehouse: Warehouse) -> DataFrame:
    """Return the staging keys a load would insert, update or delete, without applying it.

    A load overwrites date partitions, so a key can also be deleted or resolve to a later duplicate.
    Keys whose cleaned values are unchanged are omitted, even if their execution date changes.
    """
    files = list_landing_files(landing)
    return union_by_name(
        run_concurrently(
            warehouse.spark, lambda e: _preview_entity(e, files, warehouse), ENTITIES
        )
    )


def _preview_entity(
    entity: Entity, files: Sequence[LandingFile], warehouse: Warehouse
) -> DataFrame:
    with Scratch(warehouse.spark, entity.name) as scratch:
        delivery = Delivery(entity, files, scratch)
        incoming_df = warehouse.admissible(
            as_raw_rows(delivery.accepted_rows(), entity)
        )
        incoming_df = clean(incoming_df, entity, warehouse.profile())
        existing_df = clean(warehouse.read(entity.raw), entity, warehouse.profile())
        is_replaced = null_safe_isin("_execution_date", delivery.records_by_date)
        # Deduplication can only change for keys in the overwritten partitions, old or new.
        affected_keys = (
            existing_df.filter(is_replaced)
            .unionByName(incoming_df)
            .select(entity.key)
            .distinct()
        )
        before_df = scratch.store(matching(existing_df, scratch.store(affected_keys)))
        after_df = replace_where(before_df, incoming_df, is_replaced)
        return materialize(_diff_staging(entity, before_df, after_df))


def _diff_staging(
    entity: Entity, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    def deduplicate_to_struct(df: DataFrame, alias: str) -> DataFrame:
        return deduplicate(df, [entity.key]).select(
            entity.key, struct("*").alias(alias)
        )

    old, new = col("old"), col("new")
    column_diffs = [
        when(~old[name].eqNullSafe(new[name]), name) for name in entity.staged.names
    ]
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_cols = when(
        change_type == "updated", concat_ws(",", *column_diffs)
    ).otherwise("")
    return (
        deduplicate_to_struct(before_df, "old")
        .join(deduplicate_to_struct(after_df, "new"), entity.key, "full")
        .select(
            lit(entity.staging.name).alias("table_name"),
            col(entity.key).alias("key_id"),
            change_type.alias("change"),
            changed_cols.alias("changed_columns"),
            old["_execution_date"].alias("date_before"),
            new["_execution_date"].alias("date_after"),
        )
        .filter("change != 'updated' OR changed_columns != ''")
    )
