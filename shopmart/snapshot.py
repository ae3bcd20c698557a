"""Query a directory of raw tables directly, without building a warehouse first."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmart.functions.dates import Span, utc_now
from shopmart.operators import marts
from shopmart.operators.staging import stage_entity
from shopmart.profiles import CLEAN, Profile
from shopmart.schemas import ENTITIES, ORDERS, TOP_PRODUCTS, Entity, Table
from shopmart.sources.files import Location
from shopmart.sources.scratch import materialize
from shopmart.sources.warehouse import Warehouse


class Snapshot:
    """The raw tables in `data_dir`, with staging and marts as lazy views over them.

    Like a warehouse's `raw` directory, `data_dir` contains `raw_orders.parquet` and the other three
    raw tables. The views are not materialized, so a query reads only the raw columns it needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, profile: Profile = CLEAN):
        self.spark = spark
        self.data_dir = data_dir
        self.profile = profile

    def folder(self, entity: Entity) -> Location:
        return Location(self.spark, self.data_dir) / f"{entity.raw.name}.parquet"

    def raw(self, entity: Entity) -> DataFrame:
        return self.folder(entity).read_parquet(entity.raw.schema)

    def raw_layer(self) -> dict[Entity, DataFrame]:
        return {entity: self.raw(entity) for entity in ENTITIES}

    def staged(self, entity: Entity) -> DataFrame:
        return stage_entity(self.raw(entity), entity, self.profile)

    def sales(self) -> DataFrame:
        return marts.revenue_orders(self.staged(ORDERS), self.profile.revenue_statuses)

    def mart(self, table: Table) -> DataFrame:
        return self._marts([table])[table]

    def stored_marts(self, *tables: Table) -> list[DataFrame]:
        """Publish marts to a temporary warehouse and read them back without `_updated_at`."""
        warehouse = Warehouse.temporary(self.spark)
        now = utc_now()
        mart_dfs = self._marts(tables)
        warehouse.publish(
            {mart: marts.with_updated_at(df, now) for mart, df in mart_dfs.items()}
        )
        return [warehouse.read(mart).drop("_updated_at") for mart in tables]

    def span(self, entity: Entity = ORDERS) -> Span:
        """Return the date range from an entity's first load to its latest."""
        return Span.of_loads(self.raw(entity))

    def run_date(self) -> date | None:
        """Return the snapshot's as-of date, which is the latest execution date of the orders."""
        return self.span().last

    def _marts(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        orders = self.staged(ORDERS).select(*marts.ORDER_COLUMNS)
        if len(tables) > 1:
            # Deduplication is the expensive step, so materialize it once for all marts.
            orders = materialize(orders)
        run_date = self.run_date() if TOP_PRODUCTS in tables else None

        def get_staged(entity: Entity) -> DataFrame:
            return orders if entity is ORDERS else self.staged(entity)

        return {
            mart: marts.build_mart(mart, get_staged, run_date, self.profile)
            for mart in tables
        }
