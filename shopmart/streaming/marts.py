"""Streaming marts, updated incrementally by applying each micro-batch's deltas to stored totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, map_keys

from shopmart.functions.dates import utc_now
from shopmart.functions.frames import replace_keys
from shopmart.operators import marts
from shopmart.operators.joins import matching
from shopmart.operators.staging import Keep
from shopmart.profiles import CLEAN
from shopmart.schemas import (
    CUSTOMER_LTV,
    CUSTOMERS,
    INTEGER,
    REVENUE_DAILY,
    TEXT,
    TOP_PRODUCTS,
    columns,
    extend_schema,
)
from shopmart.sources.files import Location
from shopmart.sources.releases import Change, Patch
from shopmart.streaming import totals
from shopmart.streaming.base import MicroBatch, RawStreams
from shopmart.streaming.versions import DeduplicatedTable, build_feed, filter_by_feed

ACCOUNTS_SCHEMA = columns(customer_id=INTEGER, full_name=TEXT, email=TEXT)
CUSTOMER_TOTALS_SCHEMA = extend_schema(
    totals.totals_schema("customer_id"), days=totals.ORDERS_BY_DAY_TYPE
)
PRODUCT_TOTALS_SCHEMA = totals.totals_schema("product_id")


class LiveRevenueDaily(DeduplicatedTable):
    """The daily revenue mart. With a row per date, it is small enough to be written whole.

    With `keep="first"` a resent order is ignored, as in the batch mart. With `keep="last"` it
    takes back what its older version added, so completions and cancellations take effect.
    """

    def __init__(self, folder: Location, keep: Keep = "first"):
        super().__init__(folder)
        self.keep = keep

    def feeds(self, raw: RawStreams) -> dict[str, DataFrame]:
        return {"orders": totals.build_order_feed(raw, "order_date")}

    def effects(self, batch: MicroBatch) -> dict[str, Change]:
        extra_cols = ("_updated_at", "priced_orders")
        schema = extend_schema(REVENUE_DAILY.schema, priced_orders=INTEGER)
        stored = marts.extract_sales_totals(
            batch.stored(REVENUE_DAILY.name, schema), REVENUE_DAILY, *extra_cols
        )
        deltas = marts.with_updated_at(
            totals.compute_deltas(batch.rows, "order_date"), utc_now()
        )
        updated_at = F.max("_updated_at").alias("_updated_at")
        merged = totals.aggregate_totals(
            stored.unionByName(deltas), ["order_date"], updated_at
        )
        return {
            REVENUE_DAILY.name: marts.build_revenue_daily(
                totals.finalize_totals(merged), *extra_cols
            )
        }

    def read(self) -> DataFrame:
        return self.tables.read(REVENUE_DAILY.name, REVENUE_DAILY.schema).drop(
            "_updated_at"
        )


class LiveTopProducts(DeduplicatedTable):
    """Top products mart over a static table of staged `products`, without the period columns.

    Totals are stored for every product, so earlier orders count when one enters the ranking. Each
    batch ranks only its changed products and the previous top N. All totals are scanned only when
    the ranking cutoff drops, since an unranked product could then qualify.
    """

    def __init__(
        self, folder: Location, products: DataFrame, limit: int = CLEAN.top_products
    ):
        super().__init__(folder)
        self.products = products
        self.limit = limit

    def feeds(self, raw: RawStreams) -> dict[str, DataFrame]:
        return {"orders": totals.build_order_feed(raw, "product_id")}

    def effects(self, batch: MicroBatch) -> dict[str, Change]:
        key = "product_id"
        deltas = batch.keep(
            totals.aggregate_totals(totals.compute_deltas(batch.rows, key), [key])
        ).dropna(subset=key)
        changed_keys = deltas.select(key)
        merged = totals.aggregate_totals(
            batch.stored("totals", PRODUCT_TOTALS_SCHEMA, changed_keys).union(deltas),
            [key],
        )
        updated_totals = batch.keep(totals.finalize_totals(merged))

        previous_ranking = batch.stored(TOP_PRODUCTS.name, TOP_PRODUCTS.schema)
        top_totals = marts.extract_sales_totals(previous_ranking, TOP_PRODUCTS)
        candidates = replace_keys(
            top_totals, updated_totals.select(top_totals.columns), changed_keys
        )
        candidate_products = matching(
            self.products, changed_keys.union(top_totals.select(key))
        )
        ranking = batch.keep(
            marts.rank_products(candidates, candidate_products, self.limit)
        )
        if self._last_place(ranking) < self._last_place(previous_ranking):
            all_totals = replace_keys(
                batch.stored("totals", PRODUCT_TOTALS_SCHEMA),
                updated_totals,
                changed_keys,
            )
            ranking = marts.rank_products(all_totals, self.products, self.limit)
        ranking = marts.with_updated_at(ranking, utc_now())
        return {
            "totals": Patch(changed_keys, updated_totals),
            TOP_PRODUCTS.name: ranking,
        }

    def read(self) -> DataFrame:
        ranking = self.tables.read(TOP_PRODUCTS.name, TOP_PRODUCTS.schema)
        return ranking.drop("period_start", "period_end", "_updated_at")

    def _last_place(self, ranking: DataFrame) -> tuple:
        """Return the ranking cutoff as a sort key, or an empty tuple if the ranking is not full."""
        last = ranking.filter(col("rank") == self.limit).first()
        if last is None:
            return ()
        return last.total_revenue is not None, last.total_revenue or 0, -last.product_id


class LiveCustomerLtv(DeduplicatedTable):
    """The lifetime value mart, from streams of orders and of customers.

    Totals are kept for unknown customers too, and appear as soon as the account arrives. A batch
    looks up and writes only the customers whose orders or account it changes.
    """

    def feeds(self, raw: RawStreams) -> dict[str, DataFrame]:
        orders = totals.build_order_feed(raw, "customer_id")
        account_cols = ACCOUNTS_SCHEMA.names[1:]
        return {
            "orders": orders,
            "customers": build_feed(raw, CUSTOMERS, *account_cols),
        }

    def effects(self, batch: MicroBatch) -> dict[str, Change]:
        key, changes = "customer_id", batch.rows
        sales = marts.revenue_orders(filter_by_feed(changes, "orders")).dropna(
            subset=key
        )
        account_upserts = (
            filter_by_feed(changes, "customers")
            .filter("_sign > 0")
            .select(ACCOUNTS_SCHEMA.names)
        )
        changed_keys = batch.keep(
            sales.select(key).union(account_upserts.select(key)).distinct()
        )

        partials = batch.stored("totals", CUSTOMER_TOTALS_SCHEMA, changed_keys).union(
            totals.aggregate_with_daily_counts(sales, key)
        )
        updated_totals = batch.keep(
            totals.finalize_totals(
                totals.aggregate_totals(partials, [key], totals.merge_daily_counts())
            )
        )
        order_dates = map_keys("days")
        date_bounds = {
            "first_order_date": array_min(order_dates),
            "last_order_date": array_max(order_dates),
        }
        stored_accounts = batch.stored("accounts", ACCOUNTS_SCHEMA, changed_keys)
        accounts = replace_keys(
            stored_accounts, account_upserts, account_upserts.select(key)
        )
        customer_ltv = marts.build_customer_ltv(
            updated_totals.withColumns(date_bounds), accounts
        )
        return {
            "totals": Patch(changed_keys, updated_totals),
            "accounts": Patch(None, account_upserts),
            CUSTOMER_LTV.name: Patch(
                changed_keys, marts.with_updated_at(customer_ltv, utc_now())
            ),
        }

    def read(self) -> DataFrame:
        return self.tables.read(CUSTOMER_LTV.name, CUSTOMER_LTV.schema).drop(
            "_updated_at"
        )
