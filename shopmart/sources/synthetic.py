"""Synthetic shop data at any scale, for demos, load tests and PII-free copies.

Each generator takes a DataFrame of keys, such as `spark.range` or the keys of a real table, and
returns one row per key in the entity's source schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    format_string,
    lit,
    lower,
)

from shopmart.functions.dates import day
from shopmart.functions.draws import DeterministicRandom
from shopmart.operators.joins import join_dimensions
from shopmart.operators.running import with_running_aggregates
from shopmart.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, Entity
from shopmart.session import run_concurrently
from shopmart.sources.csv_batches import CSV_OPTIONS
from shopmart.sources.files import Location
from shopmart.sources.scratch import Scratch, materialize

# Keys to sample from: a DataFrame of unique keys, or an integer n for the range 1 to n.
KeyPool = DataFrame | int

DEFAULT_SEED = 42

# Fictional names, places and products. The email domains are reserved for use in examples.
FIRST_NAMES = (
    "Ada",
    "Bruno",
    "Chiara",
    "Dmitri",
    "Elif",
    "Farid",
    "Greta",
    "Hugo",
    "Ines",
    "Jun",
)
LAST_NAMES = (
    "Abara",
    "Berg",
    "Costa",
    "Dahl",
    "Eze",
    "Ferro",
    "Haas",
    "Ito",
    "Novak",
    "Okafor",
)
MAIL_DOMAINS = (
    "example.com",
    "example.net",
    "example.org",
    "mail.example",
    "post.example",
)
STREET_KINDS = ("Lane", "Road", "Street")
CITIES = (
    "Ashford Bay",
    "Brightwater",
    "Coldharbour",
    "Eastmere",
    "Fernhill",
    "Oakbridge",
)
COUNTRIES = ("AT", "CA", "DE", "DK", "FR", "IE", "PL", "PT", "SE")
PRODUCT_TYPES_BY_CATEGORY = {
    "Audio": ("Amplifier", "Earbuds", "Microphone", "Speaker", "Turntable"),
    "Garden": ("Hose", "Planter", "Rake", "Shears", "Spade"),
    "Kitchen": ("Blender", "Grater", "Kettle", "Saucepan", "Whisk"),
    "Office": ("Binder", "Desk Pad", "Notebook", "Pen", "Stapler"),
    "Outdoor": ("Backpack", "Compass", "Flask", "Lantern", "Tent"),
}
EDITIONS = ("Classic", "Compact", "Deluxe", "Everyday", "Studio")
SUPPLIERS = (
    "Alder Trading",
    "Birch & Sons",
    "Cedar Works",
    "Elm Wholesale",
    "Hazel Goods",
)

# Payment methods, and the percentage weights of order and payment statuses.
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "PAYPAL", "BANK_TRANSFER")
ORDER_STATUSES = {
    "COMPLETED": 60,
    "SHIPPED": 15,
    "DELIVERED": 10,
    "PENDING": 10,
    "CANCELLED": 5,
}
PAYMENT_STATUSES = {"COMPLETED": 85, "PENDING": 10, "FAILED": 5}

# Order and payment IDs are prefixed with the date to keep them unique across sample days.
IDS_PER_DAY = 10**11


@dataclass(frozen=True)
class SampleConfig:
    """Row counts and random seed for one day of synthetic data."""

    customers: int = 100
    products: int = 50
    orders: int = 500
    seed: int = DEFAULT_SEED

    def tables(
        self, spark: SparkSession, execution_date: date
    ) -> dict[Entity, DataFrame]:
        def make_keys(entity: Entity, count: int, offset: int = 0) -> DataFrame:
            return spark.range(offset + 1, offset + count + 1).toDF(entity.key)

        order_keys = make_keys(
            ORDERS, self.orders, int(f"{execution_date:%Y%m%d}") * IDS_PER_DAY
        )
        return {
            ORDERS: orders(
                order_keys, self.customers, self.products, execution_date, self.seed
            ),
            CUSTOMERS: customers(
                make_keys(CUSTOMERS, self.customers), execution_date, self.seed
            ),
            PRODUCTS: products(make_keys(PRODUCTS, self.products), self.seed),
            PAYMENTS: payments(order_keys, execution_date, self.seed),
        }

    def batches(
        self, spark: SparkSession, execution_date: date
    ) -> dict[Entity, DataFrame]:
        """Generate the tables with load-order columns, for loading without landing files."""
        return {
            entity: df.withColumns(
                {
                    "_execution_date": day(execution_date),
                    "_source_file": lit(f"{entity.name}_{execution_date}.csv"),
                    "_row_seq": col(entity.key).cast("long") % IDS_PER_DAY,
                }
            )
            for entity, df in self.tables(spark, execution_date).items()
        }


def customers(
    keys: DataFrame, as_of_date: date | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one customer per `customer_id`, created up to 1,000 days before `as_of_date`."""
    rng = DeterministicRandom(seed, "customer_id")
    first_name = rng.choice("first", FIRST_NAMES)
    last_name = rng.choice("last", LAST_NAMES)
    local_part = format_string(
        "%s.%s%d", first_name, last_name, rng.integer("mailbox", 1, 99)
    )
    phone_groups = [
        rng.integer(f"phone {index}", *bounds).cast("string")
        for index, bounds in enumerate([(1, 99), (100, 999), (100, 999), (1000, 9999)])
    ]
    return _to_source_schema(
        keys,
        CUSTOMERS,
        first_name=first_name,
        last_name=last_name,
        email=concat_ws("@", lower(local_part), rng.choice("domain", MAIL_DOMAINS)),
        phone=concat(lit("+"), concat_ws(" ", *phone_groups)),
        address=_street_address(rng),
        city=rng.choice("city", CITIES),
        country=rng.choice("country", COUNTRIES),
        created_at=date_sub(day(as_of_date), rng.integer("age", 0, 1000).cast("int")),
    )


def products(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one product per `product_id`, with a cost of 40% to 70% of its price."""
    rng = DeterministicRandom(seed, "product_id")
    product_types = [
        lit([category, name])
        for category, names in PRODUCT_TYPES_BY_CATEGORY.items()
        for name in names
    ]
    product_type = rng.choice("kind", product_types)
    price = rng.amount("price", 10, 500)
    edition = rng.choice("edition", EDITIONS)
    model = rng.integer("model", 100, 999)
    return _to_source_schema(
        keys,
        PRODUCTS,
        product_name=format_string("%s %s %d", edition, product_type[1], model),
        category=product_type[0],
        subcategory=product_type[1],
        price=price,
        cost=price * rng.amount("cost percentage", 40, 70) / 100,
        stock_quantity=rng.integer("stock", 0, 500),
        supplier=rng.choice("supplier", SUPPLIERS),
    )


def orders(
    keys: DataFrame,
    customer_keys: KeyPool,
    product_keys: KeyPool,
    order_date: date | None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one order per `order_id`, sampling its customer and product from the given keys."""
    rng = DeterministicRandom(seed, "order_id")
    keys = _with_foreign_key(keys.select("order_id"), customer_keys, "customer_id", rng)
    keys = _with_foreign_key(keys, product_keys, "product_id", rng)
    quantity = rng.integer("quantity", 1, 5)
    unit_price = rng.amount("price", 15, 300)
    return _to_source_schema(
        keys,
        ORDERS,
        quantity=quantity,
        unit_price=unit_price,
        total_amount=quantity * unit_price,
        order_date=day(order_date),
        order_status=rng.weighted("status", ORDER_STATUSES),
        shipping_address=concat_ws(
            ", ", _street_address(rng), rng.choice("city", CITIES)
        ),
    )


def payments(
    keys: DataFrame, payment_date: date | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one payment per `order_id`, reusing it as the `payment_id`.

    The payment amount is independent of the order total.
    """
    rng = DeterministicRandom(seed, "order_id")
    return _to_source_schema(
        keys,
        PAYMENTS,
        payment_id=col("order_id"),
        payment_method=rng.choice("payment method", PAYMENT_METHODS),
        payment_amount=rng.amount("payment amount", 20, 800),
        payment_date=day(payment_date),
        payment_status=rng.weighted("payment status", PAYMENT_STATUSES),
    )


def write_landing_files(
    tables: Mapping[Entity, DataFrame], execution_date: date, landing: Location
) -> None:
    """Write the tables as landing CSVs for `execution_date`. Existing files are not overwritten."""
    with Scratch(landing.spark, "drafts", parent=landing) as scratch:

        def write_entity(entity: Entity) -> None:
            folder = scratch / entity.name
            tables[entity].write.options(**CSV_OPTIONS).csv(str(folder))
            part_files = [name for name in folder.file_names() if name.endswith(".csv")]
            for index, part in enumerate(part_files):
                (folder / part).rename(
                    landing / f"{entity.name}_{execution_date}_{index:05d}.csv"
                )

        run_concurrently(landing.spark, write_entity, tables)


def _to_source_schema(
    keys: DataFrame, entity: Entity, **column_exprs: Column
) -> DataFrame:
    cast_columns = [
        col(column.name).cast(column.dataType) for column in entity.delivered
    ]
    return keys.withColumns(column_exprs).select(cast_columns)


def _street_address(rng: DeterministicRandom) -> Column:
    number = rng.integer("house", 1, 200)
    street = rng.choice("street", LAST_NAMES)
    return format_string(
        "%d %s %s", number, street, rng.choice("street kind", STREET_KINDS)
    )


def _with_foreign_key(
    df: DataFrame, pool: KeyPool, key: str, rng: DeterministicRandom
) -> DataFrame:
    if isinstance(pool, int):
        return df.withColumn(key, rng.integer(key, 1, pool))
    indexed_keys = materialize(
        with_running_aggregates(pool.select(key), [], [col(key)], {"place": lit(1)})
    )
    index = rng.integer(key, 0, max(indexed_keys.count() - 1, 0))
    return join_dimensions(
        df.withColumn("place", index), "order_id", {"place": indexed_keys}
    ).drop("place")
