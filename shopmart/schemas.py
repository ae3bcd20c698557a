"""Schemas for the four source entities and the eleven warehouse tables built from them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
PERCENT = DecimalType(18, 2)

# Sorting raw rows by these columns gives the order in which they were delivered.
LOAD_ORDER = ("_execution_date", "_source_file", "_row_seq")


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *columns(**column_types)])


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. `amount` names the column summed for its control total."""

    name: str
    layer: str
    schema: StructType
    amount: str | None


@dataclass(frozen=True, eq=False)
class Entity:
    """A source entity with its source (`delivered`) and staging (`staged`) schemas."""

    name: str
    delivered: StructType
    staged: StructType
    amount: str | None

    @property
    def key(self) -> str:
        return self.delivered[0].name

    @property
    def raw(self) -> Table:
        schema = extend_schema(
            self.delivered,
            _loaded_at=TIMESTAMP,
            _source_file=TEXT,
            _execution_date=DATE,
            _row_seq=INTEGER,
        )
        return Table(f"raw_{self.name}", "raw", schema, self.amount)

    @property
    def staging(self) -> Table:
        schema = extend_schema(self.staged, _loaded_at=TIMESTAMP, _execution_date=DATE)
        return Table(f"stg_{self.name}", "staging", schema, self.amount)


ORDERS = Entity(
    "orders",
    delivered=columns(
        order_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        quantity=INTEGER,
        unit_price=MONEY,
        total_amount=MONEY,
        order_date=TEXT,
        order_status=TEXT,
        shipping_address=TEXT,
    ),
    staged=columns(
        order_id=INTEGER,
        customer_id=INTEGER,
        product_id=INTEGER,
        quantity=INTEGER,
        unit_price=MONEY,
        total_amount=MONEY,
        order_date=DATE,
        order_status=TEXT,
        shipping_address=TEXT,
    ),
    amount="total_amount",
)

CUSTOMERS = Entity(
    "customers",
    delivered=columns(
        customer_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        address=TEXT,
        city=TEXT,
        country=TEXT,
        created_at=TEXT,
    ),
    staged=columns(
        customer_id=INTEGER,
        first_name=TEXT,
        last_name=TEXT,
        full_name=TEXT,
        email=TEXT,
        phone=TEXT,
        address=TEXT,
        city=TEXT,
        country=TEXT,
        created_at=DATE,
    ),
    amount=None,
)

PRODUCTS = Entity(
    "products",
    delivered=columns(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        price=MONEY,
        cost=MONEY,
        stock_quantity=INTEGER,
        supplier=TEXT,
    ),
    staged=columns(
        product_id=INTEGER,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        price=MONEY,
        cost=MONEY,
        margin=MONEY,
        margin_pct=PERCENT,
        stock_quantity=INTEGER,
        supplier=TEXT,
    ),
    amount="price",
)

PAYMENTS = Entity(
    "payments",
    delivered=columns(
        payment_id=TEXT,
        order_id=TEXT,
        payment_method=TEXT,
        payment_amount=MONEY,
        payment_date=TEXT,
        payment_status=TEXT,
    ),
    staged=columns(
        payment_id=INTEGER,
        order_id=INTEGER,
        payment_method=TEXT,
        payment_amount=MONEY,
        payment_date=DATE,
        payment_status=TEXT,
    ),
    amount="payment_amount",
)

REVENUE_DAILY = Table(
    "mart_revenue_daily",
    "mart",
    columns(
        order_date=DATE,
        total_orders=INTEGER,
        total_quantity=INTEGER,
        total_revenue=MONEY_TOTAL,
        average_order_value=MONEY,
        _updated_at=TIMESTAMP,
    ),
    amount="total_revenue",
)

TOP_PRODUCTS = Table(
    "mart_top_products",
    "mart",
    columns(
        product_id=INTEGER,
        product_name=TEXT,
        category=TEXT,
        total_quantity=INTEGER,
        total_revenue=MONEY_TOTAL,
        order_count=INTEGER,
        rank=INTEGER,
        period_start=DATE,
        period_end=DATE,
        _updated_at=TIMESTAMP,
    ),
    amount="total_revenue",
)

CUSTOMER_LTV = Table(
    "mart_customer_ltv",
    "mart",
    columns(
        customer_id=INTEGER,
        full_name=TEXT,
        email=TEXT,
        first_order_date=DATE,
        last_order_date=DATE,
        total_orders=INTEGER,
        total_quantity=INTEGER,
        lifetime_value=MONEY_TOTAL,
        average_order_value=MONEY,
        customer_tenure_days=INTEGER,
        _updated_at=TIMESTAMP,
    ),
    amount="lifetime_value",
)


def _sales_totals_table(name: str, key: str) -> Table:
    metric_types = {"orders": INTEGER, "quantity": INTEGER, "revenue": MONEY_TOTAL}
    schema = columns(
        **{key: INTEGER}, **metric_types, first_order_date=DATE, last_order_date=DATE
    )
    return Table(name, "mart", schema, "revenue")


# Running totals stored alongside the marts so incremental runs avoid rescanning old orders:
# sales per product, and sales per customer whose customer record has not arrived yet.
PRODUCT_SALES = _sales_totals_table("product_sales", "product_id")
UNMATCHED_SALES = _sales_totals_table("unclaimed_sales", "customer_id")
RUNNING_TOTALS = (PRODUCT_SALES, UNMATCHED_SALES)

ENTITIES = (ORDERS, CUSTOMERS, PRODUCTS, PAYMENTS)
MARTS = (REVENUE_DAILY, TOP_PRODUCTS, CUSTOMER_LTV)
TABLES = (
    *(entity.raw for entity in ENTITIES),
    *(entity.staging for entity in ENTITIES),
    *MARTS,
)
