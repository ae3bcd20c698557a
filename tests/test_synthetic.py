from datetime import date

import pytest

from shopmart.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from shopmart.snapshot import Snapshot
from shopmart.sources import demo_copy, synthetic
from tests.support import collect_sorted_rows

TODAY = date(2024, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    sample_dfs = synthetic.SampleConfig(
        customers=300, products=200, orders=20_000
    ).tables(spark, TODAY)
    return {entity: df.toPandas() for entity, df in sample_dfs.items()}


def test_orders_are_consistent_and_match_status_weights(tables):
    orders = tables[ORDERS]
    assert set(orders.quantity) == {1, 2, 3, 4, 5}
    assert orders.unit_price.between(15, 300).all()
    assert (orders.total_amount == orders.quantity * orders.unit_price).all()
    assert set(orders.customer_id) == set(tables[CUSTOMERS].customer_id)
    assert set(orders.product_id) == set(tables[PRODUCTS].product_id)
    percentages = 100 * orders.order_status.value_counts(normalize=True)
    assert percentages.to_dict() == pytest.approx(synthetic.ORDER_STATUSES, abs=1)


def test_every_order_has_one_payment(tables):
    payments = tables[PAYMENTS]
    assert sorted(payments.order_id) == sorted(tables[ORDERS].order_id)
    assert payments.payment_amount.between(20, 800).all()
    percentages = 100 * payments.payment_status.value_counts(normalize=True)
    assert percentages.to_dict() == pytest.approx(synthetic.PAYMENT_STATUSES, abs=1)


def test_customers_and_products_have_valid_formats_and_ranges(tables):
    customers = tables[CUSTOMERS]
    products = tables[PRODUCTS]
    assert customers.email.str.fullmatch(r"[a-z]+\.[a-z]+\d\d?@[a-z.]+").all()
    assert customers.phone.str.fullmatch(r"\+\d\d? \d{3} \d{3} \d{4}").all()
    assert customers.created_at.between("2021-06-05", str(TODAY)).all()
    assert (products.cost / products.price).astype(float).between(0.399, 0.701).all()
    for category, subcategory in zip(products.category, products.subcategory):
        assert subcategory in synthetic.PRODUCT_TYPES_BY_CATEGORY[category]


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    def generate_customer_rows(num_partitions: int, seed: int) -> list[tuple]:
        keys_df = spark.range(50, numPartitions=num_partitions).toDF("customer_id")
        return collect_sorted_rows(synthetic.customers(keys_df, TODAY, seed))

    assert (
        generate_customer_rows(1, seed=1)
        == generate_customer_rows(7, seed=1)
        != generate_customer_rows(7, seed=2)
    )


def test_demo_copy_preserves_source_keys_and_has_no_orphans(spark, awkward_shop):
    snapshot = Snapshot(spark, awkward_shop)
    demo_dfs = {
        ORDERS: demo_copy.generate_orders(spark, awkward_shop),
        CUSTOMERS: demo_copy.generate_customers(spark, awkward_shop),
        PRODUCTS: demo_copy.generate_products(spark, awkward_shop),
        PAYMENTS: demo_copy.generate_payments(spark, awkward_shop),
    }
    for entity, df in demo_dfs.items():
        assert df.schema.simpleString() == entity.delivered.simpleString()
    for child, parent in [(ORDERS, CUSTOMERS), (ORDERS, PRODUCTS), (PAYMENTS, ORDERS)]:
        parent_keys = sorted(
            (str(key),)
            for (key,) in collect_sorted_rows(snapshot.staged(parent), parent.key)
        )
        assert collect_sorted_rows(demo_dfs[parent], parent.key) == parent_keys
        assert set(collect_sorted_rows(demo_dfs[child], parent.key)) <= set(parent_keys)


def test_demo_copy_writes_valid_files(spark, awkward_shop):
    snapshot = Snapshot(spark, awkward_shop)
    row_counts = {
        entity.name: snapshot.staged(entity).count()
        for entity in (ORDERS, CUSTOMERS, PRODUCTS)
    }
    row_counts["payments"] = row_counts["orders"]
    expected = sorted((name, row_count, True) for name, row_count in row_counts.items())
    assert (
        collect_sorted_rows(demo_copy.generate_dataset(spark, awkward_shop)) == expected
    )
