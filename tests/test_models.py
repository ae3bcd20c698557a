"""Test that models beat their baselines on the holdout period without data leakage."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shopmart.catalog import MODELS, QUERIES
from shopmart.definitions import SqlDefinitions
from shopmart.functions.frames import create_local_df
from shopmart.models import queries
from shopmart.models.payments import backtest_payment_failures
from shopmart.models.purchases import backtest_repeat_purchases, backtest_value_forecast
from shopmart.models.recommendations import backtest_recommendations
from shopmart.models.revenue import revenue_forecast
from shopmart.models.segments import MEASURES, Segmentation
from shopmart.schemas import INTEGER, ORDERS, PAYMENTS, PRODUCTS, columns
from shopmart.snapshot import Snapshot
from shopmart.sources.scratch import materialize
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def shop(spark, medium_shop) -> Snapshot:
    return Snapshot(spark, medium_shop)


@pytest.fixture(scope="module")
def sales(shop):
    return materialize(shop.sales())


@pytest.fixture(scope="module")
def cut(shop):
    return shop.run_date() - timedelta(days=30)


def run_reference_query(name: str, shop: Snapshot) -> pd.DataFrame:
    result = run_sql(SqlDefinitions().statement(name), shop.data_dir)
    return result.to_pandas(integer_object_nulls=True)


def dated_sales(shop: Snapshot, cutoff_date) -> pd.DataFrame:
    """Return the reference SQL sales with a float `amount` and a `day` offset from the cutoff."""
    sales_pdf = run_reference_query("revenue_orders", shop).dropna(subset="order_date")
    day_offsets = [
        (order_date - cutoff_date).days for order_date in sales_pdf.order_date
    ]
    return sales_pdf.assign(
        day=day_offsets, amount=sales_pdf.total_amount.astype(float).fillna(0)
    )


def filter_to_cutoff(sales_df, cutoff_date):
    return sales_df.where(col("order_date") <= cutoff_date)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def to_indexed_pandas(df, *index_cols: str) -> pd.DataFrame:
    return df.toPandas().set_index(list(index_cols), verify_integrity=True).sort_index()


def test_repeat_purchases(shop, sales, cut, folder):
    result = to_indexed_pandas(
        backtest_repeat_purchases(sales, cut).save(folder), "customer_id"
    )
    reference = dated_sales(shop, cut)
    recency = -reference[reference.day <= 0].groupby("customer_id").day.max()
    holdout_buyers = set(reference[reference.day.between(1, 30)].customer_id)
    assert result.recency_days.to_dict() == recency.to_dict()
    assert list(result.bought) == [
        customer in holdout_buyers for customer in result.index
    ]

    auc = area_under_curve(result.bought, result.probability)
    assert auc > area_under_curve(result.bought, -result.recency_days)
    assert result.probability.mean() == pytest.approx(result.bought.mean(), abs=0.1)
    saved_auc = json.loads((folder / "backtest.json").read_text())["score"]
    assert saved_auc == pytest.approx(auc, abs=1e-9)
    assert json.loads((folder / "model.json").read_text())["weights"]

    train_only_result = to_indexed_pandas(
        backtest_repeat_purchases(filter_to_cutoff(sales, cut), cut).predictions,
        "customer_id",
    )
    assert list(train_only_result.probability) == pytest.approx(
        list(result.probability), rel=1e-9
    )


def test_value_forecast(shop, sales, cut):
    result = to_indexed_pandas(
        backtest_value_forecast(sales, cut).predictions, "customer_id"
    ).astype(float)
    reference = dated_sales(shop, cut)
    for column, day_range in {
        "previous_value": (-29, 0),
        "actual_value": (1, 30),
    }.items():
        spend = (
            reference[reference.day.between(*day_range)]
            .groupby("customer_id")
            .amount.sum()
        )
        assert list(result[column]) == pytest.approx(
            list(spend.reindex(result.index).fillna(0))
        )

    mae = result.sub(result.actual_value, axis=0).abs().mean()
    assert mae.predicted_value < mae.previous_value
    assert result.predicted_value.sum() == pytest.approx(
        result.actual_value.sum(), rel=0.25
    )

    train_only_result = to_indexed_pandas(
        backtest_value_forecast(filter_to_cutoff(sales, cut), cut).predictions,
        "customer_id",
    )
    assert list(train_only_result.predicted_value) == pytest.approx(
        list(result.predicted_value), rel=1e-9
    )


def test_revenue_forecast(spark, large_shop):
    shop = Snapshot(spark, large_shop)
    sales_df = materialize(shop.sales())
    products_df = shop.staged(PRODUCTS)
    cutoff_date = shop.run_date() - timedelta(days=14)
    key_cols = ["category", "order_date"]
    result = to_indexed_pandas(
        revenue_forecast(sales_df, products_df, cutoff_date).predictions, *key_cols
    ).astype(float)

    products_pdf = run_reference_query("stg_products", shop)
    reference = dated_sales(shop, cutoff_date).merge(products_pdf, on="product_id")
    actual = reference.groupby(key_cols).amount.sum().reindex(result.index).fillna(0)
    assert len(result) == 14 * products_pdf.category.nunique()
    assert list(result.actual_revenue) == pytest.approx(list(actual))

    recent_mean = (
        reference[reference.day.between(-27, 0)].groupby("category").amount.sum() / 28
    )
    baseline = recent_mean.reindex(result.index, level="category").fillna(0)
    assert (result.predicted_revenue - actual).abs().sum() < (
        baseline - actual
    ).abs().sum()

    train_only_result = to_indexed_pandas(
        revenue_forecast(
            filter_to_cutoff(sales_df, cutoff_date), products_df, cutoff_date
        ).predictions,
        *key_cols,
    )
    assert list(train_only_result.predicted_revenue) == list(result.predicted_revenue)


def test_recommendations_beat_popularity_baseline(shop, sales, cut):
    products_df = shop.staged(PRODUCTS)
    result_df = backtest_recommendations(sales, products_df, cut).predictions
    reference = dated_sales(shop, cut).dropna(subset="customer_id")
    reference = reference.merge(
        run_reference_query("stg_products", shop), on="product_id"
    )
    train = reference[reference.day <= 0]
    holdout = reference[reference.day.between(1, 30)]
    train_baskets = train.groupby("customer_id").product_id.agg(set)
    holdout_purchases = set(zip(holdout.customer_id, holdout.product_id))

    rows = collect_sorted_rows(result_df)
    assert [row[:2] for row in rows] == [
        (customer, rank) for customer in train_baskets.index for rank in range(1, 11)
    ]
    assert len({(customer, product) for customer, _, product, _ in rows}) == len(rows)
    for customer, _, product, hit in rows:
        assert product not in train_baskets[customer]
        assert hit == ((customer, product) in holdout_purchases)

    buyer_counts = train.groupby("product_id").customer_id.nunique()
    popular_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, basket in train_baskets.items()
        for product in [
            product for product in popular_products if product not in basket
        ][:10]
    }
    assert sum(hit for *_, hit in rows) > len(baseline & holdout_purchases)

    train_only_result_df = backtest_recommendations(
        filter_to_cutoff(sales, cut), products_df, cut
    ).predictions
    assert collect_sorted_rows(train_only_result_df.drop("hit")) == [
        row[:3] for row in rows
    ]


def test_recommends_remaining_products_when_customer_bought_nearly_all(spark, cut):
    products_df = spark.range(700).selectExpr(
        "id AS product_id", "hex(nullif(id % 3, 0)) subcategory"
    )
    unpurchased = (3, 300, 698)
    purchases = [(1, product) for product in range(700) if product not in unpurchased]
    purchases += [(2, product) for product in range(700)]
    sales_df = create_local_df(
        spark, purchases, columns(customer_id=INTEGER, product_id=INTEGER)
    )
    sales_df = sales_df.withColumns({"order_id": F.hash("*"), "order_date": lit(cut)})
    recommendations_df = backtest_recommendations(
        sales_df, products_df, cut
    ).predictions
    assert collect_sorted_rows(recommendations_df, "customer_id", "product_id") == [
        (1, product) for product in unpurchased
    ]


def test_payment_failures(shop, cut):
    payments_df = materialize(shop.staged(PAYMENTS))
    orders_df = shop.staged(ORDERS)
    result = to_indexed_pandas(
        backtest_payment_failures(payments_df, orders_df, cut).predictions, "payment_id"
    )

    reference = (
        run_reference_query("stg_payments", shop)
        .dropna(subset="payment_date")
        .set_index("payment_id")
    )
    reference = reference[
        reference.payment_status.isin(["COMPLETED", "FAILED"])
    ].sort_index()
    reference["failed"] = reference.payment_status == "FAILED"
    holdout = reference[
        reference.payment_date.between(cut + timedelta(1), cut + timedelta(30))
    ]
    assert result.failed.to_dict() == holdout.failed.to_dict()

    failure_rates = (
        reference[reference.payment_date <= cut].groupby("payment_method").failed.mean()
    )
    baseline_auc = area_under_curve(
        holdout.failed, holdout.payment_method.map(failure_rates).fillna(0)
    )
    assert area_under_curve(result.failed, result.probability) > baseline_auc
    assert result.probability.mean() == pytest.approx(result.failed.mean(), abs=0.02)

    masked_status = when(col("payment_date") > cut, "FAILED").otherwise(
        col("payment_status")
    )
    masked_backtest = backtest_payment_failures(
        payments_df.withColumn("payment_status", masked_status), orders_df, cut
    )
    masked_probabilities = to_indexed_pandas(
        masked_backtest.predictions, "payment_id"
    ).probability[result.index]
    assert list(masked_probabilities) == pytest.approx(
        list(result.probability), rel=1e-9
    )


def assert_well_segmented(result: pd.DataFrame) -> None:
    log_features = np.log1p(result[list(MEASURES)].astype(float).clip(lower=0))
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    points.loc[:, log_features.nunique() == 1] = 0.0
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == list(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )
    assert centroids.monetary.round(9).is_monotonic_increasing
    assert result.groupby(list(MEASURES)).segment.nunique().max() == 1

    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= (points.to_numpy() ** 2).sum() / 2


def test_segments(spark, medium_shop):
    assert_well_segmented(queries.customer_segments(spark, medium_shop).toPandas())


@pytest.mark.parametrize(
    "buyers",
    [
        [(3, 1, 10)] * 4,
        [(3, 1, -5), (3, 1, 0), (3, 2, 10), (3, 2, 10), (3, 9, 500)],
        [(0, 1, 10_000 + offset) for offset in range(6)] + [(90, 40, 10**12)],
    ],
    ids=["all alike", "three distinct buyers", "too close for the grid"],
)
def test_saved_model_segments_small_datasets(spark, folder, buyers):
    buyers_df = create_local_df(
        spark, buyers, columns(**dict.fromkeys(MEASURES, INTEGER))
    )
    Segmentation.fit(buyers_df).save(folder / "model.json")
    assert_well_segmented(
        Segmentation.load(folder / "model.json").assign(buyers_df).toPandas()
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", MODELS)
def test_dirty_data_yields_finite_non_negative_predictions(spark, awkward_shop, name):
    result = QUERIES[name](spark, awkward_shop).toPandas()
    estimates = result.select_dtypes("float").to_numpy()
    assert len(result) and result.notna().all(axis=None)
    assert np.isfinite(estimates).all() and (estimates >= 0).all()


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_yields_no_predictions(spark, empty_shop, name):
    assert QUERIES[name](spark, empty_shop).isEmpty()
