"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the most concentrated fraction of a group's points, so
outliers cannot mask themselves by inflating it. It uses the concentration steps of Rousseeuw and
Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999), initialized
at the median: select the points nearest to the current estimate and refit on that subset.

Each step is one aggregation over all points. Instead of sorting a group by distance, it sums the
points' moments in narrow distance bins (shells), so even a huge group reduces to a few hundred rows.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import combinations_with_replacement, pairwise
from math import ceil, exp, lgamma, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    log2,
    median,
    sort_array,
    struct,
)

from shopmart.llm.tasks import Batches, Columns, flatten_list_array, map_batches
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import Scratch, materialize

SHELLS_PER_DOUBLING = 32
REWEIGHTING_SHARE = 0.975
CONVERGENCE_TOLERANCE = 0.01
GROUPS_PER_TASK = 256
MODEL_SCHEMA = "group string, centre array<double>, precision array<double>, log_det double, gain double"


def fit_robust_covariance(
    points: DataFrame,
    stddev_floors: Mapping[str, float],
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate a robust `centre` and `precision` (row-major inverse covariance) for each `group`.

    `points` has `doc_id`, `group` and a column for each key of `stddev_floors`. Each floor is squared
    and added to its column's variance, which keeps the covariance invertible when most points are
    identical. Points in the shell at the `support` cutoff get equal fractional weights. Iteration
    stops once no determinant shrinks by about 1%, then a reweighting step refits on all inliers.
    """
    # Rounding limits the distinct values, so an exact median needs little memory at any row count.
    medians = [median(F.round(name, 2)) for name in stddev_floors]
    initial_precision = np.diag([floor**-2.0 for floor in stddev_floors.values()])
    initial_models = points.groupBy("group").agg(
        array(*medians).alias("centre"),
        lit(initial_precision.ravel().tolist()).alias("precision"),
        lit(float("inf")).alias("log_det"),
    )
    with Scratch(points.sparkSession, "covariance") as scratch:
        models = scratch.store(initial_models)
        # A group has few shells regardless of its size, so scale the partitions by group count.
        num_partitions = max(ceil(models.count() / GROUPS_PER_TASK), 1)
        for _ in range(max_steps):
            models = scratch.store(
                _refit_models(points, models, stddev_floors, support).coalesce(
                    num_partitions
                )
            )
            if models.filter(col("gain") > CONVERGENCE_TOLERANCE).isEmpty():
                break
        reweighted = _refit_models(points, models, stddev_floors, None).coalesce(
            num_partitions
        )
        return materialize(reweighted.drop("log_det", "gain"))


def squared_mahalanobis_distance(feature_cols: list[str]) -> Column:
    """Return the squared Mahalanobis distance of a row's `feature_cols` from its `centre`."""
    deviations = [f"({name} - centre[{i}])" for i, name in enumerate(feature_cols)]
    terms = [
        f"{1 + (i != j)} * precision[{i * len(feature_cols) + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(len(feature_cols)), 2)
    ]
    return F.abs(expr(" + ".join(terms)))


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Evaluate the chi-square CDF using the incomplete gamma series."""
    half = value / 2
    powers = [dimensions / 2 + term for term in range(500)]
    return sum(exp(power * log(half) - half - lgamma(power + 1)) for power in powers)


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Find the chi-square quantile for `probability` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        is_below_target = chi_square_cdf(middle, dimensions) < probability
        low, high = (middle, high) if is_below_target else (low, middle)
    return high


def _refit_models(
    points: DataFrame,
    models: DataFrame,
    stddev_floors: Mapping[str, float],
    support: float | None,
) -> DataFrame:
    """Refit on the nearest `support` fraction of points, or on all inliers if `support` is None."""
    feature_cols = list(stddev_floors)
    fraction = support or REWEIGHTING_SHARE
    cutoff = chi_square_quantile(fraction, len(feature_cols))
    scored = join_dimensions(points, "doc_id", {"group": models}, "inner")
    scored = scored.withColumn("squared", squared_mahalanobis_distance(feature_cols))
    if support is None:
        scored = scored.filter(col("squared") <= cutoff)
    distance_bin = F.floor(log2(col("squared") + 2**-6) * SHELLS_PER_DOUBLING).alias(
        "shell"
    )
    sums = [
        f"sum({a} * {b})"
        for a, b in combinations_with_replacement(["1d", *feature_cols], 2)
    ]
    binned_moments = (
        scored.groupBy("group", "log_det", distance_bin)
        .agg(expr(f"array({', '.join(sums)})").alias("moments"))
        .groupBy("group", "log_det")
        .agg(
            sort_array(collect_list(struct("shell", "moments")))["moments"].alias(
                "shells"
            )
        )
    )
    estimate = partial(
        _estimate_parameters,
        support=support or 1.0,
        # Truncating the tails of a normal distribution shrinks its covariance by this factor.
        shrinkage=chi_square_cdf(cutoff, len(feature_cols) + 2) / fraction,
        ridge=np.diag(np.square(list(stddev_floors.values()))),
    )
    return map_batches(binned_moments, estimate, MODEL_SCHEMA)


def _estimate_parameters(
    batches: Batches, support: float, shrinkage: float, ridge: np.ndarray
) -> Iterator[Columns]:
    size = len(ridge) + 1
    rows, columns = np.triu_indices(size)
    for batch in batches:
        offsets, binned_moments = flatten_list_array(batch["shells"])
        binned_moments = binned_moments.flatten().to_numpy().reshape(-1, len(rows))
        moments = np.empty((len(batch), size, size))
        for group_moments, (low, high) in zip(moments, pairwise(offsets)):
            counts = binned_moments[low:high, 0]
            support_size = np.ceil(support * counts.sum())
            weights = np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
            group_moments[rows, columns] = group_moments[columns, rows] = (
                weights @ binned_moments[low:high] / support_size
            )
        centres = moments[:, 0, 1:]
        covariances = moments[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
        covariances = covariances / shrinkage + ridge
        log_dets = np.linalg.slogdet(covariances).logabsdet
        yield {
            "group": batch["group"],
            "centre": centres.tolist(),
            "precision": np.linalg.inv(covariances).reshape(len(batch), -1).tolist(),
            "log_det": log_dets,
            "gain": batch["log_det"].to_numpy() - log_dets,
        }
