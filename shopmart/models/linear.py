"""Generalised linear models, fitted by Spark ML and applied as plain column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit

from shopmart.sources.scratch import Scratch

Family = Literal["binomial", "poisson"]


@dataclass(frozen=True)
class LinearModel:
    """Predicts a probability (binomial) or an expected count (Poisson) from named features."""

    family: Family
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: Column,
        features: Mapping[str, Column],
        family: Family,
        offset: Column | float = 0.0,
    ) -> "LinearModel":
        """Fit on all rows. Empty input or constant labels give an intercept-only model."""
        feature_array = array(
            *[feature.cast("double") for feature in features.values()]
        )
        inputs = df.select(label.cast("double"), lit(offset), feature_array)
        with Scratch(df.sparkSession, "training") as scratch:
            train_df = scratch.store(inputs.toDF("label", "offset", "values"))
            num_rows, min_label, max_label = train_df.agg(
                count("*"), F.min("label"), F.max("label")
            ).first()
            if min_label == max_label:
                return cls._constant(family, min_label or 0.0, num_rows)
            # An L2 penalty with the weight of one row is enough for separable or collinear data.
            regression = GeneralizedLinearRegression(
                family=family, offsetCol="offset", regParam=1 / num_rows
            )
            fitted = regression.fit(
                train_df.withColumn("features", array_to_vector("values"))
            )
        return cls(
            family,
            fitted.intercept,
            dict(zip(features, map(float, fitted.coefficients))),
        )

    def predict(
        self, features: Mapping[str, Column], offset: Column | float = 0.0
    ) -> Column:
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        linear_predictor = sum(terms, lit(self.intercept) + offset)
        return (
            1 / (1 + exp(-linear_predictor))
            if self.family == "binomial"
            else exp(linear_predictor)
        )

    @classmethod
    def _constant(cls, family: Family, label: float, num_rows: int) -> "LinearModel":
        mean = (num_rows * label + 0.5) / (num_rows + 1)
        return cls(
            family, math.log(mean / (1 - mean) if family == "binomial" else mean), {}
        )
