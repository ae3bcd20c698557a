"""Quality filtering: reject documents that are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    to_json,
)

from shopmart.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from shopmart.llm.text_statistics import COUNT_COLUMNS, text_statistics
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import materialize

# Minimum spread of each feature, even in a group with zero variance. Without it, a single symbol
# or duplicate line would give an infinite distance in a source that has none.
FEATURE_FLOORS = {
    "word_length": 0.08,
    "symbols": 0.05,
    "capitals": 0.05,
    "punctuation": 0.04,
    "duplicate_lines": 0.15,
    "repeated_words": 0.15,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    support: float = 0.75,
    false_positive_rate: float = 0.001,
    min_group_size: int = 30,
) -> DataFrame:
    """Return each row's `text_statistics` with `base_failed`, `kept` and Mahalanobis `distance`.

    A text fails the base rules if it is too short (including empty or null) or too repetitive. The
    remaining texts are used to fit a robust mean and covariance for each `lang` and `source`,
    assuming that a `support` fraction of them are inliers. They are kept unless their distance
    exceeds the `1 - false_positive_rate` quantile expected for normally distributed features.

    Null is treated as a regular language or source. A source with fewer than `min_group_size`
    documents falls back to the model for its language; if that group is also too small, the
    distance is null and only the base rules apply. Duplicate rows are each counted and get
    identical results.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    derived_columns = {
        "base_failed": (col("n_words") < min_words) | is_repetitive,
        "by_source": to_json(array("lang", "source")),
        "by_language": to_json(array("lang")),
    }
    stats = materialize(
        text_statistics(docs).withColumns(derived_columns | _features())
    )
    samples = stats.filter(~col("base_failed")).select(
        "doc_id",
        explode(array("by_source", "by_language")).alias("group"),
        *FEATURE_FLOORS,
    )
    eligible_groups = (
        samples.groupBy("group").count().filter(col("count") >= min_group_size)
    )
    models = materialize(
        fit_robust_covariance(samples, FEATURE_FLOORS, support)
        .join(eligible_groups, "group")
        .select("group", struct("centre", "precision").alias("model"))
    )
    model_lookups = {
        key: models.toDF(key, f"model_{key}") for key in ("by_source", "by_language")
    }
    max_distance = (
        chi_square_quantile(1 - false_positive_rate, len(FEATURE_FLOORS)) ** 0.5
    )
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    return (
        join_dimensions(stats, "doc_id", model_lookups)
        .withColumn("model", coalesce("model_by_source", "model_by_language"))
        .select("*", "model.*")
        .withColumn(
            "distance", sqrt(squared_mahalanobis_distance(list(FEATURE_FLOORS)))
        )
        .withColumn("kept", ~col("base_failed") & is_inlier)
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")
    )


def _features() -> dict[str, Column]:
    """Return length-independent ratio features, transformed to be approximately normal."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    def arcsine_sqrt(numerator: str, denominator: str) -> Column:
        return asin(sqrt(least(ratio(numerator, denominator), lit(1.0))))

    return {
        "word_length": log1p(ratio("word_chars", "n_words")),
        "symbols": arcsine_sqrt("n_symbols", "word_chars"),
        "capitals": arcsine_sqrt("n_capitals", "word_chars"),
        "punctuation": arcsine_sqrt("n_punctuation", "word_chars"),
        "duplicate_lines": arcsine_sqrt("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_sqrt("n_repeat_words", "n_words"),
    }
