"""Evaluate models on a holdout period and persist their artifacts."""

import json
import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff

from shopmart.functions.dates import day
from shopmart.session import run_concurrently
from shopmart.sources.files import Location

log = logging.getLogger(__name__)

HORIZON_DAYS = 30


@dataclass(frozen=True)
class Backtest:
    """Predictions and actuals, with evaluation scores for the model and a simple baseline.

    `model` holds the fitted parameters, and `tables` the fitted values per customer, product, etc.
    """

    predictions: DataFrame
    metric: str
    score: float | None
    baseline: float | None
    model: dict = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def save(self, output_dir: Location) -> DataFrame:
        """Log the scores, write artifacts to a new directory and return the saved predictions."""
        log.info(
            "Back-test %s: %s (baseline: %s)", self.metric, self.score, self.baseline
        )
        scores = {"metric": self.metric, "score": self.score, "baseline": self.baseline}
        (output_dir / "backtest.json").create_text(json.dumps(scores, indent=2))
        (output_dir / "model.json").create_text(json.dumps(self.model, indent=2))
        tables = self.tables | {"predictions": self.predictions}

        def write_table(name: str) -> None:
            tables[name].write.parquet(str(output_dir / name))

        run_concurrently(output_dir.spark, write_table, tables)
        return (output_dir / "predictions").read_parquet(self.predictions.schema)


def is_within_days_after(
    column: str, cutoff: date | None, days: int = HORIZON_DAYS
) -> Column:
    return datediff(column, day(cutoff)).between(1, days)


def area_under_roc(df: DataFrame, label_col: str, score: Column) -> float:
    scored = df.select(col(label_col).cast("double"), score.cast("double")).toDF(
        "label", "score"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored
    )
