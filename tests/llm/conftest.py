from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so groups of rows span batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
