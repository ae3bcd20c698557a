"""Test that queries with a SQL definition match their reference SQL results."""

import re

import pytest

from shopmart.catalog import QUERIES
from shopmart.definitions import SqlDefinitions
from shopmart.sources.scratch import materialize
from tests.support import executed_plans

DEFINITIONS = SqlDefinitions()
EXACT_QUERIES = [name for name in QUERIES if name in DEFINITIONS]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def test_plan_check_detects_unscalable_operators_in_materialized_steps(spark):
    with executed_plans(spark) as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert any(map(UNSCALABLE_OPERATORS.search, plans))
