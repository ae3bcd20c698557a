"""Registry of the queries (including models) and live tables that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shopmart.analytics import queries as analyses
from shopmart.models import queries as models
from shopmart.operators import queries as tables
from shopmart.plans import queries as jobs
from shopmart.quality import queries as audits
from shopmart.schemas import PRODUCTS
from shopmart.snapshot import Snapshot
from shopmart.sources import queries as exports
from shopmart.sources.files import Location
from shopmart.sources.scratch import materialize
from shopmart.streaming.base import LiveTable
from shopmart.streaming.checks import LiveLoadChecks
from shopmart.streaming.marts import LiveCustomerLtv, LiveRevenueDaily, LiveTopProducts
from shopmart.streaming.payments import LivePaymentMatches
from shopmart.streaming.staging import LiveStagedOrders


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


MODELS = _discover_queries(models)
QUERIES = _discover_queries(tables, audits, exports, jobs, analyses) | MODELS

LIVE_TABLES: dict[str, Callable[[Location, Snapshot], LiveTable]] = {
    "staged_orders": lambda path, _: LiveStagedOrders(path),
    "revenue_daily": lambda path, _: LiveRevenueDaily(path),
    "revenue_corrections": lambda path, _: LiveRevenueDaily(path, keep="last"),
    "top_products": lambda path, snapshot: LiveTopProducts(
        path, materialize(snapshot.staged(PRODUCTS))
    ),
    "customer_ltv": lambda path, _: LiveCustomerLtv(path),
    "payment_matches": lambda path, _: LivePaymentMatches(path),
    "load_checks": lambda path, _: LiveLoadChecks(path),
}
