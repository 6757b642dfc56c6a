"""Registry of built-in queries by name. Each query takes `(spark, data_dir)` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from roadmart.plans.audit import queries as audit
from roadmart.plans.dashboard import queries as dashboard
from roadmart.plans.geography import queries as geography
from roadmart.plans.ingest import queries as ingest
from roadmart.plans.mart import queries as mart
from roadmart.plans.models import queries as models
from roadmart.plans.reports import queries as reports
from roadmart.plans.severity import queries as severity
from roadmart.plans.trends import queries as trends
from roadmart.plans.trusted import queries as trusted
from roadmart.streaming import queries as streaming

type Query = Callable[..., DataFrame]

_QUERY_PACKAGES = (
    ingest,
    trusted,
    mart,
    dashboard,
    reports,
    audit,
    severity,
    geography,
    trends,
    models,
    streaming,
)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a `queries` module, keyed by name."""
    functions = (
        obj
        for obj in vars(module).values()
        if inspect.isfunction(obj) and obj.__module__ == module.__name__
    )
    return {
        function.__name__: function
        for function in functions
        if not function.__name__.startswith("_")
    }


QUERIES = {
    name: query
    for module in _QUERY_PACKAGES
    for name, query in _discover_queries(module).items()
}


def get_query_summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
