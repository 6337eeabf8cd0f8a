"""Registry of named queries: every public ``(spark, folder)`` function in a package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.ingest import queries as ingest
from duebook.ledger import queries as ledger
from duebook.ml import queries as ml
from duebook.plans import queries as plans
from duebook.reports import queries as reports
from duebook.streaming import queries as streaming


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in (plans, ingest, ledger, reports, ml, streaming)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """List each query's name and the first line of its docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in get_query_registry().items()
    )
