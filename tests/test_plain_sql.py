"""Check that each query with a plain SQL equivalent returns the same result as that SQL."""

from importlib.resources import files

import pytest

from duebook.catalog import get_query_registry
from duebook.plain_sql import load_statement
from tests.helpers import assert_same_table, run_sql


def _collect_sql_queries() -> list:
    params = []
    for name, query in get_query_registry().items():
        package = query.__module__.split(".")[1]
        if (files("duebook") / package / "sql" / f"{name}.sql").is_file():
            params.append(pytest.param(query, f"{package}/{name}", id=name))
    return params


@pytest.mark.parametrize(("query", "name"), _collect_sql_queries())
def test_query_matches_plain_sql(spark, on_every_ledger, query, name):
    on_every_ledger(
        lambda data_dir: assert_same_table(
            query(spark, data_dir), run_sql(data_dir, load_statement(name))
        )
    )
