"""Load the reference DuckDB SQL that defines each query's expected result.

The statements live in each package's ``sql`` folder. They favour pairwise joins, correlated subqueries and
recursion over speed, which makes them an independent check on the Spark plans.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_statement(name: str) -> str:
    """Load the SQL statement ``package/name``, ready to run against views of the source tables."""
    package, stem = name.split("/")
    return expand_includes(
        (files("duebook") / package / "sql" / f"{stem}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Replace each ``{{package/name}}`` placeholder with that statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
