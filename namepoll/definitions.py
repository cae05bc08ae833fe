"""Reference DuckDB SQL definitions of the job outputs.

The queries favor clarity over scalability, and the tests check job results against them.
Each is stored as `sql/NAME.sql` next to the code it describes and can include another query as a
subquery with a `{{NAME}}` placeholder.
"""

import re
from collections.abc import Sequence
from importlib.resources import files

_PACKAGES = (
    "namepoll.operators",
    "namepoll.plans",
    "namepoll.streaming",
    "namepoll.learning",
)
_SUBQUERY = re.compile(r"\{\{(\w+)\}\}")


def has_sql_definition(name: str) -> bool:
    return _read(name, _PACKAGES) is not None


def load_sql_definition(name: str, packages: Sequence[str] = _PACKAGES) -> str:
    """Load a query and recursively inline its subqueries so it depends only on the input tables."""
    sql = _read(name, packages)
    if sql is None:
        raise KeyError(f"{name} has no SQL definition")
    return _SUBQUERY.sub(
        lambda match: f"(\n{load_sql_definition(match[1], packages)})", sql
    )


def _read(name: str, packages: Sequence[str]) -> str | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in packages)
    return next(
        (file.read_text("utf-8") for file in candidates if file.is_file()), None
    )
