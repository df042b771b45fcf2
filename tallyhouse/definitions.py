"""Reference definitions of the queries in DuckDB SQL.

The statements are in each package's ``sql`` folder. They are written for clarity and share no code
with the Spark implementations, so the tests compare the two. A ``$name`` placeholder expands to the
statement in ``name.sql`` as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the named SQL statement with its dependencies recursively inlined as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dep: f"(\n{definition(dep)})" for dep in template.get_identifiers()}
    )
