"""DuckDB reference implementations of the queries that can be expressed in SQL.

Each statement is stored in a `sql` directory next to its query and written independently of the Spark code, so it
documents the result and lets tests compare the two. A `{{name}}` placeholder expands to `name.sql` as a subquery.
"""

import re
from pathlib import Path

_STATEMENTS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def sql_for(name: str) -> str:
    """Load `name.sql` and recursively expand its subquery placeholders. Input tables are referenced by name."""
    template = _STATEMENTS[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{sql_for(match[1])})", template)


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _STATEMENTS
