"""DuckDB reference SQL for independently verifying query results.

Each package stores one file per query in its ``sql`` directory. The statements implement the
business rules as literally as possible and ignore scalability; the tests compare the Spark results
against them. A statement can include a SQL file from any package with a ``$name`` placeholder.
"""

from __future__ import annotations

import re
from importlib.resources import files

from tierhouse.catalog import QUERY_PACKAGES


def load_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    for package in QUERY_PACKAGES:
        sql_file = files(f"tierhouse.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8").rstrip()
            return re.sub(r"\$([a-z_]+)", lambda match: load_sql(match[1]), sql)
    raise KeyError(f"No statement is named {name}")
