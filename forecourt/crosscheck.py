"""Reference SQL for validating query results against DuckDB.

Each package keeps its statements in a ``sql`` directory. They favor readability over scalability.
A placeholder such as ``{{plans/priced_sales}}`` includes the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def load_sql(name: str) -> str:
    """Load the statement named ``<package>/<query>`` and expand its includes."""
    package, _, stem = name.rpartition("/")
    path = Path(__file__).parent / package / "sql" / f"{stem}.sql"
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1])}\n)", statement.strip()
    )
