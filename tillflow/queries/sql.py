"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each query has a SQL file of the same name in its package, and the tests compare their results.
``$name`` in a file expands to another file as a subquery; shared fragments are in ``sql_parts``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name != "sql_parts"
    )


def statement(name: str) -> str:
    """Return a self-contained SELECT over the input tables, with ``$name`` references expanded."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{statement(match[1])})",
        _SQL_FILES[name].read_text(),
    )
