"""Reference DuckDB SQL defining each query's expected output. The tests compare the Spark results against it.

Each statement is stored next to its query, in ``<package>/sql/<name>.sql``, and reads the input tables by
name. CTEs shared by several statements are stored in ``operators/sql`` and referenced like tables.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_CTES = {
    path.stem: path for path in sorted(_PACKAGE.glob("operators/sql/*.sql"))
}
_STATEMENTS = {
    path.stem: path
    for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    if path.stem not in _SHARED_CTES
}


def statement_names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return list(_STATEMENTS)


def load_statement(name: str) -> str:
    """Load the SQL statement for the named query, including its shared CTEs."""
    return with_shared_ctes(_STATEMENTS[name].read_text())


def with_shared_ctes(sql: str) -> str:
    """Prepend the definitions of the shared CTEs that ``sql`` references."""
    ctes = [
        f"{name} AS (\n{with_shared_ctes(path.read_text())}\n)"
        for name, path in _SHARED_CTES.items()
        if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
