"""SQL statements of what a query returns, kept as ``.sql`` files beside its code.

Each file is named after the query and written for DuckDB over the tables
registered as views under their own names.  The tests run both sides on the
same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def query_sql() -> dict[str, str]:
    """Map of query name to its SQL text."""
    out: dict[str, str] = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
