"""Independent DuckDB SQL for queries whose result plain SQL can state.

Each ``.sql`` file sits beside the code of the query it checks and is named
after it. The SQL runs over the same Parquet tables registered as views
under their table names; tests compare it with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
SQL_DIRS = (_ROOT / "operators" / "sql", _ROOT / "plans" / "sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out: dict[str, str] = {}
    for folder in SQL_DIRS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
