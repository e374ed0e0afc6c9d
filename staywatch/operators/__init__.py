"""DataFrame operators of the tagging job and its reports.

``sql/`` holds, for many operators, the same result written as DuckDB SQL
over the tables (registered as views under their names) at the standard
parameters; the tests compare the operators with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def duckdb_statements() -> dict[str, str]:
    """DuckDB statements by query name, one per ``sql/<name>.sql`` file."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
