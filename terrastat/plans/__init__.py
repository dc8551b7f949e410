"""End-to-end jobs composed from the operators.

Some jobs ship a SQL statement (``<job>.sql`` beside the modules) that states
the same result in plain SQL over the input tables; the test suite runs it in
DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def check_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    """Names of all jobs that ship such a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
