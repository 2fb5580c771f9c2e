"""Expected results of the jobs, stated in SQL, kept beside them as ``.sql`` files.

Each file states in plain SQL (DuckDB dialect) what one job returns, over
views named like the input tables.  The test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of every expected-result SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
