"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file lies beside the module that implements the job and
runs in DuckDB over the stored tables registered as views under their own
names.  The test suite compares each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Job name to SQL file, for every ``.sql`` file in the package."""
    return {p.stem: p for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
