"""DuckDB SQL stating what each query returns, over the raw tables registered
as views under their names. Tests compare every query with its statement.

Each statement is written independently of the Spark job (joins and window
tricks rather than the job's array folds), so agreement is evidence."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The statement in ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
