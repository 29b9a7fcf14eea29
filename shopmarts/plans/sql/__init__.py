"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is an independent statement of a query's result
over the landing tables registered as views under their own names.  The
test suite runs it with DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
