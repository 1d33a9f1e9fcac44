"""Reference SQL for the batch reports, in DuckDB's dialect.

Each file states what one report returns over the tables registered as
views under their names. Tests run it and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
