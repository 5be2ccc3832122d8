"""Reference SQL (DuckDB dialect) stating what several reports return.

Each file is standalone over the tables registered as views under their
names; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
