"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it describes and reads the input tables
as views named after them; the tests run it and compare with the query.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
