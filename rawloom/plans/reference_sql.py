"""Reference SQL (DuckDB dialect) stating exactly what some jobs return.

Each ``sql/<job>.sql`` file reads the input tables as views under their own names and
returns the rows the job of the same name in ``rawloom.plans`` must return, in any
order. The test suite runs both and compares them as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job with reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
