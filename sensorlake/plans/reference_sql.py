"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each ``sql/<job>.sql`` file computes what the job of the same name returns, over views
named after the stored tables.  It is written for DuckDB and used to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
