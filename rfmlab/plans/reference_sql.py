"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/NAME.sql`` file computes the same table as the job ``NAME`` over
views named after the raw tables (``invoice_lines``, ``cluster_labels``).
The files are written for DuckDB and serve as an independent check of the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference query."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
