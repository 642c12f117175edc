"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the job modules is DuckDB SQL over the same tables, registered as
views under their table names; the tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every reference SQL file."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
