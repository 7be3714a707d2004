"""Plain-SQL statements of what the deterministic jobs return, for checking them.

Each ``sql/<query>.sql`` file states one job's result as ordinary SQL over the raw
tables (written for DuckDB), independently of the Spark plan that computes it. A file
may use another file's statement as a sub-query by naming it as ``@name@``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"@([a-z_]+)@")
# Files that only serve as sub-queries of others.
HELPERS = {"location_profile"}


def expected_sql(name: str) -> str:
    """The statement of ``name`` with its sub-queries written out."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(\n" + expected_sql(m.group(1)) + "\n)", text)


def checked_queries() -> list[str]:
    """Names of the jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in HELPERS)
