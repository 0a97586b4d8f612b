"""Expected-result SQL for the queries whose result SQL can state exactly.

Each `.sql` file in `sql/` is named after the query it checks and reads the
raw tables as views named like the Parquet files (`application_train`,
`bureau`, ...).  The statements are written for DuckDB, which the tests use
as an independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement in the sql folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
