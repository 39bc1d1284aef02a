"""Expected-result SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes what the query of the same name
returns, over the tables registered as views under their own names, with
the default parameters of the query.  Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
