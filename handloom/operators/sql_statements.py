"""Plain SQL statements of what some jobs return, kept beside the operators.

Each ``<job>.sql`` file in this folder states a job's result in the simple
join-then-group form over the stored tables (DuckDB dialect), so the tests
can check the operators' pre-aggregated plans against an independent
formulation.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def is_partial(sql: str) -> bool:
    """A statement marked ``-- partial:`` leaves out columns whose values are not fixed."""
    return sql.lstrip().startswith("-- partial:")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}


def complete_sql() -> dict[str, str]:
    """Statements that give every column of their job's result."""
    return {k: v for k, v in all_sql().items() if not is_partial(v)}
