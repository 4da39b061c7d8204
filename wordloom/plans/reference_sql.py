"""DuckDB SQL that states what several queries return, used to test them.

Each ``sql/<query>.sql`` file reads the input tables as views named after them
(``posts``, ``stop_words``, ...) and returns the rows its query should return.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that has reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
