"""Reference SQL definitions, in DuckDB's dialect, that the queries are tested against."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` placeholder into a subquery from ``other.sql``."""
    (file,) = _SQL_DIR.rglob(f"{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        file.read_text(encoding="utf-8"),
    )


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {file.stem for file in _SQL_DIR.rglob("*.sql")}
