"""Reference SQL (DuckDB dialect) that the exact corpus queries are tested against."""

from __future__ import annotations

from pathlib import Path


def load_corpus_sql(name: str) -> str:
    """Read the SQL statement from ``<name>.sql``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
