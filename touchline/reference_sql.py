"""Reference SQL kept beside the code it states: ``<query>.sql`` files in the
package folders. Each is written for DuckDB over views named like the tables
and states what the query returns, for comparison in tests."""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The reference SQL of query ``name``."""
    matches = sorted(ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()


def all_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(ROOT.rglob("*.sql"))}
