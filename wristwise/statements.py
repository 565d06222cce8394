"""DuckDB reference SQL for the queries, stored in ``.sql`` files next to their implementations.

The statements ignore partitioning and skew, so they serve as a concise specification and an independent check.
A statement reads the input tables by name and can include another statement as ``{{statement_name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_files())


def render_duckdb_statement(name: str) -> str:
    template = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_duckdb_statement(match[1])}\n)",
        template,
    )
