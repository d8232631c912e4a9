"""Load and render the DuckDB SQL statements stored alongside the query modules."""

from __future__ import annotations

import re
from pathlib import Path


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, including those used only as subqueries."""
    return {path.stem for path in Path(__file__).parent.glob("*/*.sql")}


def render_statement(name: str) -> str:
    """Read ``<name>.sql`` and recursively expand each ``{{other}}`` placeholder into a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({render_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
