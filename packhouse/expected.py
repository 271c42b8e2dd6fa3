"""Reference DuckDB SQL that defines the expected result of each query.

Each statement lives in a ``sql`` directory next to its implementation, and the tests compare their results. A
``{{name}}`` placeholder expands to the named statement as a parenthesized subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    return set(_find_sql_files())


def sql(name: str) -> str:
    """Return the named query over the data directory's tables, with placeholders expanded recursively."""
    return re.sub(
        r"\{\{(\w+)}}",
        lambda ref: f"(\n{sql(ref[1])})",
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )
