"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour readability over performance, and the tests validate job output against them.
``${name}`` expands to the query in ``name.sql``; shared subqueries are in ``parts/``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def expand_includes(text: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load(match[1])})", text)


def load(name: str) -> str:
    path = files(__name__) / f"{name}.sql"
    return expand_includes(
        (path if path.is_file() else files(__name__) / "parts" / path.name).read_text(
            encoding="utf-8"
        )
    )


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )
