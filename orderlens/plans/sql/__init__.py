"""Simple reference implementations of the reports in DuckDB SQL. The tests compare each report against its query.

The queries use cross joins and full-table sorts, so they are only suitable for small datasets. In a SQL file,
``$name`` expands to the contents of ``name.sql`` in parentheses.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def expand(sql: str) -> str:
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    """Load and expand the named SQL statement, which runs against views named after the source tables."""
    return expand(files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8"))
