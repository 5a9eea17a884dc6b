"""DuckDB SQL reference implementations that the tests compare with the Spark query results.

The statements favour readability over speed. Each file declares its dependencies in a ``-- uses:``
comment. ``@name`` inlines another complete statement, whose table references resolve in the
enclosing scope; this lets the parameter sweeps backtest their own weights.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def text(name: str) -> str:
    """Return a statement's SQL with each ``@name`` expanded, leaving its dependencies as table references."""
    return re.sub(
        r"@(\w+)", lambda match: build_statement(match[1]), _read_sql_file(name)
    )


def steps(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, ending with the statement itself."""
    dependencies = " ".join(
        re.findall(r"^-- uses:(.*)$", _read_sql_file(name), re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            [*(step for dependency in dependencies for step in steps(dependency)), name]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with each dependency as a CTE."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text(step)})" for step in steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
