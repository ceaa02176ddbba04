"""Reference implementations of the queries in plain DuckDB SQL.

These statements favour readability over performance and share no code with the Spark queries, so
tests can compare their results. They read the input tables as views. A file's ``-- needs:`` lines
declare the other SQL files it depends on.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8").strip()


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's transitive dependencies in topological order."""
    lines = re.findall(r"^-- needs: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)}\n)"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
