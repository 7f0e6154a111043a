"""Reference SQL queries, in DuckDB's dialect, that define the expected output of the exact jobs.

Each query is stored in a ``.sql`` file next to its job. The queries favour clarity over performance,
share no code with the jobs, and serve as test oracles. A first line of the form
``-- uses: a, b`` declares dependencies, which become available as CTEs of the same names.
"""

from __future__ import annotations

from pathlib import Path

USES_PREFIX = "-- uses:"


def _read_definition(name: str) -> tuple[list[str], str]:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    text = path.read_text(encoding="utf-8")
    first_line, _, body = text.partition("\n")
    if not first_line.startswith(USES_PREFIX):
        return [], text
    return [
        dependency.strip()
        for dependency in first_line.removeprefix(USES_PREFIX).split(",")
    ], body


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        dependencies, sql = _read_definition(name)
        for dependency in dependencies:
            _resolve_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/*.sql"))


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with the definition and its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
