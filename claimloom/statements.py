"""Reference SQL for validating query results on another engine.

Each ``plans/sql/<name>.sql`` file contains one SELECT over the source tables in DuckDB's dialect. A
``-- uses: a, b`` line declares dependencies on other statements, which it references as tables.
"""

import re
from importlib.resources import files

from claimloom.plans.feed_statements import FEED_STATEMENTS

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return FEED_STATEMENTS.get(name) or (
        files("claimloom.plans") / "sql" / f"{name}.sql"
    ).read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Map each transitive dependency of ``sql`` to its SQL text, in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies |= _resolve_dependencies(_text(name)) | {name: _text(name)}
    return dependencies


def expand_dependencies(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs so that it requires only the source tables."""
    ctes = [
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies expanded."""
    return expand_dependencies(_text(name))
