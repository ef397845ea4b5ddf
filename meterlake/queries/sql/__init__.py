"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each file is one SELECT over views named after the feeds. A `-- uses: a, b` line declares the other files
that it reads as tables. DuckDB has no XXH64, so surrogate keys are omitted and tested separately.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL statement by name, with its dependencies resolved."""
    return resolve_dependencies(_text(name))


def resolve_dependencies(query: str) -> str:
    """Prepend a SELECT statement's transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in dependencies:
                collect_dependencies(_text(name))
                dependencies[name] = _text(name)

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
