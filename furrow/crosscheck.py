"""Load the DuckDB reference SQL that is stored next to each query to test its results.

Each statement is stored in ``<name>.sql``. A ``-- uses: a, b`` line declares statements ``a`` and
``b`` as dependencies and makes them available as common table expressions (CTEs).
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load the named statement as self-contained SQL, including its dependencies."""
    return with_dependencies(_text(name))


def with_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _text(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    dependencies = []
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_text(name)), name]
    return list(dict.fromkeys(dependencies))
