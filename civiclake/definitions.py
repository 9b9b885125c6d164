"""Reference SQL definitions of job results, used to test the Spark code.

Each is a DuckDB query in the ``sql`` folder of the package that computes the same result. A line
``-- uses: a, b`` declares dependencies on other definitions, which are included as CTEs. ``{{name}}``
inlines a whole definition as a subquery, whose table references resolve in the enclosing scope.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    declared_deps = " ".join(
        re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    )
    all_deps = [
        dep
        for direct_dep in re.findall(r"\w+", declared_deps)
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def exists(name: str) -> bool:
    return name in _find_sql_files()


def build_sql_statement(name: str) -> str:
    """Combine a definition and its dependencies into one SQL statement over the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    ctes = re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({build_sql_statement(match[1])})", ctes
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
