"""Reference SQL, in DuckDB's dialect, defining the expected query results used to validate the Spark plans.

Each statement is stored in ``sql/<name>.sql`` next to the code it describes. It references input tables by name
and declares dependencies on other statements with a ``-- uses: a, b`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def build_expected_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} as materialized (\n{statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"with {ctes}\nselect * from {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_PATTERN.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
