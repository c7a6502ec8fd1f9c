"""Load the DuckDB reference implementations from the ``.sql`` files stored alongside the queries.

They serve as an independent correctness check and are not designed to scale. A file can declare dependencies
on its first line, e.g. ``-- uses: weekly_standings``, and then query them like tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _load_sql_files()[name])
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def plain_sql(name: str) -> str:
    """Build a self-contained SQL statement over the league tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
