"""Reference SQL for the jobs, used by the tests to verify the Spark results.

``<area>/<job>.sql`` is a DuckDB query over the input tables. It may reference other SQL files by
name, including the steps in ``shared_sql``. A step that reads ``$source`` is a template; apply it
to a table by referencing ``<step>__<table>``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_statement_names() -> list[str]:
    """Return the sorted names of jobs that have a reference SQL statement."""
    return sorted(
        name for name, path in SQL_FILES.items() if path.parent.name != "shared_sql"
    )


def build_statement(name: str) -> str:
    """Build a self-contained query with all of its dependencies inlined as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte = pending.pop()
        dependencies[cte] = sorted(
            set(filter(_read_sql, TABLE_REFERENCE_PATTERN.findall(_read_sql(cte))))
        )
        pending.extend(dep for dep in dependencies[cte] if dep not in dependencies)
    ctes = (
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _read_sql(name: str) -> str | None:
    step, _, source = name.partition("__")
    return (
        SQL_FILES[step].read_text("utf-8").replace("$source", source)
        if step in SQL_FILES
        else None
    )
