"""Reference SQL queries for validating job output on small datasets with DuckDB.

Each package keeps its queries in an ``sql`` folder, one file per result. They read the input
tables by name and favor obvious correctness over performance. Three comment directives control
how they are composed:

* ``-- uses: a, b`` includes other files as CTEs.
* ``-- rules: corrected`` sets the flag in the single-row table ``rules``.
* ``-- compares with corrected: a`` adds the table ``corrected_a``, computed with corrected rules.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by query name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql(name: str, corrected: bool = False) -> str:
    """Return the named query as a single statement, with its dependencies as CTEs."""
    queries: dict[str, str] = {}

    def collect_queries(query_name: str) -> None:
        if query_name not in queries:
            sql = sql_files()[query_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    collect_queries(dependency)
            queries[query_name] = sql

    collect_queries(name)
    corrected = corrected or any(
        "-- rules: corrected" in sql for sql in queries.values()
    )
    ctes = [f"rules AS (SELECT {corrected} AS corrected)"]
    for compared_name in re.findall(
        r"^-- compares with corrected: (.+)$", queries[name], re.MULTILINE
    ):
        ctes.append(
            f"corrected_{compared_name} AS (\n{load_sql(compared_name, corrected=True)})"
        )
    ctes += [
        f"{query_name} AS MATERIALIZED (\n{sql})" for query_name, sql in queries.items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
