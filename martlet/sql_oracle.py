"""Independent DuckDB statements that state what some queries return.

Each ``<name>.sql`` file beside a query's code computes the same result as the
query from the raw tables (registered as views under their table names). They
serve as test oracles only; the library never runs them. A line ``-- uses NAME, ...``
makes the results of other statements available under their names.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("martlet.operators", "martlet.plans", "martlet.sources", "martlet.streaming")


def _with_used(sql: str, statements: dict[str, str]) -> str:
    uses = re.search(r"^-- uses (.+)$", sql, re.M)
    if not uses:
        return sql
    used = ",\n".join(f"{name} AS (\n{_with_used(statements[name], statements)}\n)" for name in uses[1].split(", "))
    return f"WITH {used}\nSELECT * FROM (\n{sql}\n)"


def oracle_names() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that has an oracle statement."""
    found = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return {name: _with_used(sql, found) for name, sql in sorted(found.items())}


def oracle_sql(name: str) -> str:
    """The oracle statement for one query."""
    return oracle_names()[name]
