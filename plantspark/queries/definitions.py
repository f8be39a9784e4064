"""Reference DuckDB SQL that defines each query's expected result. Not optimized for scale.

`sql/<name>.sql` defines the table `<name>`. It references feeds by name, and may also reference
other definitions by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_sources() -> dict[str, str]:
    files = (resources.files(__package__) / "sql").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_sources()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the table `name`, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(table: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(_load_sql_sources()[table]):
            if has_sql_definition(dependency) and dependency not in ctes:
                collect_ctes(dependency)
        ctes[table] = _load_sql_sources()[table]

    collect_ctes(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
