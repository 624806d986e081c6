"""Reference SQL definitions, in DuckDB's dialect, that tests compare query results against.

Each file in ``sql/`` defines one relation and may reference input tables and other files by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_definitions() -> set[str]:
    """Return the names of all relations with a SQL definition."""
    return {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}


def load_definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    defined_relations, ctes = list_definitions(), {}

    def add_cte(relation: str) -> None:
        sql = (_SQL_DIR / f"{relation}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in defined_relations and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = f"{relation} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
