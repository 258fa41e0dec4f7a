"""Reference SQL for cross-checking query results in DuckDB.

Each package keeps its statements in its `sql` folder. A statement may reference another by file
name, and these dependencies are prepended as common table expressions. A directive such as
`-- use merged_library as study_definitions` substitutes the first relation for the second in the
statement and all of its dependencies.
"""

import re
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_0-9]+)")
_ALIAS_DIRECTIVE_PATTERN = re.compile(r"^-- use (\w+) as (\w+)$", re.MULTILINE)


class SqlCatalog:
    """Self-contained SQL statements by name, loaded from this library and any `extra_roots`."""

    def __init__(self, *extra_roots: Path):
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for root in (Path(__file__).parent, *extra_roots)
            for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        statements = dict(self._texts)
        for replacement, alias in _ALIAS_DIRECTIVE_PATTERN.findall(statements[name]):
            statements[alias] = f"SELECT * FROM {replacement}\n"
        ctes: dict[str, str] = {}

        def add_cte(relation: str) -> None:
            for dependency in _RELATION_PATTERN.findall(statements[relation]):
                if dependency in statements and dependency not in ctes:
                    add_cte(dependency)
            ctes[relation] = statements[relation]

        add_cte(name)
        cte_sql = ",\n".join(
            f"{key} AS MATERIALIZED (\n{sql})" for key, sql in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"
