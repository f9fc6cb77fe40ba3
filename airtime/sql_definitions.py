"""Reference SQL (DuckDB dialect) defining each query's result. Tests compare the jobs against it.

Each package stores the statements for its queries in its ``sql`` directory. They may reference the
shared definitions in ``entities/sql`` by name, as if those were tables.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED = _ROOT / "entities" / "sql"


def _load_statements(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_ROOT.glob(pattern))
    }


def _resolve_dependencies(statement: str, shared: dict[str, str]) -> dict[str, str]:
    """Return the shared definitions ``statement`` transitively references, in dependency order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        if name in shared:
            dependencies |= _resolve_dependencies(shared[name], shared) | {
                name: shared[name]
            }
    return dependencies


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained statement over the raw tables for each query with reference SQL."""
    statements = _load_statements("*/sql/*.sql")
    shared = {path.stem: statements.pop(path.stem) for path in _SHARED.glob("*.sql")}
    definitions = {}
    for name, statement in statements.items():
        ctes = _resolve_dependencies(statement, shared) | {"result": statement}
        clauses = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        definitions[name] = f"WITH {clauses}\nSELECT * FROM result"
    return definitions
