"""Reference implementations of the queries in DuckDB SQL, over the same tables.

Each query's statement is stored in ``sql/<query name>.sql`` next to its module. The statements document
the expected results and let the tests verify them independently. Shared CTEs, such as the one that decodes
the topic, are stored in this package's ``sql`` directory and referenced by name like tables.
"""

from __future__ import annotations

import inspect
import re
from pathlib import Path

from tillstream.plans.registry import Query

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_sql_statement(query: Query) -> str | None:
    """Return the self-contained SQL for ``query``, or None if its result isn't deterministic enough to have any."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` references, including transitive dependencies."""
    shared_ctes = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(statement)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in required_ctes.items())
    return (
        f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if required_ctes else statement
    )
