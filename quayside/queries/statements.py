"""Reference implementations of the queries in DuckDB SQL. Tests compare each query with its reference."""

import re
from importlib.resources import files

# Shared views in sql/views, in dependency order: each may reference earlier ones.
_SHARED_VIEWS = (
    "current_sales",
    "current_customers",
    "standard_customers",
    "clusters",
    "current_products",
    "facts",
    "daily_totals",
    "daily_states",
    "both_sides",
    "typed_uploads",
    "api_records",
)


def load_statement(name: str) -> str:
    """Load ``sql/NAME.sql`` with the shared views it needs to run against the raw tables."""
    return with_shared_views(_read_sql_file(name))


def with_shared_views(sql: str) -> str:
    """Prepend the shared views that ``sql`` depends on as CTEs."""
    ctes: list[str] = []
    for view in reversed(_SHARED_VIEWS):
        if any(re.search(rf"\b{view}\b", fragment) for fragment in (sql, *ctes)):
            ctes.insert(0, f"{view} AS (\n{_read_sql_file(f'views/{view}')})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str:
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
