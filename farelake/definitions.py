"""Reference SQL definitions of the reports.

Each package keeps its queries in its `sql` folder, in DuckDB's dialect. They define the expected
results and are not tuned for scale, serving as documentation and as an independent test oracle.
"""

import re
from collections.abc import Mapping
from importlib import resources

# Shared queries available as CTEs, mapped to their packages. Each may reference earlier entries.
SHARED_SQL_PACKAGES = {
    "valid_trips": "farelake.models",
    "conformed_fact": "farelake.operators",
    "parsed_csv_lines": "farelake.sources",
}


def compose_sql(package: str, name: str, cte_packages: Mapping[str, str]) -> str:
    """Read `sql/<name>.sql` from `package` and prepend the shared queries it depends on as CTEs."""
    query, ctes = _read_sql_file(package, name), []
    for cte_name, cte_package in reversed(cte_packages.items()):
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{cte_name} AS (\n{_read_sql_file(cte_package, cte_name)})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def load_sql(package: str, name: str) -> str:
    """Load a query from a farelake subpackage, ready to run against the input tables."""
    return compose_sql(f"farelake.{package}", name, SHARED_SQL_PACKAGES)


def _read_sql_file(package: str, name: str) -> str:
    return (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
