"""Reference SQL implementations of the queries.

A ``.sql`` file next to a query defines its expected result in DuckDB SQL. It refers to the input
tables by name and is not optimised for scale. The tests compare each query against its reference.
"""

from __future__ import annotations

from importlib import resources


def with_current_rows(select_sql: str) -> str:
    """Wrap ``select_sql`` in a statement with the CTEs from ``current_rows.sql`` in scope."""
    ctes = resources.files(__package__).joinpath("current_rows.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{select_sql}\n)"


def load_statements() -> dict[str, str]:
    """Load the complete reference SQL for each query that has it, keyed by query name."""
    area_dirs = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    sql_files = (
        file
        for area_dir in area_dirs
        for file in area_dir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): with_current_rows(file.read_text("utf-8"))
        for file in sorted(sql_files, key=lambda file: file.name)
    }
