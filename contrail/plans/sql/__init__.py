"""SQL statements of query results, one per query, over views named after the source tables.

Each ``<name>.sql`` states in plain SQL what the query of the same name returns. The
statements are written in a portable dialect (they run on DuckDB) and serve as an
independent check of the DataFrame implementations.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
