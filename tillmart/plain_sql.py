"""Load a job's reference SQL query from the ``.sql`` file next to its code.

The queries are written for DuckDB and favour clarity over scalability. Tests compare job output with their results.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def load_sql(name: str) -> str:
    """Read ``<name>.sql``, recursively replacing each ``$placeholder`` with the query of that name."""
    package = files("tillmart")
    directories = [*package.iterdir(), *(package / "plans").iterdir()]
    for file in (directory / f"{name}.sql" for directory in directories):
        if file.is_file():
            template = Template(file.read_text(encoding="utf-8"))
            return template.substitute(
                {
                    identifier: load_sql(identifier)
                    for identifier in template.get_identifiers()
                }
            )
    raise LookupError(f"There is no SQL statement named {name}")
