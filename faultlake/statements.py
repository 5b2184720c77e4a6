"""DuckDB SQL reference implementations of the exact queries.

The statements live in each package's ``sql`` directory and read a data directory's tables as
views. They favour clarity over scalability, and the tests compare the Spark results against them.
A ``$name`` placeholder expands to the statement of that name, as a subquery.
"""

from pathlib import Path
from string import Template

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Return the SQL for statement ``name``, with placeholders expanded recursively."""
    template = Template(STATEMENTS[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{statement(ref)})" for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)
