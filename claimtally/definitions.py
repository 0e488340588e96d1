"""Loads the .sql files that lie beside the queries and state, in DuckDB's dialect, what each returns.

They are written for clarity, not for speed, and the tests compare the queries with them. A file can
use another as a subquery by writing ${its_name}.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def definition(name: str) -> str:
    """One statement over the input tables, with all that it uses filled in."""
    return expand_definitions(definition_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{definition(name)})" for name in template.get_identifiers()}
    )
