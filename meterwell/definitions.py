"""Reference SQL definitions of the reports, in the DuckDB dialect.

Each report that can be expressed in SQL has a ``.sql`` file of the same name next to its code. The file
defines the expected result without regard to scalability, and the tests validate the Spark job against it.
Within a file, the placeholder ``${name}`` references the result of another definition.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load the named definition as a single SQL statement over the input tables."""
    return expand_placeholders(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` in ``sql`` with the referenced definition as a subquery."""
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
