"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is stored in the `sql` directory next to its query's code. They serve as executable documentation,
and the tests compare the Spark jobs against them. A `{name}` placeholder inlines another definition as a
subquery, and `{name: table = input}` also replaces its source table with `input`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)(?:: ([a-z_]+) = ([a-z_]+))?\}")


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load the named SQL definition with all placeholders expanded."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition is named {name}")
    return expand_placeholders(path.read_text(encoding="utf-8"))


def expand_placeholders(statement: str) -> str:
    """Replace each placeholder with the referenced definition as a subquery."""

    def render_subquery(match: re.Match) -> str:
        name, table, replacement = match.groups()
        subquery = load_definition(name)
        if table:
            subquery = re.sub(rf"\bFROM {table}\b", f"FROM {replacement}", subquery)
        return f"(\n{subquery})"

    return _PLACEHOLDER_PATTERN.sub(render_subquery, statement)
