"""Reference implementations of the jobs in DuckDB SQL, used to cross-check their results.

Each statement is a `.sql` file next to the job's code. It references the input tables by name
and is written for clarity, not for scale. `${name}` is a placeholder for the named statement.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its references."""
    paths = list(_PACKAGE_DIR.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one statement named {name!r}, found {len(paths)}")
    return expand_statement_refs(paths[0].read_text(encoding="utf-8"))


def expand_statement_refs(sql: str) -> str:
    """Replace each `${name}` placeholder in `sql` with that statement, wrapped in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
