"""Reference implementations of the queries, in plain DuckDB SQL over the tables of a data directory.

The statements favour clear correctness over performance and share no code with the Spark implementation.
Each file is named after the result it computes. A ``${name}`` placeholder expands to the statement with
that name, so statements can be composed.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with ``${name}`` includes expanded recursively."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.glob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(match.group(1)), templates[name]
        )

    return {name: expand_includes(name) for name in sorted(templates)}
