"""DuckDB SQL reference implementations, used as an independent check of the Spark jobs.

Each file is named after the query it implements and reads the input tables by name. ``{{name}}``
includes the contents of ``parts/name.sql``, and ``{{query name}}`` includes another query.
"""

import re
from importlib import resources


def statements() -> dict[str, str]:
    """Return the reference SQL by query name, with all includes expanded."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): _expand_includes(file.read_text("utf-8"))
        for file in files
        if file.name.endswith(".sql")
    }


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match) -> str:
        folder = (
            resources.files(__name__)
            if match[1]
            else resources.files(__name__) / "parts"
        )
        return _expand_includes((folder / f"{match[2]}.sql").read_text("utf-8"))

    return re.sub(r"\{\{(query )?(\w+)\}\}", resolve_include, sql)
