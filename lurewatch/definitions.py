"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the input tables.

The queries live in the ``sql`` directories next to the jobs. They favour clarity over speed, and the tests
compare each job with its reference query. ``{{name}}`` in a query expands to the named query as a subquery.
"""

import re
from importlib.resources import files

_SOURCES = {
    sql_file.name.removesuffix(".sql"): sql_file
    for package in ("lurewatch.plans", "lurewatch.streaming")
    for sql_file in (files(package) / "sql").iterdir()
}


def has_definition(name: str) -> bool:
    return name in _SOURCES


def load_definition(name: str) -> str:
    """Load the named query and recursively expand its references to other queries."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda ref: f"(\n{load_definition(ref[1])})",
        _SOURCES[name].read_text("utf-8"),
    )
