"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each file is named after the job or intermediate result it computes. The queries favour clarity
and correctness over performance, and the tests compare the Spark jobs against them.
A ``{{name}}`` placeholder expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def get_statement(name: str) -> str:
    """Return the SQL for ``name`` with default settings and all placeholders expanded."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_statement(match[1])})", template
    )
