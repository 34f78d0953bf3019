"""DuckDB reference queries that define each job's expected output, stored in ``sql/`` next to the job.

They are written for clarity rather than scale, and the tests compare the Spark jobs against them. A
query reads the input tables by name and can include another query as ``{{query_name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definition(name: str) -> str:
    """Load the query in ``<name>.sql`` and expand its includes."""
    files = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(files) != 1:
        raise LookupError(f"expected one {name}.sql, found {len(files)}")
    return expand_includes(files[0].read_text(encoding="utf-8"))


def expand_includes(query: str) -> str:
    """Replace each ``{{name}}`` in ``query`` with the named definition as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])})", query)
