"""Reference implementations of the jobs in plain DuckDB SQL.

Each job's query is stored next to its code in ``<job>.sql`` and reads the extracts as views named after
their files. The queries favor obvious correctness over speed, and the tests compare job output to them.
The ``.sql`` files in this folder contain the common table expressions (CTEs) that the queries share.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

# Listed in dependency order.
SHARED_FILES = ("tables.sql", "rules.sql", "load.sql", "requests.sql")

_DEFINITION = re.compile(
    r"^(\w+)(?:\(.*?\))? AS (?:MATERIALIZED )?\(.*?\);$", re.DOTALL | re.MULTILINE
)


@cache
def _shared_definitions() -> dict[str, str]:
    sql = "\n".join(
        Path(__file__).with_name(name).read_text(encoding="utf-8")
        for name in SHARED_FILES
    )
    return {match[1]: match[0].removesuffix(";") for match in _DEFINITION.finditer(sql)}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on, directly or transitively."""
    required_ctes: list[str] = []
    for name, definition in reversed(_shared_definitions().items()):
        if any(re.search(rf"(?<!')\b{name}\b", sql) for sql in (query, *required_ctes)):
            required_ctes.insert(0, definition)
    return (
        "WITH RECURSIVE\n{}\nSELECT * FROM (\n{})".format(
            ",\n".join(required_ctes), query
        )
        if required_ctes
        else query
    )


def sql_for(job: Callable) -> str | None:
    """Return a self-contained query for a job's default output, or None if the job has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
