"""Independent DuckDB SQL reference implementations of the jobs with exact results.

The statements read a dataset's tables as views of the same name, use the jobs' default parameters,
and return timezone-naive UTC timestamps. Tests compare job output against their results.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.is_file()
    )


def load_statement(job_name: str) -> str:
    """Load a job's SQL, prepending the shared subqueries from its ``-- uses:`` line as CTEs."""
    sql = (_SQL_FOLDER / f"{job_name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_shared_subqueries(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_shared_subqueries(sql: str) -> dict[str, str]:
    subqueries = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            body = (_SQL_FOLDER / "shared" / f"{name}.sql").read_text(encoding="utf-8")
            subqueries |= _resolve_shared_subqueries(body) | {name: body}
    return subqueries
