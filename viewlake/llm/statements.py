"""DuckDB SQL equivalents of the corpus jobs that can be expressed in SQL."""

from importlib.resources import files


def load_statement(job_name: str) -> str:
    """Load the SQL for a :mod:`viewlake.llm.queries` job. It reads views named after the tables."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text()
