"""Reference SQL definitions of the corpus queries, in the DuckDB dialect. They are only executed by tests."""

from importlib.resources import files


def load_sql_definition(query_name: str) -> str:
    """Return the reference SQL for the named query."""
    return (
        files("platewise.llm")
        .joinpath("sql")
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
