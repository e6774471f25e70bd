"""Load the reference SQL definitions from each package's ``sql`` directory.

Each definition specifies a query's expected result in DuckDB SQL, over views named after the input tables. The
library never executes them; the tests compare each query against its definition.
"""

from importlib.resources import files

_PACKAGES = ("platewise.plans", "platewise.jobs", "platewise.streaming")


def load_sql_definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }
