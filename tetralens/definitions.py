"""Reference SQL definitions of the reports.

Each package stores them in its ``sql`` directory. They are written for DuckDB, with the input
tables as views, and favor clarity over performance. Tests compare the Spark results against them.
"""

import re
from importlib.resources import files


def load_sql_definition(name: str, root_package: str = "tetralens") -> str:
    """Load the query ``package/name``, expanding each ``{{package/other}}`` into a subquery."""
    package, query_name = name.split("/")
    sql = (
        files(f"{root_package}.{package}")
        .joinpath("sql", f"{query_name}.sql")
        .read_text("utf-8")
    )
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
