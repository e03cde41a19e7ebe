"""Reference definitions of each query's expected result, in plain DuckDB SQL over the input tables.

The statements in `sql/` favor clarity over speed (neighbors use a brute-force all-pairs comparison) and share no code
with the Spark jobs that are tested against them. `@name` expands to the statement in `name.sql`.
"""

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"


def has_sql_definition(query_name: str) -> bool:
    return (SQL_FOLDER / f"{query_name}.sql").is_file()


def load_sql_definition(query_name: str) -> str:
    """Return the query's SQL with all `@name` references expanded into subqueries."""
    sql = (SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_sql_definition(match[1])})", sql)
