"""DuckDB SQL reference implementations of the exact queries, defined over the input tables.

The statements are in the `sql` directories next to the queries. They are written for clarity, not for scale,
and the tests validate the Spark jobs against them. A statement may select from any other by its file name, and
a `-- bars: <name>` directive builds its daily candles from `<name>` instead of the archived bars.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("twintape.plans", "twintape.streaming")


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def build_standalone_sql(name: str) -> str:
    """Build a single query for the named statement, with its dependencies included as CTEs."""
    sql_by_name = dict(statements())
    if bars_override := re.search(r"^-- bars: (\w+)$", sql_by_name[name], re.MULTILINE):
        sql_by_name["bars"] = f"SELECT * FROM {bars_override[1]}\n"
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in sql_by_name and cte_name not in ctes:
            for dependency in re.findall(
                r"\b(?:FROM|JOIN) (\w+)", sql_by_name[cte_name]
            ):
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
