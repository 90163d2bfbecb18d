"""Reference implementations of the queries in DuckDB SQL, which the tests use for expected results.

Each `.sql` file is one SELECT over the input tables and the dependencies listed on its `-- uses:` line.
The statements favour clarity over scalability, using lookup tables, unbounded windows and recursion.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Return the SQL for the named query, with its dependencies prepended as CTEs.

    `a = b(c)` on a `uses` line defines `a` as statement `b` with `c` in place of `customer_transactions`.
    """
    ctes: dict[str, str] = {}
    _define_relation(name, name, "customer_transactions", ctes)
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _define_relation(
    alias: str, name: str, landing_table: str, ctes: dict[str, str]
) -> None:
    if alias in ctes:
        return
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    table_map = {"customer_transactions": landing_table}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for local_alias, dep, source in re.findall(
            r"(?:(\w+) = )?(\w+)(?:\((\w+)\))?", line
        ):
            if source:
                _define_relation(source, source, "customer_transactions", ctes)
            source = source or landing_table
            table_map[local_alias or dep] = (
                dep if source == "customer_transactions" else f"{dep}_over_{source}"
            )
            _define_relation(table_map[local_alias or dep], dep, source, ctes)
    ctes[alias] = re.sub(
        r"(?<=FROM |JOIN )\w+",
        lambda match: table_map.get(match.group(), match.group()),
        sql,
    )
