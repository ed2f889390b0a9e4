"""Reference SQL for job results, in DuckDB's dialect.

Most jobs have a ``.sql`` file next to their code that defines the expected result as simply as possible, ignoring
scalability. The tests compare the two. A file may reference source tables and the results of other files.
"""

import re
from functools import cache
from pathlib import Path

# Model name suffixes that select the model as built from the sources after the daily load or after a proposed change.
VARIANT_SUFFIXES = ("_after_load", "_after_change")

_TABLE_REF_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _files()


def _read_sql(name: str) -> str | None:
    """Return the SQL for ``name``, or None if there is none.

    A variant (see :data:`VARIANT_SUFFIXES`) without its own file uses the base file with rewritten table references.
    """
    sql_by_name = _files()
    variant = next((suffix for suffix in VARIANT_SUFFIXES if name.endswith(suffix)), "")
    if name in sql_by_name or name.removesuffix(variant) not in sql_by_name:
        return sql_by_name.get(name)
    return _TABLE_REF_PATTERN.sub(
        lambda match: (
            match[0] + variant
            if match[2] in sql_by_name or match[2] + variant in sql_by_name
            else match[0]
        ),
        sql_by_name[name.removesuffix(variant)],
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over the source tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_sql(cte_name)
        if sql and cte_name not in ctes:
            for _, table in _TABLE_REF_PATTERN.findall(sql):
                add_cte(table)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
