"""Reference definitions of each query, in plain DuckDB SQL over views named after the warehouse tables.

The SQL files live in the ``sql`` directory next to each query's code. They favour clarity over
scalability, and the tests compare the Spark jobs against them. In these files:

* ``FROM name`` and ``JOIN name`` may reference another definition,
* ``{{report_date}}`` is a parameter placeholder, and
* ``{{name | report_date=DATE '2023-12-31'}}`` inlines another definition with parameter overrides.
"""

import re
from functools import cache
from pathlib import Path

from ratingsnap.settings import CUTOVER, FINANCIAL_MODEL, REPORT_DATE, RUN_DAY

PARAMETERS = {
    "report_date": f"DATE '{REPORT_DATE}'",
    "run_day": f"DATE '{RUN_DAY}'",
    "cutover": f"TIMESTAMP '{CUTOVER}'",
    "model_test": f"model_id = '{FINANCIAL_MODEL}'",
    "latest_test": "is_latest_approved",
}


def definition(name: str, **parameters: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return expand_sql(_load_sql_sources()[name], **parameters)


def expand_sql(sql: str, **parameters: str) -> str:
    """Build a self-contained statement by substituting placeholders and adding referenced definitions as CTEs."""
    values = {**PARAMETERS, **parameters}
    ctes: dict[str, str] = {}

    def resolve_placeholder(placeholder: re.Match) -> str:
        name, *overrides = (part.strip() for part in placeholder[1].split("|"))
        if name in values:
            return values[name]
        return f"({definition(name, **{**values, **dict(override.split('=', 1) for override in overrides)})})"

    def visit(template: str) -> str:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", template):
            if dependency in _load_sql_sources() and dependency not in ctes:
                ctes[dependency] = visit(_load_sql_sources()[dependency])
        return re.sub(r"\{\{(.+?)\}\}", resolve_placeholder, template)

    body = visit(sql)
    cte_sql = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body


def list_definition_names() -> list[str]:
    """Return all definition names, including those used only as CTEs in other definitions."""
    return sorted(_load_sql_sources())


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
