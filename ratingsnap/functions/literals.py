"""Render Python values as SQL literals."""

from collections.abc import Iterable
from datetime import date, datetime


def literal(value: str | float | date | datetime) -> str:
    """Render a SQL literal. Strings are escaped; a ``datetime`` keeps its wall-clock time in any session time zone."""
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def literal_list(values: Iterable[str | float | date | datetime]) -> str:
    """Render values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))
