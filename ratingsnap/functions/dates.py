"""Date arithmetic on timestamps without a time zone.

``date_trunc`` and ``date_format`` are avoided because they convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap.
"""


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


def month_number(timestamp: str) -> str:
    """Return the number of whole months since the start of year 0, so consecutive months differ by 1."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def month_from_number(month_index: str) -> str:
    """Convert a :func:`month_number` to the first day of that month."""
    return f"add_months(DATE '2000-01-01', {month_index} - 2000 * 12)"


def hour_number(timestamp: str) -> str:
    """Return the number of whole wall-clock hours since 1970-01-01 00:00."""
    return f"(unix_date(CAST({timestamp} AS DATE)) * 24L + hour({timestamp}))"


def days_between(start: str, end: str) -> str:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return f"datediff(CAST({end} AS DATE), CAST({start} AS DATE))"


def date_from_key(date_key: str) -> str:
    """Convert an eight-digit ``yyyyMMdd`` integer to a date, or null if it is invalid."""
    date_str = f"concat({date_key} DIV 10000, '-', {date_key} DIV 100 % 100, '-', {date_key} % 100)"
    return f"IF({date_key} BETWEEN 10000000 AND 99999999, try_cast({date_str} AS DATE), NULL)"
