"""Arithmetic on amounts."""


def truncate_decimals(amount: str, scale: int) -> str:
    """Truncate a decimal toward zero to ``scale`` decimal places. A cast would round instead."""
    return f"IF({amount} < 0, ceil({amount}, {scale}), floor({amount}, {scale}))"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive.

    Both operands are scaled to integer thousandths first so that equal ratios produce identical doubles.
    """
    return f"IF({denominator} > 0, CAST(({numerator}) * 1000 AS DOUBLE) / CAST({denominator} * 1000 AS DOUBLE), NULL)"
