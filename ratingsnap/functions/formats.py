"""SQL expressions that format dates and amounts for the output report."""

from datetime import date

from ratingsnap.functions.amounts import truncate_decimals
from ratingsnap.functions.literals import literal


def format_date(timestamp: str) -> str:
    """Format a date or timestamp as ``dd-MM-yyyy``."""
    return f"array_join(reverse(split(CAST(CAST({timestamp} AS DATE) AS STRING), '-')), '-')"


def format_review_date(review_date: str, run_date: date) -> str:
    """Format the review date if it is after ``run_date``; otherwise return an empty string."""
    return f"IF({review_date} > {literal(run_date)}, {format_date(review_date)}, '')"


def format_approval_time(approved_at: str, row_type: str) -> str:
    """Format the approval timestamp as report consumers expect for each row type.

    Rows with financials drop trailing fractional zeros, placeholder rows always show six fractional
    digits, and rows from other models show only the date.
    """
    unpadded = f"CAST({approved_at} AS STRING)"
    padded = f"concat(split_part({unpadded}, '.', 1), '.', rpad(split_part({unpadded}, '.', 2), 6, '0'))"
    return (
        f"CASE {row_type} WHEN 'placeholder' THEN {padded} "
        f"WHEN 'other_model' THEN {format_date(approved_at)} ELSE {unpadded} END"
    )


def format_amount_two_decimals(amount: str) -> str:
    """Format a decimal with exactly two decimal places, truncating toward zero. Never produces ``-0.00``."""
    return f"CAST(CAST({truncate_decimals(amount, 2)} AS DECIMAL(38, 2)) AS STRING)"


def format_amount_plain(amount: str) -> str:
    """Format a decimal without trailing fractional zeros, omitting the decimal point for whole numbers."""
    return (
        f"regexp_replace(CAST({amount} AS STRING), '([.][0-9]*[1-9])0+$|[.]0+$', '$1')"
    )


def format_amount_legacy(text: str) -> str:
    """Format an amount string as legacy exports do. Use for reconciliation only, not for reporting.

    Only correct for one to three decimal places: ``1234`` becomes ``123`` and ``50`` becomes ``5.00``.
    """
    truncated = f"left({text}, length({text}) - 1)"
    padded = (
        f"CAST(try_cast(trim(TRAILING '0' FROM {text}) AS DECIMAL(38, 2)) AS STRING)"
    )
    return f"IF(length(substring_index({text}, '.', -1)) > 2, {truncated}, {padded})"
