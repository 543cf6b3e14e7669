"""Business constants and default dates for the built-in queries."""

from datetime import date, datetime

# The only rating model that uses financial statements, and the status code for approved scenarios.
FINANCIAL_MODEL = "FA_FIN"
APPROVED_STATUS = "2"

# Ratings approved at or before this timestamp read their financials from the legacy tables.
CUTOVER = datetime(2023, 10, 10)

# Numeric grade levels, from best to worst.
GRADE_LEVELS = range(1, 11)

REPORT_DATE = date(2024, 6, 30)
RUN_DAY = date(2024, 7, 1)
