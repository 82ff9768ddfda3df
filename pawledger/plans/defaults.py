"""Default reporting dates for plans. The dates are fixed so that results are reproducible."""

from datetime import date

from pawledger.days import DayRange

# The financial year that date-range reports cover by default.
FINANCIAL_YEAR = DayRange(date(2025, 4, 1), date(2026, 3, 31))

# The last day of stored accounting data, and the as-of date for rolling periods, ageing and recency.
BOOKS_CLOSED = date(2026, 4, 30)

# The date treated as today by everything that reads the feed.
TODAY = date(2026, 6, 30)
