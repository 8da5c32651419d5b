"""Default reporting dates and cutoffs for queries."""

from datetime import date, datetime

# The as-of timestamp for reports, also recorded on refreshes.
AS_OF = datetime(2026, 5, 1)
# The last month-end and year-end closes before AS_OF.
MONTH_CLOSE = datetime(2026, 4, 1)
YEAR_CLOSE = datetime(2026, 1, 1)
# The workshop system purges visits from before this date.
VISIT_RETENTION_START = date(2022, 1, 1)
# The last full build of the yearly service mart.
SERVICE_CLOSE = datetime(2026, 2, 1)
# Customers whose last activity is before this date are erased.
INACTIVE_BEFORE = date(2023, 5, 1)
