"""Default business dates for jobs and queries."""

from datetime import date

# The `valid_from` date of every account's first version.
HISTORY_START = date(2024, 9, 1)

# Minimum range of the date dimension; it is extended to cover every fact date.
CALENDAR_START = date(2024, 9, 1)
CALENDAR_END = date(2024, 11, 30)

# Inclusive date range in which readings are expected.
WINDOW_START = date(2024, 10, 1)
WINDOW_END = date(2024, 11, 30)

# As-of date for aged debt.
REPORTING_DATE = date(2024, 12, 31)

# Train/test split dates: models are trained on earlier days and evaluated from these dates onwards.
FORECAST_START = date(2024, 11, 24)
SCORING_START = date(2024, 11, 16)
