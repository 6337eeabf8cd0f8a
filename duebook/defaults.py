"""Default dates for the named queries.

The library never reads the system clock, so query results are reproducible across reruns.
"""

from datetime import date, datetime

# Load date of the staging tables, and that day's training and scoring times.
REPORTING_DATE = date(2026, 6, 30)
TRAINING_TIME = datetime(2026, 6, 30, 4)
SCORING_TIME = datetime(2026, 6, 30, 5)

# The next load, which ingests the pages that have landed since.
INGEST_TIME = datetime(2026, 7, 15, 5)
INGEST_DATE = INGEST_TIME.date()

# First and last day of the reporting calendar.
CALENDAR_DATE_RANGE = (date(2022, 1, 1), date(2027, 12, 31))

# Backtests train on data up to this date and are evaluated on the following year.
BACKTEST_CUTOFF = date(2025, 6, 30)
