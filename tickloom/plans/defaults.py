"""Default reporting periods. Jobs never read the wall clock, so runs are reproducible."""

from datetime import UTC, datetime, timedelta

REPORT_TIME = datetime(2024, 3, 5, tzinfo=UTC)
LAST_DAY_START = REPORT_TIME - timedelta(days=1)
LAST_WEEK_START = REPORT_TIME - timedelta(days=7)
MONTH_START = REPORT_TIME.replace(day=1)
HOURS_PER_WEEK = 168
