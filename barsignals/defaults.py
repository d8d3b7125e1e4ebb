"""Default timestamps and time ranges for job parameters.

The values are fixed so that a job called with only a data folder is deterministic. The CLI
overrides the default run times with the current time.
"""

from datetime import UTC, datetime

# Run times.
REPORT_AT = datetime(2026, 3, 28, tzinfo=UTC)
FETCH_AT = datetime(2026, 3, 30, 14, tzinfo=UTC)
CYCLE_AT = datetime(2026, 4, 2, 19, tzinfo=UTC)
MERGE_AT = datetime(2026, 4, 4, tzinfo=UTC)

# Time range of the hourly schedule (end exclusive).
SCHEDULE_FROM = datetime(2026, 3, 30, tzinfo=UTC)
SCHEDULE_UNTIL = datetime(2026, 4, 4, tzinfo=UTC)

# The marts treat bars ingested at or after this time as new.
LAST_REFRESH = datetime(2026, 3, 27, tzinfo=UTC)

# Time ranges for the serving queries (end exclusive).
PRICES_FROM = datetime(2026, 2, 16, tzinfo=UTC)
PRICES_UNTIL = datetime(2026, 3, 10, tzinfo=UTC)
TREND_FROM = datetime(2026, 3, 16, tzinfo=UTC)
TREND_UNTIL = datetime(2026, 3, 28, tzinfo=UTC)
DASHBOARD_FROM = datetime(2026, 3, 23, tzinfo=UTC)
DASHBOARD_UNTIL = datetime(2026, 4, 3, tzinfo=UTC)

# API calls that finished before this time have no rows in the landing area.
LANDING_START = datetime(2026, 3, 30, tzinfo=UTC)

# Models are trained on data available before this cutoff and evaluated on the data that follows.
HOLDOUT_START = datetime(2026, 3, 1, tzinfo=UTC)
