"""Default arguments for jobs called from Python.

Dates are pinned to a nightly run on 3 March 2025 so that calls using the defaults are reproducible. The CLI
overrides the defaults that represent "now" with the current time.
"""

from datetime import UTC, date, datetime

RUN_DATE = date(2025, 3, 3)
RUN_TIME = datetime(2025, 3, 3, tzinfo=UTC)
PREVIOUS_BUILD = datetime(2025, 2, 1, tzinfo=UTC)
MAINTENANCE_TIME = datetime(2025, 3, 2, 13, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 2, 10, tzinfo=UTC)
CALENDAR_FIRST_DAY = date(2024, 12, 1)
CALENDAR_LAST_DAY = date(2026, 12, 31)

PLOT_DATASET = "plot-outline"
RETENTION_HOURS = 168
