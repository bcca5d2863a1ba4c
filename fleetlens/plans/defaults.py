"""Default parameters of the bundled jobs.

The reports are relative to a report instant that stands in for ``NOW()``;
jobs take it as an argument and these are the defaults the job catalog uses.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

# The report instant the catalog's jobs run at unless told otherwise.
REPORT_AS_OF = datetime(2026, 3, 2, 12, 30, tzinfo=timezone.utc)

# The watchlist the fleet report follows.
DEFAULT_WATCHLIST = "default"

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
