"""Default dates for the named queries.

No transformation reads the system clock, so reruns are deterministic. Scheduled jobs pass their
own dates.
"""

from datetime import date, datetime

# As-of timestamp for reports on the stored history.
AS_OF = datetime(2025, 4, 1)
# As-of timestamp for the run that also ingests pending source files.
RUN_AS_OF = datetime(2025, 4, 15)

# Ingestion cutoff and as-of timestamp of last week's published snapshot.
PUBLISHED_AT = datetime(2025, 3, 25, 12)
PUBLISHED_AS_OF = datetime(2025, 3, 25)

# Incremental jobs bootstrap from rows ingested before these cutoffs and merge in the rest.
NIGHTLY_MERGES_FROM = datetime(2025, 3, 30)
FIRST_BUILD_BEFORE = datetime(2025, 3, 2)
FIRST_BUILD_AS_OF = datetime(2025, 3, 1)

# This month is re-exported because it is still receiving updates.
OPEN_MONTH = "2025-03"

# End date and lookback in days for the rolling calendar.
CALENDAR_END = date(2025, 3, 31)
CALENDAR_DAYS = 120

# Train/test split: train on tickets created before this cutoff and evaluate on the rest.
TRAIN_BEFORE = datetime(2025, 3, 1)
FORECAST_START = date(2025, 3, 18)
FORECAST_DAYS = 14
