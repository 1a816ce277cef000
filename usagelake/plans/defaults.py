"""Standard job parameters of the dashboard.

``AS_OF`` is the reporting time the jobs use unless told otherwise; a
scheduler passes the run's own time instead.
"""

from __future__ import annotations

import datetime as dt

# Reporting time: the trailing 24-hour window ends here (UTC).
AS_OF = dt.datetime(2026, 4, 6)
# Zone in which times, dates and ages are shown.
ZONE = "America/New_York"
# Length of every newest-first list.
RECENT_N = 15
# Events older than this many local calendar days count as old.
OLD_AFTER_DAYS = 3
# The portal app whose clicks are filed under the clicked app, and its page URLs.
PORTAL_APP = "wms-portal"
PORTAL_URL_PATTERN = "wms-portal.example"
# Event times before this are broken and repaired from the payload.
EARLY_CUTOFF = dt.datetime(1970, 1, 1)
# The app shown in single-app views (statistics, filters, navigation).
FOCUS_APP = "pick-path"
