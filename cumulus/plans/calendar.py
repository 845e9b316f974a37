"""Default dates of the web-activity jobs.

The web hit log covers one quarter; daily jobs run "as of" its last day and
backfills cover the whole quarter. Every job takes these as parameters, so
a scheduler passes the real run date instead.
"""

from __future__ import annotations

import datetime as dt

# First and last calendar day of the web hit log.
SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2023, 3, 31)


def days(first: dt.date, last: dt.date) -> list[dt.date]:
    """Calendar days ``first..last`` inclusive."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
