"""The standard run configuration shared by the ready-made jobs.

A run is evaluated as of a fixed business time so that its output is
reproducible; the report periods and search parameters are the day's
standard selections.
"""

from __future__ import annotations

import datetime as dt

# Business time of a run ("now"), and its day.
RUN_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)
RUN_DAY = RUN_TIME.date()

# Shipments finished before this time go to the archive.
ARCHIVE_BEFORE = dt.datetime(2026, 4, 1)

# Monthly report period: March 2026, the end bound being midnight of 1 April.
MONTH_START = "2026-03-01 00:00:00"
MONTH_END = "2026-04-01 00:00:00"
# Follow-up period of line creation.
FOLLOW_UP_START = "2026-03-01 00:00:00"
FOLLOW_UP_END = "2026-03-31 00:00:00"
# Line listing period and filters.
LISTING_START = "2026-02-01 00:00:00"
LISTING_END = "2026-05-01 00:00:00"
LISTING_OPERATOR = "3"
# Deleted label listing: user, period.
LOG_LISTING_USER = 7
LOG_LISTING_START = "2026-01-01 00:00:00"
LOG_LISTING_END = "2026-12-31 00:00:00"
# Document period filters: a document number range (compared as text) and a receipt-date range.
GRN_FROM, GRN_TO = "5000100000", "5000300000"
GRN3_FROM, GRN3_TO = "2026-02-01", "2026-02-28"
# Searches.
SEARCH_PN = "4471-0093-A2"
SEARCH_BIN = "A-0"
BIN_FROM = "D"
BIN_PATTERN = "B-1*-02"
MOVEMENT_BIN = "B-1"
MOVEMENT_CONFIRM = "S"
MOVEMENT_START = "2026-02-01 00:00:00"
MOVEMENT_END = "2026-03-01 00:00:00"
