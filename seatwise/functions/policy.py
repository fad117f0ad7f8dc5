"""Business rules of the training company, as constants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Hours at which a one-hour teaching slot may start.
TEACHING_SLOTS = (9, 10, 11, 14, 15, 16, 17)
# Teaching happens wholly inside one of these blocks (start hour, end hour).
TEACHING_BLOCKS = ((9, 12), (14, 18))
# Monday (0) to Friday (4) are teaching days.
TEACHING_WEEKDAYS = (0, 1, 2, 3, 4)
# Rest an instructor needs between two sessions, in hours.
BREAK_HOURS = 1
# Most hours a part-time (hourly) instructor may teach in a calendar month.
PART_TIME_MONTHLY_CAP = 30
# A cancellation at least this many days before the session earns a refund
# (card bookings) or a returned credit (package bookings).
NOTICE_DAYS = 7
REFUND_RATE = Decimal("0.9")
# A customer with no booking in this many months counts as inactive.
INACTIVITY_MONTHS = 6
# How many of the latest bookings define a customer's interests.
INTEREST_BOOKINGS = 3
# Least number of offerings, across all years, for a course to be "popular".
MIN_POPULAR_OFFERINGS = 3
# Default size of the best-seller list and of the monthly summary.
TOP_PACKAGES = 5
SUMMARY_MONTHS = 12

# Reporting dates used when a caller names none: the middle of 2021, inside
# the span the company's data covers, and the month end for payroll.
DEFAULT_AS_OF = dt.date(2021, 6, 15)
DEFAULT_PAY_DATE = dt.date(2021, 6, 30)
DEFAULT_AS_OF_TIME = dt.datetime(2021, 6, 15, 12, 0, 0)

# payment_method codes of a booking.
PAY_BY_CARD = 0
PAY_BY_PACKAGE = 1
