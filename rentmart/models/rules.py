"""Business rules shared across models and reports."""

from datetime import datetime, timedelta
from decimal import Decimal

# Models never read the system clock. Jobs use this default when no run time is passed.
DEFAULT_RUN_TIME = datetime(2025, 4, 1)
RUN_INTERVAL = timedelta(days=1)
NEXT_RUN_TIME = DEFAULT_RUN_TIME + RUN_INTERVAL

HOME_CURRENCY = "BRL"

# Only bookings with these statuses count towards revenue.
IS_GROSS_BOOKING = "booking_status IN ('confirmed', 'completed')"

# Bookings above this amount, in their own currency, are high-value. A load with too many of them is quarantined.
HIGH_VALUE_AMOUNT = 15_000
QUARANTINE_THRESHOLD = Decimal("0.02")

MIN_COMMISSION = Decimal("0.05")
MAX_COMMISSION = Decimal("0.30")

# Searches are treated as bot traffic when a session reaches the threshold within this window.
BURST_WINDOW = timedelta(minutes=5)
BURST_SEARCH_THRESHOLD = 50

# Sessions still open after this timeout are force-closed.
MAX_SESSION_MINUTES = 1440
SESSION_STATE = (
    "if(tsp_ended IS NOT NULL, 'ended', if(tsp_ended_final IS NULL, 'open', 'forced'))"
)

# An inactivity gap longer than this ends a visit.
VISIT_GAP = timedelta(minutes=30)
