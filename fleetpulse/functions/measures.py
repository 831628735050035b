"""Activity measures and the rounding rules of the report.

Minutes are summed as integers and converted to hours once, at the end, so
that weekly and monthly figures are exact sums rounded a single time. Money is
summed as decimals. Rounding is half away from zero (``ROUND``), never banker's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLATION_COUNTERS = (
    "client_cancelled_after_accepted_tries",
    "client_cancelled_after_arrived_tries",
    "client_cancelled_after_pickup_tries",
    "client_noshows_tries",
    "payment_booking_fails_tries",
)


def online_minutes(has_order: str = "has_order", waiting: str = "waiting_orders") -> Column:
    """Minutes on an order plus minutes waiting; NULL when either part is NULL."""
    return F.col(has_order) + F.col(waiting)


def cancellations() -> Column:
    """The five cancellation counters added per row; NULL when any is NULL."""
    total = F.col(CANCELLATION_COUNTERS[0])
    for name in CANCELLATION_COUNTERS[1:]:
        total = total + F.col(name)
    return total


def hours(minutes: Column) -> Column:
    """Summed minutes as hours, rounded half up to one decimal, as a double.

    The division runs in decimal arithmetic, so ties such as 15 minutes
    (0.25 h -> 0.3) round the same on every engine.
    """
    return F.round(minutes.cast("decimal(38,0)") / F.lit(60), 1).cast("double")


def money(amount: Column, precision: int = 28) -> Column:
    """A decimal money sum rounded half up to cents."""
    return F.round(amount, 2).cast(f"decimal({precision},2)")


def round_double(value: Column, scale: int) -> Column:
    """Rounds a double half up at ``scale`` decimals of its shortest decimal form."""
    return F.round(value, scale).cast("double")


def is_positive_car(col: str = "driver_car_id") -> Column:
    """Rows driven with an assigned car (car id 0 or NULL means none)."""
    return F.col(col) > 0
