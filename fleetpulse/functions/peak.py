"""Peak-hour test against the agreement's weekly schedule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.config import PEAK_SCHEDULE


def is_peak(ts: Column, schedule: Mapping[int, tuple[tuple[int, int], ...]] = PEAK_SCHEDULE) -> Column:
    """True when the local weekday and hour of ``ts`` fall in the schedule.

    Hours are inclusive ranges of the hour's start, so ``(7, 9)`` covers
    07:00-09:59. The expression is plain column logic and stays inside
    whole-stage code generation.
    """
    dow = F.dayofweek(ts)
    hour = F.hour(ts)
    # Days with the same hour ranges share one disjunct.
    by_ranges: dict[tuple[tuple[int, int], ...], list[int]] = {}
    for day in sorted(schedule):
        by_ranges.setdefault(tuple(schedule[day]), []).append(day)
    cond = F.lit(False)
    for ranges, days in by_ranges.items():
        in_hours = F.lit(False)
        for lo, hi in ranges:
            in_hours = in_hours | hour.between(lo, hi)
        cond = cond | (dow.isin(days) & in_hours)
    return cond


def peak_cells(schedule: Mapping[int, tuple[tuple[int, int], ...]] = PEAK_SCHEDULE) -> list[tuple[int, int]]:
    """The schedule as (dayofweek, hour) cells."""
    return [(d, h) for d, ranges in sorted(schedule.items()) for lo, hi in ranges for h in range(lo, hi + 1)]
