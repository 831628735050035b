"""Report parameters.

Everything the weekly report hard-codes lives here, so that a run is fully
described by one ``ReportConfig`` value and tests never read the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from zoneinfo import ZoneInfo

# Peak schedule of the branding agreement: Spark ``dayofweek`` values
# (1 = Sunday .. 7 = Saturday) mapped to inclusive local hour ranges.
# Mon-Wed 7-9 and 17-19; Thu 7-9 and 17-23; Fri 0-1, 7-9 and 13-23;
# Sat and Sun 0-6 and 11-23. It covers 84 of the 168 weekly hours.
PEAK_SCHEDULE: dict[int, tuple[tuple[int, int], ...]] = {
    1: ((0, 6), (11, 23)),
    2: ((7, 9), (17, 19)),
    3: ((7, 9), (17, 19)),
    4: ((7, 9), (17, 19)),
    5: ((7, 9), (17, 23)),
    6: ((0, 1), (7, 9), (13, 23)),
    7: ((0, 6), (11, 23)),
}

# Leading roster-name prefix removed before display, matched case-insensitively.
FLEET_NAME_PREFIX = r"(OLD\s+\+?)?Madrid\s*Fleet\s*"

# Spanish month abbreviations used in week labels, January first.
MONTH_ABBREVIATIONS = ("ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC")

# Payout states that are never paid out; a missing (NULL) state is payable.
UNPAID_BONUS_STATES = ("cancelled", "failed")

# Branding percentages the agreement accepts.
ALLOWED_BRANDING_PCT = (0.0, 6.0, 8.0)


@dataclass(frozen=True)
class Tier:
    """One agreement tier: inclusive minimum figures and the bonus rate."""

    name: str
    min_oh: float
    min_ph: float
    min_ar: float
    rate: str  # decimal text, so the bonus is computed exactly


# Agreement tiers, highest first: N2 needs 35 OH, 25 PH, 85 AR and pays 15 %;
# N1 needs 25 OH, 15 PH, 85 AR and pays 12 %.
AGREEMENT_TIERS = (
    Tier("N2", 35.0, 25.0, 85.0, "0.15"),
    Tier("N1", 25.0, 15.0, 85.0, "0.12"),
)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run."""

    as_of: dt.date = dt.date(2026, 11, 11)
    first_month: str = "2026-06"
    group_label: str = "GROUPA"
    time_zone: str = "Europe/Madrid"
    campaign_text: str = "CarBranding"
    name_prefix: str = FLEET_NAME_PREFIX
    peak_schedule: dict[int, tuple[tuple[int, int], ...]] = field(default_factory=lambda: dict(PEAK_SCHEDULE))
    unpaid_states: tuple[str, ...] = UNPAID_BONUS_STATES
    allowed_branding_pct: tuple[float, ...] = ALLOWED_BRANDING_PCT
    tiers: tuple[Tier, ...] = AGREEMENT_TIERS

    def at(self, started: dt.datetime) -> "ReportConfig":
        """For scheduled runs: the report date is the date of the run's start in ``time_zone``."""
        return replace(self, as_of=started.astimezone(ZoneInfo(self.time_zone)).date())

    def with_as_of(self, as_of: dt.date | str) -> "ReportConfig":
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return replace(self, as_of=as_of)

    @property
    def first_month_start(self) -> dt.date:
        y, m = (int(x) for x in self.first_month.split("-"))
        return dt.date(y, m, 1)

    def latest_closed_monday(self) -> dt.date:
        """Monday of the last week whose Sunday is before ``as_of``."""
        last_sunday = self.as_of - dt.timedelta(days=(self.as_of.isoweekday() % 7) or 7)
        return last_sunday - dt.timedelta(days=6)

    def scan_bounds(self) -> tuple[dt.date, dt.date]:
        """Conservative local-date bounds covering every row any month can use.

        The lower bound is the first day of the month before ``first_month``
        (previous-month totals reach back that far, further than the look-back
        week); the upper bound is the last day of ``as_of``'s month, because
        monthly figures include the open week. They are literals, so Parquet
        row-group statistics and date partitions prune the scan; the calendar
        join then applies the exact per-month ranges.
        """
        first = self.first_month_start
        lo = (first.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        lo = min(lo, first - dt.timedelta(days=13))
        nxt = (self.as_of.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        hi = nxt - dt.timedelta(days=1)
        return lo, max(hi, lo)
