"""One report run: its tables, parameters, roster and calendar.

``ReportContext`` reads the input tables lazily and builds each report
dataset from the operators. Datasets shared by several outputs (weekly car
sums, campaign conditions) are built once per context, so a job that publishes
all datasets plans each shared piece a single time.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import ReportConfig
from fleetpulse.functions.measures import hours
from fleetpulse.operators import activity as A
from fleetpulse.operators import agreement as G
from fleetpulse.operators import base as B
from fleetpulse.operators import campaigns as C
from fleetpulse.operators import peak as P
from fleetpulse.operators.calendar import Calendar, report_calendar
from fleetpulse.operators.common import require_rows
from fleetpulse.operators.roster import roster_fleets
from fleetpulse.sources.tables import Tables


def config_for(as_of: dt.date | str | None = None, **overrides) -> ReportConfig:
    cfg = ReportConfig(**overrides)
    return cfg.with_as_of(as_of) if as_of is not None else cfg


class ReportContext:
    """Tables and shared datasets of one report run.

    With ``base`` (see ``operators.base``) the activity datasets are read from its sums,
    and neither activity table is scanned.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: ReportConfig | None = None, tables: Tables | None = None, base: DataFrame | None = None):
        self.spark = spark
        self.cfg = cfg or ReportConfig()
        self.t = tables or Tables(spark, data_dir)
        self.base = base

    # --- roster and calendar -------------------------------------------------

    @cached_property
    def fleets_resolved(self) -> DataFrame:
        return roster_fleets(self.t.roster_raw, self.cfg.group_label, self.cfg.name_prefix)

    @property
    def fleets(self) -> DataFrame:
        """Resolved roster used as the join side of the roster semi joins.

        It carries no broadcast hint: Spark broadcasts it because its size
        estimate (and, under adaptive execution, its measured size) is below
        the broadcast threshold, and falls back to a shuffle join otherwise.
        """
        return self.fleets_resolved

    @cached_property
    def calendar(self) -> Calendar:
        return report_calendar(self.spark, self.cfg)

    @property
    def bounds(self) -> tuple[dt.date, dt.date]:
        return self.cfg.scan_bounds()

    def require_roster_and_weeks(self) -> None:
        """A report needs at least one fleet and one closed week."""
        require_rows(self.fleets_resolved, "the roster has no qualifying fleet")
        require_rows(self.calendar.months, "the calendar has no closed week")

    # --- activity ------------------------------------------------------------

    @cached_property
    def base_sums(self) -> B.BaseSums | None:
        return B.BaseSums(self.base, self.fleets) if self.base is not None else None

    @cached_property
    def car_company_weeks(self) -> DataFrame:
        if self.base_sums:
            return self.base_sums.car_weeks()
        return A.car_company_weeks(self.t.activity, self.fleets, self.bounds)

    def car_week_activity(self) -> DataFrame:
        return A.car_week_figures(self.car_company_weeks, self.t.car, self.calendar.report_weeks)

    @cached_property
    def peak_weeks(self) -> DataFrame:
        if self.base_sums:
            return self.base_sums.car_peak_weeks()
        return P.car_weeks_peak_minutes(self.t.activity_hourly, self.fleets, self.bounds, self.cfg.peak_schedule)

    def car_week_peak(self) -> DataFrame:
        return P.peak_week_figures(self.peak_weeks, self.calendar.report_weeks)

    def car_month_activity(self) -> DataFrame:
        if self.base_sums:
            return A.car_month_figures(self.base_sums.car_months(), self.t.car, self.calendar.months)
        return A.car_month_activity(self.t.activity, self.t.car, self.fleets, self.calendar.months, self.bounds)

    def driver_month_activity(self) -> DataFrame:
        if self.base_sums:
            return A.driver_month_figures(self.base_sums.driver_months(), self.t.driver, self.calendar.months)
        return A.driver_month_activity(self.t.activity, self.t.driver, self.fleets, self.calendar.months, self.bounds)

    def driver_month_peak(self) -> DataFrame:
        if self.base_sums:
            return P.peak_month_figures(self.base_sums.driver_peak_months(), self.calendar.months)
        return P.driver_month_peak(
            self.t.activity_hourly, self.fleets, self.calendar.months, self.bounds, self.cfg.peak_schedule
        )

    def previous_month_totals(self) -> DataFrame:
        if self.base_sums:
            return A.month_totals(self.base_sums.months_by_car(), self.calendar.months)
        return A.previous_month_totals(self.t.activity, self.fleets, self.calendar.months, self.bounds)

    # --- campaigns -----------------------------------------------------------

    @cached_property
    def branding_campaigns(self) -> DataFrame:
        return C.branding_campaigns(self.t.campaign, self.cfg.campaign_text)

    @cached_property
    def branding_enrollments(self) -> DataFrame:
        return C.branding_enrollments(
            self.t.enrollment,
            self.branding_campaigns,
            self.t.car,
            self.fleets,
            self.calendar.enrollment_days,
            self.bounds,
            self.cfg.campaign_text,
        )

    @property
    def bonus_condition(self) -> DataFrame:
        return self.t.bonus_condition

    @cached_property
    def calculation_figures(self) -> DataFrame:
        """The figures in each calculation's JSON state. A job that has them stored sets this, and no state is read again."""
        return C.calculation_figures(self.t.calculation)

    @property
    def calculated_figures(self) -> DataFrame:
        return C.enrolled_figures(self.branding_enrollments, self.calculation_figures, self.t.bonus, self.bonus_condition, self.cfg.time_zone)

    @cached_property
    def campaign_conditions(self) -> DataFrame:
        return C.collapsed_conditions(self.calculated_figures, self.t.car)

    def campaign_car_week(self) -> DataFrame:
        return C.campaign_car_week(self.campaign_conditions, self.t.car)

    # --- agreement -----------------------------------------------------------

    def closed_keys(self) -> DataFrame:
        return F.broadcast(self.calendar.closed_weeks.select("ym", "wk"))

    def sourced_metrics(self) -> DataFrame:
        closed = self.closed_keys()
        activity_weeks = G.merge_car_companies(self.car_company_weeks, self.calendar.closed_weeks)
        peak_weeks = (
            self.peak_weeks.join(closed, "wk")
            .select("ym", "id", "wk", hours(F.col("peak_min")).alias("peak"))
        )
        campaign_weeks = self.campaign_car_week().join(closed, ["ym", "wk"], "left_semi")
        return G.sourced_metrics(activity_weeks, peak_weeks, campaign_weeks)

    def official_metrics(self) -> DataFrame:
        return G.official_metrics(self.sourced_metrics())

    def agreement_scorecard(self) -> DataFrame:
        return G.agreement_scorecard(self.official_metrics(), self.cfg.tiers, self.cfg.allowed_branding_pct)

    def fleet_week_bonus(self) -> DataFrame:
        return G.fleet_week_bonus(self.agreement_scorecard())

    # --- published datasets --------------------------------------------------

    def datasets(self) -> dict[str, DataFrame]:
        """The published datasets by their short names."""
        fleets = self.fleets_resolved
        return {
            "fleets": fleets,
            "cw": self.car_week_activity(),
            "pk": self.car_week_peak(),
            "camp": self.campaign_car_week(),
            "cm": self.car_month_activity(),
            "dm": self.driver_month_activity(),
            "dp": self.driver_month_peak(),
            "pa": self.previous_month_totals(),
        }
