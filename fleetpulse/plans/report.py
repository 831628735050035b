"""Report datasets as jobs over a folder of input tables.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns
a lazy DataFrame with the documented columns. ``as_of`` defaults to the
configured report date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import ReportConfig
from fleetpulse.functions.dates import utc_to_local
from fleetpulse.operators import activity as A
from fleetpulse.operators import campaigns as C
from fleetpulse.operators import peak as P
from fleetpulse.operators.calendar import calendars_by_run_date, latest_closed_week
from fleetpulse.operators.common import require_rows
from fleetpulse.plans.context import ReportContext, config_for
from fleetpulse.sources.tables import Tables, read_table


def _ctx(spark: SparkSession, data_dir: str, as_of=None) -> ReportContext:
    return ReportContext(spark, data_dir, config_for(as_of))


def fleet_roster_load(spark: SparkSession, data_dir: str, label: str = "GROUPA") -> DataFrame:
    """Reported fleets with display names; fails when no fleet qualifies."""
    ctx = ReportContext(spark, data_dir, config_for(group_label=label))
    require_rows(ctx.fleets_resolved, "the roster has no qualifying fleet")
    return ctx.fleets_resolved


def car_week_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Weekly hours, billings, rides, accepts and cancellations per car and fleet."""
    return _ctx(spark, data_dir, as_of).car_week_activity()


def car_week_peak(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Peak online hours per car and week."""
    return _ctx(spark, data_dir, as_of).car_week_peak()


def car_month_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Calendar-month hours, billings and rides per car and fleet."""
    return _ctx(spark, data_dir, as_of).car_month_activity()


def driver_month_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Calendar-month figures per driver, including driving without a car."""
    return _ctx(spark, data_dir, as_of).driver_month_activity()


def driver_month_peak(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Calendar-month peak online hours per driver."""
    return _ctx(spark, data_dir, as_of).driver_month_peak()


def previous_month_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fleet-wide totals of each reporting month's previous month."""
    return _ctx(spark, data_dir, as_of).previous_month_totals()


def branding_enrollments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Branding-campaign car enrollments of rostered cars, per reporting month."""
    return _ctx(spark, data_dir, as_of).branding_enrollments.select("ym", "id", "target_id", "campaign_id", "start")


def campaign_conditions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Repeated calculations collapsed per car, period date and condition."""
    return _ctx(spark, data_dir, as_of).campaign_conditions


def campaign_car_week(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Branding campaign figures per car and period."""
    return _ctx(spark, data_dir, as_of).campaign_car_week()


def agreement_scorecard(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Official figures, tier, branding check and fleet bonus per car and closed week."""
    return _ctx(spark, data_dir, as_of).agreement_scorecard()


def fleet_week_bonus(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cars by tier, bonus and branding per fleet and closed week."""
    return _ctx(spark, data_dir, as_of).fleet_week_bonus()


def campaign_metrics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official hours, peak hours and acceptance rate of each calculation."""
    return C.campaign_metrics(Tables(spark, data_dir).calculation)


def trip_price_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every trip price written in each calculation's state text."""
    return C.trip_price_totals(Tables(spark, data_dir).calculation)


def payable_bonus_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout amount and branding percentage of each calculation, when payable."""
    ctx = ReportContext(spark, data_dir)
    return C.payable_bonus_amounts(ctx.t.calculation, ctx.t.bonus, ctx.bonus_condition)


def peak_hour_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly row with its online minutes and peak flag."""
    return P.peak_hour_flags(Tables(spark, data_dir).activity_hourly)


def enrollment_local_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local period start and campaign week date of each enrollment."""
    return C.enrollment_local_week(Tables(spark, data_dir).enrollment)


def driver_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per driver row."""
    return A.driver_names(Tables(spark, data_dir).driver)


def active_cars_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rostered cars, and those that finished a ride, per fleet and month."""
    ctx = ReportContext(spark, data_dir)
    return A.active_cars_month(ctx.t.activity, ctx.fleets)


def roster_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rostered activity rows with fleet name and car plate."""
    ctx = ReportContext(spark, data_dir)
    return A.roster_fleet_activity(ctx.t.activity, ctx.t.car, ctx.fleets)


def freshness_gate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Whether the latest closed week has both activity and campaign rows.

    One row: ``ym, wk, ok_activity, ok_campaign, ready``. Not ready is a
    normal result; an empty roster or calendar is an error.
    """
    ctx = _ctx(spark, data_dir, as_of)
    ctx.require_roster_and_weeks()
    return readiness(ctx)


def readiness(ctx: ReportContext) -> DataFrame:
    """The freshness gate. It reads the latest closed week alone and stops at the first row of each kind.

    A car's campaign figures exist for a week as soon as one of its branding enrollments
    that start on that Monday has a calculation, whatever its state says.
    """
    last = F.broadcast(latest_closed_week(ctx.calendar.closed_weeks))
    monday = ctx.cfg.latest_closed_monday()
    if ctx.base_sums:
        driven = ctx.base_sums.daily.filter((F.col("wk") == F.lit(monday)) & (F.col("driver_car_id") > 0))
    else:
        driven = A.rostered_activity(ctx.t.activity, ctx.fleets, monday, monday + dt.timedelta(days=6), with_car=True)
    started = utc_to_local(F.col("start"), ctx.cfg.time_zone).cast("date") == F.lit(monday)
    calculated = ctx.branding_enrollments.filter(started).join(ctx.t.calculation.select("period_enrollment_id"), F.col("id") == F.col("period_enrollment_id"), "left_semi")
    return last.select("ym", "wk", driven.exists().alias("ok_activity"), calculated.exists().alias("ok_campaign")).withColumn(
        "ready", F.col("ok_activity") & F.col("ok_campaign")
    )


def report_coverage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per reporting month: fleets, closed weeks and rows of each dataset."""
    ctx = _ctx(spark, data_dir, as_of)
    ctx.require_roster_and_weeks()
    n_fleets = ctx.fleets_resolved.select(F.count("*")).scalar()
    out = ctx.calendar.months.select("ym", n_fleets.alias("n_fleets"), F.col("n_weeks").cast("long").alias("n_weeks"))
    counts = {
        "n_cw": ctx.car_week_activity(),
        "n_pk": ctx.car_week_peak(),
        "n_camp": ctx.campaign_car_week(),
        "n_cm": ctx.car_month_activity(),
        "n_dm": ctx.driver_month_activity(),
        "n_dp": ctx.driver_month_peak(),
    }
    for name, df in counts.items():
        out = out.join(df.groupBy("ym").agg(F.count("*").alias(name)), "ym", "left")
    return out.select(
        "ym",
        "n_fleets",
        "n_weeks",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting calendar as each day's run sees it; a run takes place on every local date on which activity landed."""
    cfg = ReportConfig()
    landed = F.convert_timezone(F.current_timezone(), F.lit(cfg.time_zone), F.col("loaded_at").cast("timestamp_ntz"))
    run_dates = read_table(spark, data_dir, "activity").select(landed.cast("date").alias("as_of")).distinct()
    return calendars_by_run_date(run_dates, cfg.first_month)
