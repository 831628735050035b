"""Jobs around settled bonuses and the history of weekly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.dates import week_start
from fleetpulse.operators import campaigns as C
from fleetpulse.operators import settlement as B
from fleetpulse.operators.base import report_base
from fleetpulse.operators.billing import billing_by_hour
from fleetpulse.operators.history import car_week_history as versions
from fleetpulse.plans.context import ReportContext, config_for
from fleetpulse.session import stored


def fleet_bonus_corrections(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What each fleet's closed week earned on the data known at settlement, what it earns now, and the difference.

    Activity and calculations are read once, into sums and figures that say whether they
    were known at settlement; both scorecards are built from these.
    """
    ctx = ReportContext(spark, data_dir, config_for(as_of))

    def marked(rows: DataFrame, date: str) -> DataFrame:
        return rows.withColumn("known", B.known_at_settlement(F.col("loaded_at"), week_start(F.col(date))))

    base = stored(report_base(marked(ctx.t.activity, "created_date_local"), marked(ctx.t.activity_hourly, "created_hour_local"), by=("known",)), "corrections")
    known = B.known_at_settlement(F.col("calculated_at"), F.col("wk"))
    figures = stored(ctx.calculated_figures.withColumn("known", known), "corrections")

    def scorecard(condition: str) -> DataFrame:
        side = ReportContext(spark, data_dir, ctx.cfg, ctx.t, base.filter(condition))
        side.campaign_conditions = C.collapsed_conditions(figures.filter(condition), ctx.t.car)
        return side.agreement_scorecard()

    return B.bonus_corrections(scorecard("known"), scorecard("true"))


def payout_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payout with the first reason why it doesn't count towards branding amounts, or how often it does."""
    ctx = ReportContext(spark, data_dir)
    enrollments = C.branding_car_enrollments(ctx.t.enrollment, ctx.branding_campaigns, ctx.t.car, ctx.fleets)
    return B.payout_trace(ctx.t.bonus, ctx.t.calculation, enrollments, ctx.cfg.time_zone)


def agreement_threshold_grid(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Car-weeks that would qualify, and their cost, at all hour thresholds from 0 to 60."""
    return B.threshold_grid(ReportContext(spark, data_dir, config_for(as_of)).agreement_scorecard())


def car_week_official_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The figures that the scorecard tiers, each with the source it came from."""
    return ReportContext(spark, data_dir, config_for(as_of)).sourced_metrics()


def car_week_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each rostered car's weekly figures with its validity dates."""
    ctx = ReportContext(spark, data_dir)
    return versions(ctx.t.activity, ctx.fleets)


def billing_by_hour_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rostered fleet's billings by weekday and hour, estimated from minutes on an order."""
    ctx = ReportContext(spark, data_dir)
    return billing_by_hour(ctx.t.activity, ctx.t.activity_hourly, ctx.fleets, ctx.cfg.peak_schedule)
