"""Analytic and audit jobs over a folder of input tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.measures import hours
from fleetpulse.operators import agreement as G
from fleetpulse.operators import analytics as X
from fleetpulse.operators import peak as P
from fleetpulse.operators import quality as Q
from fleetpulse.operators.campaigns import branding_campaigns
from fleetpulse.plans.context import ReportContext, config_for
from fleetpulse.session import stored
from fleetpulse.sources.tables import Tables


def _ctx(spark: SparkSession, data_dir: str, as_of=None) -> ReportContext:
    return ReportContext(spark, data_dir, config_for(as_of))


def car_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of each rostered car's online hours and billings."""
    ctx = _ctx(spark, data_dir)
    return X.car_week_trend(ctx.t.activity, ctx.fleets)


def fleet_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and week: cars, drivers, hours, peak hours, billings, rides, cancellations."""
    ctx = _ctx(spark, data_dir)
    return X.fleet_week_summary(ctx.t.activity, ctx.t.activity_hourly, ctx.fleets, ctx.cfg.peak_schedule)


def branding_validity_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Car-weeks whose summed branding percentage is not allowed, with their conditions."""
    ctx = _ctx(spark, data_dir, as_of)
    return X.branding_validity_report(ctx.campaign_car_week(), ctx.campaign_conditions, ctx.cfg.allowed_branding_pct)


def fleet_top_cars_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The ten cars with the highest month billings per fleet."""
    return X.fleet_top_cars_month(_ctx(spark, data_dir, as_of).car_month_activity())


def fleet_top_drivers_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The ten drivers with the highest month billings per fleet."""
    return X.fleet_top_drivers_month(_ctx(spark, data_dir, as_of).driver_month_activity())


def peak_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online minutes per fleet, weekday and hour."""
    ctx = _ctx(spark, data_dir)
    return X.peak_hour_heatmap(ctx.t.activity_hourly, ctx.fleets, ctx.cfg.peak_schedule)


def peak_schedule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much online time the best 84 weekday-hours would capture, against the schedule."""
    ctx = _ctx(spark, data_dir)
    heat = X.peak_hour_heatmap(ctx.t.activity_hourly, ctx.fleets, ctx.cfg.peak_schedule)
    return X.peak_schedule_fit(heat, ctx.fleets, ctx.cfg.peak_schedule)


def driver_car_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars shared by several drivers and drivers of several cars, per week."""
    return X.driver_car_sharing(Tables(spark, data_dir).activity)


def fleet_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet's share of the month's rostered billings, minutes and rides."""
    ctx = _ctx(spark, data_dir)
    return X.fleet_month_share(ctx.t.activity, ctx.fleets)


def driver_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations by kind relative to accepts, per driver and month."""
    ctx = _ctx(spark, data_dir)
    return X.driver_cancellation_rates(ctx.t.activity, ctx.fleets)


def fleet_week_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Closed-week totals at fleet-week, fleet, week and overall level."""
    ctx = _ctx(spark, data_dir, as_of)
    return X.fleet_week_rollup(ctx.car_week_activity(), ctx.calendar.closed_weeks)


def fleet_gmv_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car-weeks whose billings lie far from their fleet-week mean."""
    ctx = _ctx(spark, data_dir)
    return X.fleet_gmv_anomalies(ctx.t.activity, ctx.fleets)


def car_tier_streaks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Runs of consecutive closed weeks with the same agreement tier."""
    return X.car_tier_streaks(_ctx(spark, data_dir, as_of).agreement_scorecard())


def campaign_vs_activity_gap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Official campaign figures against activity figures per car and closed week."""
    ctx = _ctx(spark, data_dir, as_of)
    closed = ctx.closed_keys()
    activity_weeks = G.merge_car_companies(ctx.car_company_weeks, ctx.calendar.closed_weeks)
    peak_weeks = (
        P.car_weeks_peak_minutes(ctx.t.activity_hourly, ctx.fleets, ctx.bounds, ctx.cfg.peak_schedule)
        .join(closed, "wk")
        .select("ym", "id", "wk", hours(F.col("peak_min")).alias("peak"))
    )
    camp = ctx.campaign_car_week().join(closed, ["ym", "wk"], "left_semi")
    return X.campaign_vs_activity_gap(camp, activity_weeks, peak_weeks)


def calculation_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent calculation of each enrollment and condition, with its figures."""
    from fleetpulse.operators.campaigns import STATE_FIELDS
    from fleetpulse.functions import jsonfields as J

    calc = Tables(spark, data_dir).calculation
    latest = calc.groupBy("period_enrollment_id", "condition_id").agg(
        F.max_by(F.struct("id", "calculated_at", "bonus_id", "calculation_state"), F.struct("calculated_at", "id")).alias("r"),
        F.count("*").alias("calcs"),
    ).select("period_enrollment_id", "condition_id", "r.*", "calcs")
    latest = latest.withColumn("c_gmv", J.trip_price_total(F.col("calculation_state")))
    keep = ["period_enrollment_id", "condition_id", "id", "calculated_at", "bonus_id", "c_gmv", "calcs"]
    out = J.with_top_level_numbers(latest, "calculation_state", STATE_FIELDS, keep=keep)
    return out.select(
        "period_enrollment_id", "condition_id", "id", "calculated_at", "bonus_id", "c_oh", "c_ph", "c_ar", "c_gmv", "calcs"
    )


def unknown_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars driving for rostered fleets but missing from the car dimension."""
    ctx = _ctx(spark, data_dir)
    return Q.unknown_cars(ctx.t.activity, ctx.t.car, ctx.fleets)


def unknown_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver-fleet pairs of rostered activity missing from the driver dimension."""
    ctx = _ctx(spark, data_dir)
    return Q.unknown_drivers(ctx.t.activity, ctx.t.driver, ctx.fleets)


def car_fleet_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars active under two or more fleets in one week."""
    t = Tables(spark, data_dir)
    return Q.car_fleet_moves(t.activity, t.car)


def enrollment_start_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments whose start or target type keeps them out of the weekly report."""
    t = Tables(spark, data_dir)
    return Q.enrollment_start_audit(t.enrollment, t.campaign, t.car)


def calculation_json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculation states that are missing, empty, invalid or oddly written."""
    return Q.calculation_json_audit(Tables(spark, data_dir).calculation)


def bonus_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referenced payouts summarised by state, including missing ones."""
    t = Tables(spark, data_dir)
    return Q.bonus_state_audit(t.calculation, t.bonus)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after its date each activity row landed."""
    return Q.late_arrival_profile(Tables(spark, data_dir).activity)


def daily_hourly_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver-car-fleet-weeks whose daily and hourly minutes disagree."""
    t = Tables(spark, data_dir)
    return Q.daily_hourly_reconcile(t.activity, t.activity_hourly)


def campaign_calculation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculated, uncalculated and paid branding enrollments per campaign and period."""
    ctx = _ctx(spark, data_dir)
    return Q.campaign_calculation_backlog(
        ctx.t.enrollment, branding_campaigns(ctx.t.campaign, ctx.cfg.campaign_text), ctx.t.calculation, ctx.t.bonus, ctx.cfg.time_zone
    )




def distinct_drivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers and cars per rostered fleet and month."""
    ctx = _ctx(spark, data_dir)
    return X.distinct_drivers_approx(ctx.t.activity, ctx.fleets)


def car_week_gmv_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of car-week billings and online minutes."""
    ctx = _ctx(spark, data_dir)
    return X.car_week_gmv_quantiles_approx(ctx.t.activity, ctx.fleets)


def heavy_driver_months_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with at least half a percent of a month's rostered rides."""
    ctx = _ctx(spark, data_dir)
    return X.heavy_driver_months(ctx.t.activity, ctx.fleets)


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts of consecutive online hours per driver."""
    return X.driver_shifts(Tables(spark, data_dir).activity_hourly)


def driver_car_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks of drivers and cars linked by shared driving."""
    from fleetpulse.operators.graph import driver_car_components as components

    return components(Tables(spark, data_dir).activity)


def fleet_gmv_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Billings forecast for each rostered fleet's next four weeks."""
    from fleetpulse.operators.models import fleet_gmv_forecast as forecast

    ctx = _ctx(spark, data_dir, as_of)
    return forecast(ctx.t.activity, ctx.fleets, ctx.cfg.latest_closed_monday())


def car_churn_model(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Churn probability of each car active in the latest closed week."""
    from fleetpulse.functions.peak import is_peak
    from fleetpulse.operators import models as M

    ctx = _ctx(spark, data_dir, as_of)
    feats = M.car_week_features(ctx.t.activity, ctx.t.activity_hourly, ctx.fleets, lambda ts: is_peak(ts, ctx.cfg.peak_schedule))
    return M.car_churn_model(stored(feats, "car_churn_model"), ctx.cfg.latest_closed_monday())


def next_week_tier_model(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Predicted agreement tier of each car for the coming week."""
    from fleetpulse.operators import models as M

    ctx = _ctx(spark, data_dir, as_of)
    return M.next_week_tier_model(stored(ctx.agreement_scorecard(), "next_week_tier_model"), ctx.cfg.latest_closed_monday())
