"""Peak-hour datasets from hourly activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import PEAK_SCHEDULE
from fleetpulse.functions.dates import month_start, week_start
from fleetpulse.functions.measures import hours, online_minutes
from fleetpulse.functions.peak import is_peak
from fleetpulse.operators.roster import in_roster


def peak_hour_flags(hourly: DataFrame, schedule=PEAK_SCHEDULE) -> DataFrame:
    """Each hourly row with its online minutes and whether its hour is peak."""
    return hourly.select(
        "driver_id",
        "driver_car_id",
        "company_id",
        "created_hour_local",
        online_minutes().alias("online"),
        is_peak(F.col("created_hour_local"), schedule).alias("is_peak"),
    )


def peak_minutes() -> F.Column:
    """Online minutes of a peak-hour row, 0 off peak (NULL minutes stay NULL)."""
    return F.when(F.col("is_peak"), F.col("online")).otherwise(F.lit(0))


def hours_between(hourly: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Hourly rows from ``lo`` 00:00 up to, not including, the day after ``hi``."""
    ts = F.col("created_hour_local")
    return hourly.filter((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi + dt.timedelta(days=1)).cast("timestamp_ntz")))


def rostered_hours(hourly: DataFrame, fleets: DataFrame, lo: dt.date, hi: dt.date, with_car: bool, schedule) -> DataFrame:
    """Rostered hourly rows dated ``lo..hi``, with their peak flag."""
    facts = hours_between(hourly, lo, hi)
    if with_car:
        facts = facts.filter(F.col("driver_car_id") > 0)
    return peak_hour_flags(in_roster(facts, fleets), schedule)


def car_weeks_peak_minutes(hourly: DataFrame, fleets: DataFrame, bounds, schedule=PEAK_SCHEDULE) -> DataFrame:
    """Unrounded peak minutes per ``id, wk`` over rostered rows with a car."""
    facts = rostered_hours(hourly, fleets, *bounds, with_car=True, schedule=schedule)
    return facts.groupBy(
        F.col("driver_car_id").alias("id"), week_start(F.col("created_hour_local")).alias("wk")
    ).agg(F.sum(peak_minutes()).alias("peak_min"))


def peak_week_figures(weekly: DataFrame, report_weeks: DataFrame) -> DataFrame:
    """Peak online hours per car and week, for each month's closed and look-back weeks, from minutes per ``id, wk``."""
    return weekly.join(F.broadcast(report_weeks.select("ym", "wk")), "wk").select(
        "ym", "id", "wk", hours(F.col("peak_min")).alias("peak")
    )


def driver_month_peak(hourly: DataFrame, fleets: DataFrame, months: DataFrame, bounds, schedule=PEAK_SCHEDULE) -> DataFrame:
    """Calendar-month peak online hours per driver, including driving without a car."""
    facts = rostered_hours(hourly, fleets, *bounds, with_car=False, schedule=schedule)
    monthly = facts.groupBy(
        F.col("driver_id").alias("id"), month_start(F.col("created_hour_local").cast("date")).alias("month_s")
    ).agg(F.sum(peak_minutes()).alias("peak_min"))
    return peak_month_figures(monthly, months)


def peak_month_figures(monthly: DataFrame, months: DataFrame) -> DataFrame:
    """``driver_month_peak`` from unrounded peak minutes per ``id, month_s``."""
    return monthly.join(F.broadcast(months.select("ym", "month_s")), "month_s").select(
        "ym", "id", hours(F.col("peak_min")).alias("peak")
    )
