"""Activity datasets of the report: weekly and monthly car, driver and fleet figures.

Each dataset is computed for all reporting months in one pass: facts are
filtered by literal date bounds (pushed into the Parquet scan), reduced to the
rostered fleets by a broadcast semi join, aggregated once per car (or driver)
and week or month, and only then mapped to reporting months through the
broadcast calendar. The look-back week is therefore duplicated after the
aggregation, on small rows, and the number of scans does not grow with the
number of months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import month_start, week_start
from fleetpulse.functions.measures import cancellations, hours, money, online_minutes
from fleetpulse.functions.text import person_name
from fleetpulse.operators.roster import in_roster

MEASURE_SUMS = ("online_min", "busy_min", "gmv", "rides", "acc", "cxl")


def activity_measures(activity: DataFrame) -> DataFrame:
    """Adds per-row ``online_min``, ``busy_min`` and ``cxl`` (NULL parts stay NULL)."""
    return activity.withColumns(
        {"online_min": online_minutes(), "busy_min": F.col("has_order"), "cxl_row": cancellations()}
    )


def measure_sums() -> list:
    return [
        F.sum("online_min").alias("online_min"),
        F.sum("busy_min").alias("busy_min"),
        F.sum("gmv_eur").alias("gmv"),
        F.sum("finished_rides").alias("rides"),
        F.sum("accepted_orders_tries").alias("acc"),
        F.sum("cxl_row").alias("cxl"),
    ]


def _resum() -> list:
    return [F.sum(c).alias(c) for c in MEASURE_SUMS]


def rostered_activity(activity: DataFrame, fleets: DataFrame, lo: dt.date, hi: dt.date, with_car: bool) -> DataFrame:
    """Activity rows of rostered fleets dated ``lo..hi``, optionally only with a car."""
    facts = activity.filter(F.col("created_date_local").between(F.lit(lo), F.lit(hi)))
    if with_car:
        facts = facts.filter(F.col("driver_car_id") > 0)
    return activity_measures(in_roster(facts, fleets))


def car_company_weeks(activity: DataFrame, fleets: DataFrame, bounds: tuple[dt.date, dt.date]) -> DataFrame:
    """Unrounded sums per ``id, cid, wk`` over rostered rows with a car."""
    facts = rostered_activity(activity, fleets, *bounds, with_car=True)
    return facts.groupBy(
        F.col("driver_car_id").alias("id"),
        F.col("company_id").alias("cid"),
        week_start(F.col("created_date_local")).alias("wk"),
    ).agg(*measure_sums())


def car_plates(car: DataFrame) -> DataFrame:
    return car.select(F.col("id").alias("car_id"), F.col("reg_number").alias("reg"))


def with_plate(df: DataFrame, car: DataFrame) -> DataFrame:
    """Adds the car's plate; unknown cars keep a NULL plate."""
    return df.join(car_plates(car), F.col("id") == F.col("car_id"), "left").drop("car_id")


def car_week_figures(weekly: DataFrame, car: DataFrame, report_weeks: DataFrame) -> DataFrame:
    """Weekly figures per car and fleet for each month's closed and look-back weeks, from sums per ``id, cid, wk``."""
    per_month = weekly.join(F.broadcast(report_weeks.select("ym", "wk")), "wk")
    return with_plate(per_month, car).select(
        "ym",
        "id",
        "cid",
        "wk",
        "reg",
        hours(F.col("online_min")).alias("oh"),
        hours(F.col("busy_min")).alias("busy"),
        money(F.col("gmv")).alias("gmv"),
        "rides",
        "acc",
        "cxl",
    )


def car_month_activity(
    activity: DataFrame, car: DataFrame, fleets: DataFrame, months: DataFrame, bounds: tuple[dt.date, dt.date]
) -> DataFrame:
    """Calendar-month figures per car and fleet, open week included."""
    facts = rostered_activity(activity, fleets, *bounds, with_car=True)
    monthly = facts.groupBy(
        F.col("driver_car_id").alias("id"),
        F.col("company_id").alias("cid"),
        month_start(F.col("created_date_local")).alias("month_s"),
    ).agg(*measure_sums())
    return car_month_figures(monthly, car, months)


def car_month_figures(monthly: DataFrame, car: DataFrame, months: DataFrame) -> DataFrame:
    """``car_month_activity`` from unrounded sums per ``id, cid, month_s``."""
    per_month = monthly.join(F.broadcast(months.select("ym", "month_s")), "month_s")
    return with_plate(per_month, car).select(
        "ym",
        "id",
        "cid",
        "reg",
        hours(F.col("online_min")).alias("oh"),
        hours(F.col("busy_min")).alias("busy"),
        money(F.col("gmv")).alias("gmv"),
        "rides",
    )


def driver_names(driver: DataFrame) -> DataFrame:
    """One name per driver row: ``target_id, company_id, name``."""
    return driver.select(
        "target_id", "company_id", person_name(F.col("first_name"), F.col("last_name"), F.col("display_name")).alias("name")
    )


def driver_month_activity(
    activity: DataFrame, driver: DataFrame, fleets: DataFrame, months: DataFrame, bounds: tuple[dt.date, dt.date]
) -> DataFrame:
    """Calendar-month figures per driver, including driving without a car.

    Sums are first taken per driver, fleet and month, so that each activity
    row counts once; names are then looked up per (driver, fleet) — the
    dimension reduced to one name per pair — and the greatest name and fleet
    are kept per driver.
    """
    facts = rostered_activity(activity, fleets, *bounds, with_car=False)
    partial = facts.groupBy(
        F.col("driver_id").alias("id"),
        F.col("company_id").alias("cid"),
        month_start(F.col("created_date_local")).alias("month_s"),
    ).agg(*measure_sums())
    return driver_month_figures(partial, driver, months)


def driver_month_figures(partial: DataFrame, driver: DataFrame, months: DataFrame) -> DataFrame:
    """``driver_month_activity`` from unrounded sums per ``id, cid, month_s``."""
    partial = partial.join(F.broadcast(months.select("ym", "month_s")), "month_s")
    names = driver_names(driver).groupBy("target_id", "company_id").agg(F.max("name").alias("name"))
    named = partial.join(
        names, (F.col("id") == F.col("target_id")) & (F.col("cid") == F.col("company_id")), "left"
    )
    per_driver = named.groupBy("ym", "id").agg(F.max("name").alias("name"), F.max("cid").alias("cid"), *_resum())
    return per_driver.select(
        "ym",
        "id",
        "name",
        "cid",
        money(F.col("gmv")).alias("gmv"),
        hours(F.col("online_min")).alias("oh"),
        hours(F.col("busy_min")).alias("busy"),
        "rides",
        "acc",
        "cxl",
    )


def previous_month_totals(
    activity: DataFrame, fleets: DataFrame, months: DataFrame, bounds: tuple[dt.date, dt.date]
) -> DataFrame:
    """Fleet-wide totals of each reporting month's previous calendar month.

    Exactly one row per reporting month: the calendar is the left side, so a
    month without rows gets NULL sums and ``active`` 0. Distinct active cars
    are counted in two stages (per car, then per month), which keeps the
    distinct count exact without collecting car ids in one task.
    """
    facts = rostered_activity(activity, fleets, *bounds, with_car=True)
    per_car = facts.groupBy(month_start(F.col("created_date_local")).alias("month_s"), "driver_car_id").agg(
        *measure_sums(), F.max(F.col("finished_rides") > 0).alias("any_ride")
    )
    return month_totals(per_car, months)


def month_totals(per_car: DataFrame, months: DataFrame) -> DataFrame:
    """``previous_month_totals`` from unrounded sums per ``month_s`` and car, with ``any_ride``."""
    per_month = per_car.groupBy("month_s").agg(
        *[F.sum(c).alias(c) for c in ("online_min", "busy_min", "gmv", "rides")],
        F.count_if(F.col("any_ride")).alias("active"),
    )
    joined = months.select("ym", "prev_s").join(per_month, F.col("prev_s") == F.col("month_s"), "left")
    return joined.select(
        "ym",
        money(F.col("gmv")).alias("gmv"),
        hours(F.col("online_min")).alias("oh"),
        hours(F.col("busy_min")).alias("busy"),
        "rides",
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
    )


def active_cars_month(activity: DataFrame, fleets: DataFrame) -> DataFrame:
    """Distinct cars, and distinct cars that finished a ride, per fleet and month."""
    facts = in_roster(activity.filter(F.col("driver_car_id") > 0), fleets)
    per_car = facts.groupBy(
        F.date_format("created_date_local", "yyyy-MM").alias("ym"), F.col("company_id").alias("cid"), "driver_car_id"
    ).agg(F.max(F.col("finished_rides") > 0).alias("any_ride"))
    return per_car.groupBy("ym", "cid").agg(
        F.count_if(F.col("any_ride")).cast("long").alias("active"), F.count("*").alias("cars")
    )


def roster_fleet_activity(activity: DataFrame, car: DataFrame, fleets: DataFrame) -> DataFrame:
    """Rostered activity rows with fleet name and car plate (unknown cars kept)."""
    facts = activity.select("driver_id", "driver_car_id", "company_id", "created_date_local").join(
        fleets.select(F.col("company_id").alias("fid"), "fleet_name"), F.col("company_id") == F.col("fid")
    )
    plates = car_plates(car)
    joined = facts.join(plates, (F.col("driver_car_id") == F.col("car_id")) & (F.col("driver_car_id") > 0), "left")
    return joined.select("driver_id", "driver_car_id", "company_id", "created_date_local", "fleet_name", "reg")
