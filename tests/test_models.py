"""Predictive views on small histories that are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetpulse.operators import models

MONDAY = dt.date(2026, 6, 1)


def test_forecast_is_fitted_on_all_closed_weeks(spark):
    rows = [(1, MONDAY - dt.timedelta(weeks=i), Decimal(100 - i)) for i in range(-1, 30)]
    activity = spark.createDataFrame(rows, "company_id long, created_date_local date, gmv_eur decimal(12,2)")
    fleets = spark.createDataFrame([(1,)], "company_id long")
    found = models.fleet_gmv_forecast(activity, fleets, MONDAY).orderBy("horizon").collect()
    assert [(r.wk, round(r.gmv_forecast, 6), r.weeks_used) for r in found] == [(MONDAY + dt.timedelta(weeks=h), 100.0 + h, 30) for h in (1, 2, 3, 4)]


def test_churn_is_learned_from_every_week_of_activity(spark):
    """The only weeks to learn from, 2026-04-27 to 2026-05-18, are in no month of the report calendar."""
    weeks = [dt.date(2026, 4, 27) + dt.timedelta(weeks=i) for i in range(4)] + [MONDAY, MONDAY + dt.timedelta(weeks=1)]
    rows = [(car, wk, *[float(car % 2)] * len(models.CHURN_FEATURES), wk + dt.timedelta(weeks=1) if car % 2 else None) for car in range(20) for wk in weeks]
    features = spark.createDataFrame(rows, f"id long, wk date, {', '.join(f'{c} double' for c in models.CHURN_FEATURES)}, next_wk date")
    found = models.car_churn_model(features, weeks[-1]).collect()
    assert len(found) == 20 and all(r.churn_predicted == (r.id % 2 == 0) and r.holdout_auc == 1.0 for r in found)


def test_forecasts_follow_the_latest_closed_week_for_every_rostered_fleet(spark):
    """Fleet 1 stopped two weeks ago, 2 never drove, 3 began in the latest week and 4 isn't rostered."""
    rows = [(1, MONDAY - dt.timedelta(weeks=i), Decimal(90)) for i in (2, 3)] + [(3, MONDAY, Decimal(50)), (4, MONDAY, Decimal(70))]
    activity = spark.createDataFrame(rows, "company_id long, created_date_local date, gmv_eur decimal(12,2)")
    fleets = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "company_id long")
    found = models.fleet_gmv_forecast(activity, fleets, MONDAY, horizon=1).orderBy("cid").collect()
    assert [(r.cid, r.wk, round(r.gmv_forecast, 6), r.weeks_used) for r in found] == [(c, MONDAY + dt.timedelta(weeks=1), g, n) for c, g, n in ((1, -45.0, 4), (2, 0.0, 1), (3, 50.0, 1))]
    assert [r.holdout_error for r in found] == [None] * 3


def test_features_look_back_one_calendar_week(spark):
    """The car drives one hour in week 0, two in week 1 and four in week 3."""
    hours = {0: 1, 1: 2, 3: 4}
    day = lambda week: MONDAY + dt.timedelta(weeks=week, days=2)
    activity = spark.createDataFrame(
        [(1, 7, 5, day(k), 60 * h, 0, Decimal(10 * h), h) for k, h in hours.items()],
        "company_id long, driver_car_id long, driver_id long, created_date_local date, waiting_orders long, has_order long, gmv_eur decimal(12,2), finished_rides long",
    )
    hourly = spark.createDataFrame(
        [(1, 7, dt.datetime.combine(day(1), dt.time(8)), 30, 0), (1, 7, dt.datetime.combine(day(1), dt.time(3)), 30, 0)],
        "company_id long, driver_car_id long, created_hour_local timestamp_ntz, waiting_orders long, has_order long",
    )
    found = models.car_week_features(activity, hourly, spark.createDataFrame([(1,)], "company_id long"), lambda hour: F.hour(hour) == 8).orderBy("wk").collect()
    assert [(r.oh, r.prev_oh, r.ph, r.age) for r in found] == [(1, 0, 0, 0), (2, 1, 0.5, 1), (4, 0, 0, 3)]
