"""Settled bonuses, traced payouts, thresholds and earlier versions of figures, by their laws and on small tables."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import campaigns, settlement
from fleetpulse.operators.billing import billing_by_hour
from fleetpulse.operators.history import car_week_history
from fleetpulse.plans import report, settlement as jobs
from fleetpulse.plans.context import ReportContext
from fleetpulse.sources.tables import Tables


@pytest.fixture(scope="module")
def scorecard(spark, sf001):
    return [r.asDict() for r in report.agreement_scorecard(spark, sf001).collect()]


def test_thresholds_match_the_scorecard(spark, sf001, scorecard):
    grid = {(r.oh_min, r.ph_min): r for r in jobs.agreement_threshold_grid(spark, sf001).collect()}
    assert len(grid) == 61 * 61
    for at in ((0, 0), (25, 15), (35, 25), (60, 3), (7, 60)):
        own = [r for r in scorecard if r["ar"] is not None and r["ar"] >= 85 and r["oh"] is not None and r["ph"] is not None and r["oh"] >= at[0] and r["ph"] >= at[1]]
        assert grid[at].car_weeks == len(own)
        assert float(grid[at].gmv) == pytest.approx(sum(r["gmv"] or 0 for r in own), abs=0.01)
    assert grid[25, 15].car_weeks == sum(r["tier"] is not None for r in scorecard)
    assert grid[35, 25].cost_15 == sum(r["fleet_bonus"] for r in scorecard if r["tier"] == "N2")
    for (oh, ph), r in grid.items():
        for more in ((oh + 1, ph), (oh, ph + 1)):
            assert more not in grid or (grid[more].car_weeks <= r.car_weeks and grid[more].cost_12 <= r.cost_12 and grid[more].cost_15 <= r.cost_15)


def test_corrections_start_from_what_was_known(spark, sf001, scorecard):
    found = jobs.fleet_bonus_corrections(spark, sf001).collect()
    current = Counter()
    for r in scorecard:
        current[r["ym"], r["cid"], r["wk"]] += r["fleet_bonus"]
    assert len({(r.ym, r.cid, r.wk) for r in found}) == len(found)
    assert {(r.ym, r.cid, r.wk): r.current for r in found if r.current} == {k: v for k, v in current.items() if v}
    assert all(r.correction == r.current - r.settled and (r.cars_changed > 0 or r.correction == 0) for r in found)
    # One week, settled by hand: the scorecard of only those rows that had landed by then.
    wk = dt.date(2026, 9, 7)
    until = F.lit(dt.datetime(2026, 9, 14, 16, tzinfo=dt.timezone.utc))
    tables = Tables(spark, sf001)
    for name, landed in (("activity", "loaded_at"), ("activity_hourly", "loaded_at"), ("calculation", "calculated_at")):
        tables._cache[name] = getattr(tables, name).filter(F.col(landed) <= until)
    settled = Counter()
    for r in ReportContext(spark, sf001, tables=tables).agreement_scorecard().filter(F.col("wk") == F.lit(wk)).collect():
        settled[r.cid] += r.fleet_bonus
    assert {r.cid: r.settled for r in found if r.wk == wk and r.settled} == {c: b for c, b in settled.items() if b}


def test_sources_of_figures(spark, sf001, scorecard):
    found = {(r.ym, r.id, r.wk): r for r in jobs.car_week_official_metrics(spark, sf001).collect()}
    assert len(found) == len(scorecard)
    for r in scorecard:
        own = found[r["ym"], r["id"], r["wk"]]
        assert all(own[c] == r[c] for c in ("cid", "oh", "ph", "ar", "gmv", "brand_amt", "brand_pct"))
        assert all((own[c] is None) == (own[f"{c}_from"] is None) for c in ("oh", "ph", "gmv"))


def test_counted_payouts_add_up_to_the_branding_amounts(spark, sf001):
    ctx = ReportContext(spark, sf001)
    enrollments = campaigns.branding_car_enrollments(ctx.t.enrollment, ctx.branding_campaigns, ctx.t.car, ctx.fleets)
    figures = campaigns.calculated_figures(enrollments.withColumn("ym", F.lit("")), ctx.t.calculation, ctx.t.bonus, ctx.t.bonus_condition)
    total = figures.groupBy("id", "wk", "condition_id").agg(F.max("amt").alias("amt")).agg(F.sum("amt")).first()[0]
    traced = jobs.payout_trace(spark, sf001)
    assert traced.count() == ctx.t.bonus.count()
    counted = traced.filter("reason = 'counted'").agg(F.sum(F.col("amount") * F.col("groups"))).first()[0]
    assert counted == pytest.approx(total)
    assert traced.filter("(groups > 0) != (reason = 'counted')").isEmpty()


def test_reasons_of_payouts(spark):
    bonus = [(1, "paid", 5), (2, None, 5), (3, "paid", 4), (4, "failed", 9), (5, "paid", None), (6, "paid", 1), (7, "paid", 1), (8, "Cancelled", 7)]
    earning = lambda a: "{}" if a is None else f'{{"amount": {a}}}'
    paid = spark.createDataFrame([(i, s, earning(a)) for i, s, a in bonus], "id long, state string, earning string")
    used = [(1, 10, 1), (2, 10, 1), (2, 10, 1), (3, 10, 1), (4, 10, 1), (5, 10, 1), (6, 99, 1), (8, 10, 2), (None, 10, 3)]
    calculation = spark.createDataFrame(used, "bonus_id long, period_enrollment_id long, condition_id long")
    enrollments = spark.createDataFrame([(10, 1, "2026-06-07 22:00:00")], "id long, target_id long, start string").withColumn("start", F.col("start").cast("timestamp_ntz"))
    found = {r.bonus_id: (r.reason, r.groups) for r in settlement.payout_trace(paid, calculation, enrollments).collect()}
    assert found == {1: ("counted", 1), 2: ("smaller", 0), 3: ("smaller", 0), 4: ("not_payable", 0), 5: ("no_amount", 0), 6: ("out_of_scope", 0), 7: ("no_calculation", 0), 8: ("counted", 1)}


def test_versions_equal_figures_of_any_date(spark, sf001):
    ctx = ReportContext(spark, sf001)
    history = car_week_history(ctx.t.activity, ctx.fleets).persist()
    assert history.filter("valid_to <= valid_from").isEmpty()
    for day in (dt.date(2026, 6, 3), dt.date(2026, 11, 30)):
        landed = ctx.t.activity.filter(F.col("loaded_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
        want = car_week_history(landed.withColumn("loaded_at", F.lit(dt.datetime(2026, 1, 1))), ctx.fleets).drop("valid_from", "valid_to")
        valid = history.filter((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).drop("valid_from", "valid_to")
        assert valid.exceptAll(want).isEmpty() and want.exceptAll(valid).isEmpty() and not want.isEmpty()
    history.unpersist()


def test_billings_by_hour_keep_each_fleets_total(spark, sf001):
    ctx = ReportContext(spark, sf001)
    found = jobs.billing_by_hour_estimate(spark, sf001).collect()
    total = {r.company_id: float(r.gmv or 0) for r in ctx.fleets.join(ctx.t.activity, "company_id", "left").groupBy("company_id").agg(F.sum("gmv_eur").alias("gmv")).collect()}
    placed = Counter()
    for r in found:
        placed[r.cid] += r.gmv
    assert placed.keys() == total.keys() and all(placed[c] == pytest.approx(total[c], abs=0.01) for c in total)
    assert len({(r.dow, r.hour) for r in found if r.is_peak}) == 84


def test_billings_by_hour_hold_no_hours_in_memory_and_keep_missing_cars_apart(spark, capsys):
    """The rows are made up for the test: a null car and car 0 are two cars, one of them without minutes on an order."""
    monday = dt.date(2026, 6, 1)
    activity = spark.createDataFrame([(1, None, 5, monday, 30.0), (1, 0, 5, monday, 8.0)], "driver_id long, driver_car_id long, company_id long, created_date_local date, gmv_eur double")
    hours = [(1, None, 5, "2026-06-01 07:00:00", 20), (1, None, 5, "2026-06-01 07:00:00", 20), (1, None, 5, "2026-06-07 10:00:00", 20), (1, 0, 5, "2026-06-02 03:00:00", None)]
    hourly = spark.createDataFrame(hours, "driver_id long, driver_car_id long, company_id long, hour string, has_order long").withColumn("created_hour_local", F.col("hour").cast("timestamp_ntz"))
    found = billing_by_hour(activity, hourly, spark.createDataFrame([(5,), (6,)], "company_id long"))
    assert {(r.cid, r.dow, r.hour): (r.gmv, r.is_peak) for r in found.collect()} == {
        (5, 2, 7): (pytest.approx(20.0), True), (5, 1, 10): (pytest.approx(10.0), False), (5, 3, 3): (0.0, False), (5, None, None): (8.0, None), (6, None, None): (0.0, None),
    }
    found.explain()
    assert "collect_list" not in capsys.readouterr().out
