"""Edge cases on small literal inputs: roster, calendar, peak schedule, campaign fields and agreement rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetpulse.config import ReportConfig
from fleetpulse.functions import jsonfields as J
from fleetpulse.functions.peak import is_peak
from fleetpulse.operators import agreement as G
from fleetpulse.operators import campaigns as C
from fleetpulse.operators.calendar import report_calendar
from fleetpulse.operators.roster import roster_fleets
from fleetpulse.sources.schemas import BONUS, BONUS_CONDITION, ROSTER_RAW


def test_roster_resolution(spark):
    rows = [
        (1, "Name", "Id", "Group"),
        (2, "Madrid Fleet Alpha", "1", "GROUPA"),
        (3, 'Madrid Fleet Beta, "B"', " 01 ", " group a "),
        (4, "Other", "1", "Group B"),
        (5, "OLD +MadridFleet Gamma", "2", "GroupA"),
        (6, "OLD + Madrid Fleet Delta", "3", "GroupA"),
        (7, "Madrid Fleet", "007", "GroupA"),
        (8, "Short", "8", None),
        (9, "Negative", "-9", "GroupA"),
        (10, "Full width", "１２", "GROUPA"),
        (11, "Decimal", "12.0", "GROUPA"),
        (12, None, None, None),
        (13, " Madrid\tFleet  Tab  ", "﻿14 ", "G R O\tU P A"),
        (14, None, "15", "GROUPA"),
    ]
    got = {r["company_id"]: r["fleet_name"] for r in roster_fleets(spark.createDataFrame(rows, ROSTER_RAW)).collect()}
    assert got == {
        1: 'Beta, "B"',
        2: "Gamma",
        3: "OLD + Madrid Fleet Delta",
        7: "#007",
        14: "Madrid\tFleet  Tab",
        15: "#15",
    }


@pytest.mark.parametrize(
    "ym, as_of, mondays, label, pre_s",
    [
        ("2026-06", "2026-06-07", [], None, None),
        ("2026-06", "2026-06-08", ["2026-06-01"], "W23 · 1 JUN", "2026-05-25"),
        ("2026-06", "2026-07-06", ["2026-06-01", "2026-06-08", "2026-06-15", "2026-06-22"], "W23 · 1 JUN", "2026-05-25"),
        ("2026-07", "2026-07-06", ["2026-06-29"], "W27 · 29 JUN", "2026-06-22"),
        ("2027-01", "2027-01-04", ["2026-12-28"], "W53 · 28 DIC", "2026-12-21"),
    ],
)
def test_calendar(spark, ym, as_of, mondays, label, pre_s):
    cfg = ReportConfig(as_of=dt.date.fromisoformat(as_of), first_month=ym)
    cal = report_calendar(spark, cfg)
    weeks = cal.closed_weeks.filter(F.col("ym") == ym).orderBy("wk").collect()
    assert [w["wk"].isoformat() for w in weeks] == mondays
    if mondays:
        assert weeks[0]["label"] == label
        month = cal.months.filter(F.col("ym") == ym).collect()[0]
        assert month["pre_s"].isoformat() == pre_s
        lookback = cal.report_weeks.filter((F.col("ym") == ym) & ~F.col("closed")).collect()
        assert [r["wk"].isoformat() for r in lookback] == [pre_s]


def test_calendar_future_first_month_is_empty(spark):
    cal = report_calendar(spark, ReportConfig(as_of=dt.date(2026, 5, 1), first_month="2026-06"))
    assert cal.months.count() == 0


def test_peak_schedule(spark):
    def hour(s):
        return dt.datetime.fromisoformat(s)

    peak = ["2026-06-01 09:00", "2026-06-04 23:00", "2026-06-05 01:00", "2026-06-07 06:00"]
    off = ["2026-06-01 00:00", "2026-06-01 10:00", "2026-06-05 02:00", "2026-06-06 07:00"]
    df = spark.createDataFrame([(hour(s),) for s in peak + off], "ts timestamp_ntz")
    flags = [r[0] for r in df.select(is_peak(F.col("ts"))).collect()]
    assert flags == [True] * 4 + [False] * 4
    week = spark.range(168).select(
        (F.lit(dt.datetime(2026, 6, 1)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id"))).alias("ts")
    )
    assert week.filter(is_peak(F.col("ts"))).count() == 84


def test_enrollment_local_week(spark):
    # Made-up enrollment starts around the autumn clock change.
    rows = [(1, dt.datetime(2026, 5, 31, 22)), (2, dt.datetime(2026, 10, 25, 23)), (3, dt.datetime(2026, 10, 25, 22))]
    df = spark.createDataFrame(rows, "id long, start timestamp_ntz")
    got = {r["id"]: (r["wk"].isoformat(), r["on_monday"]) for r in C.enrollment_local_week(df).collect()}
    assert got == {1: ("2026-06-01", True), 2: ("2026-10-26", True), 3: ("2026-10-25", False)}


def test_trip_price_total(spark):
    # Made-up calculation states, including broken and oddly written ones.
    texts = [
        '{"trips":[{"total_trip_price":10.5},{"legs":[{"total_trip_price": 4.25}]}]}',
        '{"trips":[{"total_trip_price":-5},{"total_trip_price":"5"}]}',
        '{"trips":[{"total_trip_price":1.2e1}]}',
        '{"trips":[{"total_trip_price":1.2.3}]}',
        '{"trips":[{"total_trip_price":7',
        None,
        "{}",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(J.trip_price_total(F.col("s"))).collect()]
    assert got == [14.75, 0.0, 1.2, None, 7.0, None, 0.0]


def test_state_numbers(spark):
    # Made-up states: quoted numbers, missing keys, truncated and invalid documents.
    texts = ['{"online_hours":"6","acceptance_rate":0.845}', '{"online_hours":true}', '{"online_hours":1', None, "[1]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, calculation_state string")
    got = [(r["c_oh"], r["c_ph"], r["c_ar"]) for r in C.campaign_metrics(df).orderBy("id").collect()]
    assert got == [(6.0, None, 0.845), (None, None, None), (None, None, None), (None, None, None), (None, None, None)]


def test_payable_amounts_and_branding(spark):
    # Made-up payouts: a 6 % condition paid 50 and 60, a 2 % condition paid 20, and unpaid states.
    calc = spark.createDataFrame(
        [(1, 10, 1), (2, 11, 1), (3, 12, 2), (4, 13, 1), (5, 14, 1), (6, None, 1), (7, 15, 9), (8, 16, 1)],
        "id long, bonus_id long, condition_id long",
    )
    bonus = spark.createDataFrame(
        [(10, "paid", '{"amount":50}'), (11, "pending", '{"amount":"60"}'), (12, None, '{"amount":20}'),
         (13, "cancelled", '{"amount":99}'), (14, "failed", '{"amount":99}'), (15, "Cancelled", '{"amount":1}'),
         (16, "paid", '{"amount":')],
        BONUS,
    )
    cond = spark.createDataFrame([(1, '{"value":{"bonus":{"percentage":6}}}'), (2, '{"value":{"bonus":{"percentage":"2"}}}')], BONUS_CONDITION)
    got = {r["id"]: (r["payable"], r["amt"], r["pct"]) for r in C.payable_bonus_amounts(calc, bonus, cond).collect()}
    assert got == {
        1: (True, 50.0, 6.0),
        2: (True, 60.0, 6.0),
        3: (True, 20.0, 2.0),
        4: (False, None, None),
        5: (False, None, None),
        6: (False, None, None),
        7: (True, 1.0, None),
        8: (True, None, 6.0),
    }


def test_campaign_car_week_sums_conditions(spark):
    conditions = spark.createDataFrame(
        [("2026-06", 1, dt.date(2026, 6, 1), 1, None, 5, 60.0, 6.0, 20.0, 10.0, 0.845, 14.755),
         ("2026-06", 1, dt.date(2026, 6, 1), 2, None, 5, 20.0, 2.0, 25.0, None, None, None),
         ("2026-06", 2, dt.date(2026, 6, 1), 1, None, 5, None, None, None, None, None, None)],
        "ym string, id long, wk date, condition_id long, c_reg string, c_cid long, amt double, pct double, "
        "c_oh double, c_ph double, c_ar double, c_gmv double",
    )
    car = spark.createDataFrame([(1, "1234 ABC", 5)], "id long, reg_number string, company_id long")
    got = {r["id"]: r for r in C.campaign_car_week(conditions, car).collect()}
    assert (got[1]["brand_amt"], got[1]["brand_pct"], got[1]["c_oh"], got[1]["c_ar"], got[1]["reg"]) == (80.0, 8.0, 25.0, 85.0, "1234 ABC")
    assert got[1]["c_gmv"] == 14.76
    assert (got[2]["brand_amt"], got[2]["brand_pct"], got[2]["reg"]) == (0.0, 0.0, None)


@pytest.mark.parametrize(
    "oh, ph, ar, gmv, amt, pct, tier, bonus, ok",
    [
        (25.0, 15.0, 85.0, 1000.0, 60.0, 6.0, "N1", "60.00", True),
        (35.0, 25.0, 85.0, 1000.0, 80.0, 8.0, "N2", "70.00", True),
        (35.0, 24.9, 90.0, 1000.0, 0.0, 0.0, "N1", "120.00", True),
        (40.0, 30.0, 84.0, 1000.0, 60.0, 6.0, None, "0.00", True),
        (40.0, 30.0, None, 1000.0, 0.0, 0.0, None, "0.00", True),
        (25.0, 15.0, 85.0, 1000.0, 140.0, 14.0, "N1", "0.00", False),
        (25.0, 15.0, 85.0, None, 0.0, 0.0, "N1", "0.00", True),
    ],
)
def test_agreement_rules(spark, oh, ph, ar, gmv, amt, pct, tier, bonus, ok):
    metrics = spark.createDataFrame(
        [("2026-06", 1, dt.date(2026, 6, 1), 7, oh, ph, ar, gmv, amt, pct)],
        "ym string, id long, wk date, cid long, oh double, ph double, ar double, gmv double, brand_amt double, brand_pct double",
    )
    r = G.agreement_scorecard(metrics).collect()[0]
    assert (r["tier"], r["fleet_bonus"], r["branding_ok"]) == (tier, Decimal(bonus), ok)


def test_hours_round_half_up(spark):
    from fleetpulse.functions.measures import hours

    df = spark.createDataFrame([(15,), (9,), (8,), (-15,), (None,), (10080,)], "m long")
    assert [r[0] for r in df.select(hours(F.col("m"))).collect()] == [0.3, 0.2, 0.1, -0.3, None, 168.0]


def test_month_totals_keep_null_months(spark):
    from fleetpulse.operators.analytics import with_month_totals

    rows = [("2026-01", 1, 3), ("2026-01", 2, None), ("2026-02", 1, 5), (None, 1, 2), (None, 2, 4)]
    df = spark.createDataFrame(rows, "ym string, k int, v int")
    got = sorted(
        (r["ym"] or "", r["k"], r["total"]) for r in with_month_totals(df, {"v": "total"}).collect()
    )
    assert got == [("", 1, 6), ("", 2, 6), ("2026-01", 1, 3), ("2026-01", 2, 3), ("2026-02", 1, 5)]


def test_numbers_are_read_from_whole_valid_documents_alone(spark):
    texts = {
        '{"a": 1}': 1.0, '{"a": "2.5"}': 2.5, ' {"a": -1e2, "b": [{"a": 7}]} ': -100.0, '{"a": 1, "a": 3}': 3.0,
        '{"a": 1} junk': None, '{"a": 1}{"a": 2}': None, '{"a": 1}, {"a": 2}': None, '{"a": 1}]': None, '{"a": "NaN"}': None,
        '{"a": "5d"}': None, '{"a": "Infinity"}': None, '{"a": true}': None, '{"a": {}}': None, '{"a": null}': None, '{"b": 1}': None,
        '{"a": 1': None, '{"a": 1, "b": [': None, "": None, "5": None, "[]": None, None: None,
    }
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = J.with_top_level_numbers(rows, "text", {"n": "a"}, keep=["id", "text"]).collect()
    assert {r.text: r.n for r in found} == texts
