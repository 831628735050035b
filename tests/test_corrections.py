"""Calendar by run date, trip prices of any length, long chains and roster fleets without hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.functions.jsonfields import trip_price_total
from fleetpulse.operators.analytics import peak_schedule_fit
from fleetpulse.operators.calendar import calendars_by_run_date
from fleetpulse.operators.graph import connected_components


def test_calendar_of_two_run_dates(spark):
    runs = spark.createDataFrame([(dt.date(2026, 6, 7),), (dt.date(2026, 6, 8),), (dt.date(2026, 7, 6),)], "as_of date")
    found = calendars_by_run_date(runs, "2026-06").orderBy("as_of", "wk").collect()
    assert [(r.as_of.day, r.ym, r.wk.isoformat()) for r in found] == [
        (8, "2026-06", "2026-06-01"),
        *((6, "2026-06", f"2026-06-{d:02}") for d in (1, 8, 15, 22)),
        (6, "2026-07", "2026-06-29"),
    ]
    last = found[-1]
    assert last.label == "W27 · 29 JUN" and last.pre_s == dt.date(2026, 6, 22) and last.span_e == dt.date(2026, 7, 5)
    assert (last.month_e, last.prev_s, last.prev_e) == (dt.date(2026, 7, 31), dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def test_a_very_long_price_counts(spark):
    price = "1" + "0" * 40
    rows = spark.createDataFrame([(f'{{"total_trip_price": {price}, "x": {{"total_trip_price":2.5}}}}',), ('{"total_trip_price": 1.2.3}',), ("{}",)], "t string")
    assert [r.p for r in rows.select(trip_price_total(F.col("t")).alias("p")).collect()] == [1e40, None, 0.0]


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.unionByName(spark.createDataFrame([(900, 900), (None, 3)], "a long, b long")))
    assert found.filter("component = 0").count() == 301 and found.filter("node = 900").first().component == 900


def test_fleet_without_hours_has_a_row(spark):
    heat = spark.createDataFrame([(1, 2, 9, 60)], "cid long, dow int, hour int, online long")
    fleets = spark.createDataFrame([(1,), (2,)], "company_id long")
    found = {r.cid: r.best_share for r in peak_schedule_fit(heat, fleets).collect()}
    assert found == {1: 1.0, 2: None}
