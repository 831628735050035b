"""Laws and brute-force checks for queries without a fixed reference result."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import quality as Q
from fleetpulse.plans import analytics as A
from fleetpulse.plans import publish as P
from fleetpulse.plans import report as R
from fleetpulse.plans.context import ReportContext
from fleetpulse.sources import parts
from fleetpulse.sources.tables import read_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="fleetpulse-test-", dir="/tmp")


def test_distinct_estimates_within_bounds(spark, sf001):
    ctx = ReportContext(spark, sf001)
    est = {(r["ym"], r["cid"]): (r["drivers"], r["cars"]) for r in A.distinct_drivers_approx(spark, sf001).collect()}
    facts = ctx.t.activity.join(ctx.fleets_resolved.select("company_id"), "company_id", "left_semi")
    exact = facts.groupBy(F.date_format("created_date_local", "yyyy-MM").alias("ym"), F.col("company_id").alias("cid")).agg(
        F.count_distinct("driver_id").alias("d"), F.count_distinct(F.when(F.col("driver_car_id") > 0, F.col("driver_car_id"))).alias("c")
    )
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        d, c = est[(r["ym"], r["cid"])]
        for got, want in ((d, r["d"]), (c, r["c"])):
            if want < 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want


def test_quantiles_within_rank_error(spark, sf001):
    got = A.car_week_gmv_quantiles_approx(spark, sf001).collect()
    ctx = ReportContext(spark, sf001)
    facts = ctx.t.activity.filter(F.col("driver_car_id") > 0).join(ctx.fleets_resolved.select("company_id"), "company_id", "left_semi")
    cw = facts.groupBy(F.col("company_id").alias("cid"), F.trunc("created_date_local", "week").alias("wk"), "driver_car_id").agg(
        F.sum("gmv_eur").cast("double").alias("gmv")
    )
    pops = defaultdict(list)
    for r in cw.collect():
        if r["gmv"] is not None:
            pops[(r["cid"], r["wk"])].append(r["gmv"])
    for r in got:
        pop = sorted(pops[(r["cid"], r["wk"])])
        n = len(pop)
        for q, v in ((0.5, r["gmv_p50"]), (0.9, r["gmv_p90"])):
            ranks = [i for i, x in enumerate(pop, start=1) if x == v]
            target = q * n
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(k - target) for k in ranks) <= slack + 1


def test_heavy_drivers_bounds(spark, sf001):
    got = {(r["ym"], r["driver_id"]): r["rides"] for r in A.heavy_driver_months_approx(spark, sf001).collect()}
    ctx = ReportContext(spark, sf001)
    facts = ctx.t.activity.join(ctx.fleets_resolved.select("company_id"), "company_id", "left_semi")
    per = facts.groupBy(F.date_format("created_date_local", "yyyy-MM").alias("ym"), "driver_id").agg(
        F.sum(F.coalesce("finished_rides", F.lit(0))).alias("r")
    ).collect()
    totals = defaultdict(int)
    for r in per:
        totals[r["ym"]] += r["r"]
    for r in per:
        share = r["r"] / totals[r["ym"]] if totals[r["ym"]] else 0
        key = (r["ym"], r["driver_id"])
        if share >= 0.005:
            assert key in got and r["r"] - 0.001 * totals[r["ym"]] <= got[key] <= r["r"]
        if share < 0.004:
            assert key not in got


def test_components_match_union_find(spark, sf001):
    got = {(r["kind"], r["entity"]): (r["component"], r["size"], r["fleets"]) for r in A.driver_car_components(spark, sf001).collect()}
    act = read_table(spark, sf001, "activity").select("driver_id", "driver_car_id", "company_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in act:
        find(("driver", r["driver_id"]))
        if r["driver_car_id"] is not None and r["driver_car_id"] > 0:
            a, b = find(("driver", r["driver_id"])), find(("car", r["driver_car_id"]))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    fleets = defaultdict(set)
    for r in act:
        fleets[find(("driver", r["driver_id"]))].add(r["company_id"])
    want = {}
    for root, nodes in members.items():
        least = min(e for k, e in nodes if k == "driver")
        for node in nodes:
            want[node] = (least, len(nodes), len(fleets[root]))
    assert got == want


def test_shifts_match_brute_force(spark, sf001):
    rows = read_table(spark, sf001, "activity_hourly").collect()
    per = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        if r["has_order"] is None or r["waiting_orders"] is None or r["has_order"] + r["waiting_orders"] <= 0:
            continue
        cell = per[(r["driver_id"], r["created_hour_local"])]
        cell[0] += r["has_order"] + r["waiting_orders"]
        cell[1] += r["has_order"]
        if r["driver_car_id"] is not None and r["driver_car_id"] > 0:
            cell[2].add(r["driver_car_id"])
    by_driver = defaultdict(list)
    for (d, h), v in per.items():
        by_driver[d].append((h, v))
    want = {}
    for d, hours in by_driver.items():
        hours.sort()
        run = []
        for h, v in hours + [(None, None)]:
            if run and (h is None or h - run[-1][0] != dt.timedelta(hours=1)):
                start = run[0][0]
                want[(d, start)] = (
                    len(run), sum(x[1][0] for x in run), sum(x[1][1] for x in run), len(set().union(*[x[1][2] for x in run]))
                )
                run = []
            if h is not None:
                run.append((h, v))
    got = {(r["driver_id"], r["shift_start"]): (r["hours"], r["online_min"], r["busy_min"], r["cars"]) for r in A.driver_shifts(spark, sf001).collect()}
    assert got == want


def test_export_json_round_trip(spark, sf001):
    ctx = ReportContext(spark, sf001)
    datasets = {"fleets": ctx.fleets_resolved, "pk": ctx.car_week_peak()}
    out = P.export_json(datasets).collect()
    assert all("<" not in r["json"] for r in out)
    fleets = {r["company_id"]: r["fleet_name"] for r in ctx.fleets_resolved.collect()}
    parsed = [json.loads(r["json"]) for r in out if r["dataset"] == "fleets"]
    assert {p["company_id"]: p["fleet_name"] for p in parsed} == fleets
    # Made-up row with markup and accented text.
    tricky = spark.createDataFrame([(1, "über <b>", None, dt.date(2026, 6, 1))], "id long, name string, x double, wk date")
    j = P.export_json({"t": tricky}).collect()[0]["json"]
    assert "<" not in j and json.loads(j) == {"id": 1, "name": "über <b>", "x": None, "wk": "2026-06-01"}


def test_dedup_is_idempotent(spark, odd_dir):
    act = read_table(spark, odd_dir, "activity")
    once, profile = Q.dedup_profile(act, "activity", F.col("created_date_local"))
    twice, _ = Q.dedup_profile(once, "activity", F.col("created_date_local"))
    assert once.count() == twice.count() == act.distinct().count()
    assert profile.agg(F.sum("distinct_rows")).collect()[0][0] == once.count()
    assert profile.agg(F.sum("rows")).collect()[0][0] == act.count()


def test_snapshot_changes_self_is_zero(spark, sf001):
    ds = P.report_datasets(spark, sf001)
    got = P.snapshot_changes(ds, ds).collect()
    assert len(got) == 8 and all(r["added"] == 0 and r["removed"] == 0 and not r["changed"] for r in got)


def test_parts_replay_counts_once(spark, sf001):
    table = os.path.join(scratch(), "t")
    act = read_table(spark, sf001, "activity").withColumn("b", F.date_format("created_date_local", "yyyy-MM"))
    assert parts.write_parts(spark, act, table, "b")
    assert not parts.write_parts(spark, act.filter(F.col("b") == "2026-06"), table, "b")
    assert parts.read_parts(spark, table).count() == act.count()


def test_repeated_calculations_change_nothing(spark, sf001):
    ctx = ReportContext(spark, sf001)
    base = ctx.campaign_car_week()
    from fleetpulse.operators import campaigns as C

    doubled = C.campaign_car_week(
        C.campaign_conditions(ctx.branding_enrollments, ctx.t.car, ctx.t.calculation.unionByName(ctx.t.calculation), ctx.t.bonus, ctx.t.bonus_condition),
        ctx.t.car,
    )
    assert base.exceptAll(doubled).count() == 0 and doubled.exceptAll(base).count() == 0


def test_gate_not_ready_writes_nothing(spark, sf001):
    out = scratch()
    got = P.publish(spark, sf001, out, as_of=dt.date(2027, 3, 1))
    assert got.count() == 0
    assert not os.path.exists(os.path.join(out, "manifests"))


def test_publish_reads_back_every_dataset(spark, sf001):
    out = scratch()
    got = {(r["dataset"], r["ym"]): r["rows"] for r in P.publish(spark, sf001, out).collect()}
    ctx = ReportContext(spark, sf001)
    for name, df in ctx.datasets().items():
        if "ym" in df.columns:
            for r in df.groupBy("ym").count().collect():
                assert got[(name, r["ym"])] == r["count"]
        else:
            assert got[(name, None)] == df.count()


def test_gate_matches_reference_defaults(spark, sf001):
    r = R.freshness_gate(spark, sf001).collect()[0]
    assert r["ym"] == "2026-11" and r["wk"] == dt.date(2026, 11, 2)


@pytest.mark.parametrize("name", ["car_week_activity_stream"])
def test_stream_restart_counts_once(spark, sf001, name):
    from fleetpulse.streaming import jobs

    root = scratch()
    ctx = ReportContext(spark, sf001)
    landing = os.path.join(root, "landing")
    ctx.t.activity.repartitionByRange(4, "loaded_at").write.parquet(landing)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    for _ in range(2):
        jobs.car_week_activity_stream(spark, landing, ctx.fleets_resolved, ckpt, table).awaitTermination()
    got = jobs.car_week_activity_result(spark, table)
    facts = ctx.t.activity.filter(F.col("driver_car_id") > 0).join(ctx.fleets_resolved.select("company_id"), "company_id", "left_semi")
    want = facts.groupBy(F.col("driver_car_id").alias("id"), F.col("company_id").alias("cid"), F.trunc("created_date_local", "week").alias("wk")).agg(
        F.count("*").alias("rows"), F.sum("finished_rides").alias("rides")
    )
    assert got.select("id", "cid", "wk", "rows", "rides").exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_branding_stream_equals_batch(spark, sf001):
    from fleetpulse.operators import campaigns as C
    from fleetpulse.operators.roster import in_roster
    from fleetpulse.streaming import jobs

    root = scratch()
    ctx = ReportContext(spark, sf001)
    landing = os.path.join(root, "landing")
    ctx.t.calculation.repartitionByRange(4, "calculated_at").write.parquet(landing)
    rostered = in_roster(ctx.t.car, ctx.fleets_resolved).select(
        F.col("id").alias("car_id"), F.col("company_id").alias("car_company")
    )
    enrollments = (
        ctx.t.enrollment.filter(F.col("target_type") == "car")
        .join(ctx.branding_campaigns, F.col("campaign_id") == F.col("campaign_key"), "left_semi")
        .join(rostered, F.col("target_id") == F.col("car_id"))
        .select("id", "target_id", "start", "car_company")
    )
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    for _ in range(2):
        jobs.campaign_condition_stream(
            spark, landing, enrollments, ctx.t.bonus, ctx.t.bonus_condition, ckpt, table
        ).awaitTermination()
    got = jobs.campaign_car_week_result(spark, table, ctx.t.car)
    conditions = C.campaign_conditions(
        enrollments.withColumn("ym", F.lit("all")), ctx.t.car, ctx.t.calculation, ctx.t.bonus, ctx.t.bonus_condition
    )
    want = C.campaign_car_week(conditions, ctx.t.car).drop("ym")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_components_follow_a_long_chain(spark):
    from fleetpulse.operators.graph import driver_car_components

    # Drivers 12, 11, ..., 1 linked in a line through shared cars, so the least
    # id sits at the far end and must travel the whole chain; driver 50 has no car.
    n = 12
    rows = [(n - i, 100 + i, 7) for i in range(n)] + [(n - i - 1, 100 + i, 7) for i in range(n - 1)] + [(50, 0, 8)]
    act = spark.createDataFrame(rows, "driver_id long, driver_car_id long, company_id long")
    got = {(r["kind"], r["entity"]): (r["component"], r["size"]) for r in driver_car_components(act).collect()}
    chain = {("driver", d): (1, 2 * n) for d in range(1, n + 1)} | {("car", 100 + i): (1, 2 * n) for i in range(n)}
    assert got == chain | {("driver", 50): (50, 1)}


@pytest.mark.parametrize("k", [1, 3, 40])
def test_two_level_top_k_equals_one_ranking(spark, k):
    from pyspark.sql import Window

    from fleetpulse.operators.common import first_rows_per_group

    # Groups of very different sizes, a NULL group, NULL and repeated keys.
    rows = [("a", i % 50, float(i)) for i in range(200)] + [("b", 1, 1.0), ("b", None, 2.0), (None, 3, 3.0), (None, 3, 3.0)]
    df = spark.createDataFrame(rows, "g string, key int, v double")
    order = [F.col("key").asc_nulls_first(), F.col("v").desc()]
    got = first_rows_per_group(df, ["g"], order, k, rank_col="r", buckets=4)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter(F.col("r") <= k)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
