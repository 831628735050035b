"""Analytic views over activity and campaign data: trends, rankings, shares and summaries.

All are staged aggregations: rows are first reduced to the grain that the
question needs (car-week, driver-month, fleet-week), and windows or ranks run
on those reduced rows, partitioned by car, fleet or month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import PEAK_SCHEDULE
from fleetpulse.functions.dates import week_start, year_month
from fleetpulse.functions.measures import CANCELLATION_COUNTERS, cancellations, hours, online_minutes
from fleetpulse.functions.peak import is_peak, peak_cells
from fleetpulse.operators.common import first_rows_per_group
from fleetpulse.operators.roster import in_roster


def car_week_trend(activity: DataFrame, fleets: DataFrame) -> DataFrame:
    """Week-over-week change of each car's online hours and billings (companies merged)."""
    facts = in_roster(activity.filter(F.col("driver_car_id") > 0), fleets)
    weekly = facts.groupBy(F.col("driver_car_id").alias("id"), week_start(F.col("created_date_local")).alias("wk")).agg(
        F.sum(online_minutes()).alias("online_min"), F.sum("gmv_eur").alias("gmv")
    )
    weekly = weekly.select("id", "wk", hours(F.col("online_min")).alias("oh"), F.col("gmv").cast("decimal(28,2)").alias("gmv"))
    w = Window.partitionBy("id").orderBy("wk")
    out = weekly.select(
        "*",
        F.lag("wk").over(w).alias("prev_wk"),
        F.lag("oh").over(w).alias("prev_oh"),
        F.lag("gmv").over(w).alias("prev_gmv"),
    )
    return out.select(
        "id",
        "wk",
        "oh",
        "gmv",
        "prev_wk",
        "prev_oh",
        "prev_gmv",
        (F.col("oh") - F.col("prev_oh")).alias("d_oh"),
        (F.col("gmv") - F.col("prev_gmv")).cast("decimal(29,2)").alias("d_gmv"),
        (F.datediff("wk", "prev_wk") / 7).cast("int").alias("gap_weeks"),
    )


def fleet_week_summary(activity: DataFrame, hourly: DataFrame, fleets: DataFrame, schedule=PEAK_SCHEDULE) -> DataFrame:
    """Per fleet and week: distinct cars and drivers, hours, peak hours, billings, rides, cancellations."""
    facts = in_roster(activity, fleets)
    per_pair = facts.groupBy(
        F.col("company_id").alias("cid"), week_start(F.col("created_date_local")).alias("wk"), "driver_id", "driver_car_id"
    ).agg(
        F.sum(online_minutes()).alias("online_min"),
        F.sum("has_order").alias("busy_min"),
        F.sum("gmv_eur").alias("gmv"),
        F.sum("finished_rides").alias("rides"),
        F.sum(cancellations()).alias("cxl"),
    )
    weekly = per_pair.groupBy("cid", "wk").agg(
        F.count_distinct(F.when(F.col("driver_car_id") > 0, F.col("driver_car_id"))).alias("cars"),
        F.count_distinct("driver_id").alias("drivers"),
        *[F.sum(c).alias(c) for c in ("online_min", "busy_min", "gmv", "rides", "cxl")],
    )
    peak = (
        in_roster(hourly, fleets)
        .groupBy(F.col("company_id").alias("pcid"), week_start(F.col("created_hour_local")).alias("pwk"))
        .agg(F.sum(F.when(is_peak(F.col("created_hour_local"), schedule), online_minutes()).otherwise(F.lit(0))).alias("peak_min"))
    )
    joined = weekly.join(peak, (F.col("cid") == F.col("pcid")) & (F.col("wk") == F.col("pwk")), "left")
    return joined.select(
        "cid",
        "wk",
        "cars",
        "drivers",
        hours(F.col("online_min")).alias("oh"),
        hours(F.col("busy_min")).alias("busy"),
        hours(F.col("peak_min")).alias("peak"),
        F.col("gmv").cast("decimal(28,2)").alias("gmv"),
        "rides",
        "cxl",
    )


def with_month_totals(df: DataFrame, sums: dict[str, str]) -> DataFrame:
    """``df`` with the sum of each column over its month, named as in ``sums``.

    The totals are one grouped row per month, so the table joined back is
    bounded by the calendar and is broadcast; a window over the month would
    instead send every row of a month to one task.
    """
    totals = df.groupBy(F.col("ym").alias("t_ym")).agg(*[F.sum(c).alias(t) for c, t in sums.items()])
    return df.join(F.broadcast(totals), F.col("ym").eqNullSafe(F.col("t_ym"))).drop("t_ym")


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``; a large group never reaches one task whole."""
    return first_rows_per_group(df, group, order, k, rank_col)


def fleet_top_cars_month(car_month: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_per_group(car_month, ["ym", "cid"], [F.col("gmv").desc_nulls_last(), F.col("id").asc()], k)
    return ranked.select("ym", "cid", "rank", "id", "reg", "gmv", "oh")


def fleet_top_drivers_month(driver_month: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_per_group(driver_month, ["ym", "cid"], [F.col("gmv").desc_nulls_last(), F.col("id").asc()], k)
    return ranked.select("ym", "cid", "rank", "id", "name", "gmv", "oh")


def peak_hour_heatmap(hourly: DataFrame, fleets: DataFrame, schedule=PEAK_SCHEDULE) -> DataFrame:
    """Online and busy minutes per fleet, weekday and local hour, with the schedule flag."""
    ts = F.col("created_hour_local")
    facts = in_roster(hourly, fleets)
    cells = facts.groupBy(F.col("company_id").alias("cid"), F.dayofweek(ts).alias("dow"), F.hour(ts).alias("hour")).agg(
        F.sum(online_minutes()).alias("online"), F.sum("has_order").alias("busy"), F.count("*").alias("rows")
    )
    return cells.select("cid", "dow", "hour", "online", "busy", "rows", _cell_is_peak(schedule).alias("is_peak"))


def _cell_is_peak(schedule=PEAK_SCHEDULE) -> F.Column:
    cond = F.lit(False)
    for day, ranges in sorted(schedule.items()):
        for lo, hi in ranges:
            cond = cond | ((F.col("dow") == day) & F.col("hour").between(lo, hi))
    return cond


def peak_schedule_fit(heatmap: DataFrame, fleets: DataFrame, schedule=PEAK_SCHEDULE, cells: int = 84) -> DataFrame:
    """Share of online minutes the best ``cells`` weekday-hours would capture, against the schedule.

    Each fleet's 168 cells are generated by ``explode`` (cells without rows
    count 0), ranked by online minutes, ties by weekday then hour. Every fleet of
    the roster has a row; its shares are NULL when it was never online.
    """
    fleet_ids = fleets.select(F.col("company_id").alias("cid")).distinct()
    grid = fleet_ids.select("cid", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("cell")).select(
        "cid", (F.floor(F.col("cell") / 24) + 1).cast("int").alias("dow"), (F.col("cell") % 24).cast("int").alias("hour")
    )
    filled = grid.join(heatmap.select("cid", "dow", "hour", "online"), ["cid", "dow", "hour"], "left").withColumn(
        "online", F.coalesce(F.col("online"), F.lit(0))
    )
    current = [(d - 1) * 24 + h for d, h in peak_cells(schedule)]
    filled = filled.withColumn("current", ((F.col("dow") - 1) * 24 + F.col("hour")).isin(current))
    w = Window.partitionBy("cid").orderBy(F.col("online").desc(), "dow", "hour")
    ranked = filled.withColumn("best", F.row_number().over(w) <= cells)
    agg = ranked.groupBy("cid").agg(
        F.sum("online").alias("total"),
        F.sum(F.when(F.col("best"), F.col("online")).otherwise(0)).alias("best_online"),
        F.sum(F.when(F.col("current"), F.col("online")).otherwise(0)).alias("current_online"),
        F.count_if(F.col("best") & F.col("current")).cast("int").alias("overlap"),
    )
    total = F.when(F.col("total") != 0, F.col("total").cast("double"))
    return agg.select(
        "cid",
        (F.col("best_online") / total).alias("best_share"),
        (F.col("current_online") / total).alias("current_share"),
        "overlap",
    )


def driver_car_sharing(activity: DataFrame) -> DataFrame:
    """Cars driven by two or more drivers in a week, and drivers of two or more cars."""
    facts = activity.filter(F.col("driver_car_id") > 0).select(
        "driver_id", "driver_car_id", "created_date_local", week_start(F.col("created_date_local")).alias("wk")
    )
    cars = facts.groupBy(F.col("driver_car_id").alias("entity"), "wk").agg(
        F.count_distinct("driver_id").alias("n"), F.count_distinct("created_date_local").alias("days")
    )
    drivers = facts.groupBy(F.col("driver_id").alias("entity"), "wk").agg(
        F.count_distinct("driver_car_id").alias("n"), F.count_distinct("created_date_local").alias("days")
    )
    out = cars.select(F.lit("car").alias("kind"), "*").unionByName(drivers.select(F.lit("driver").alias("kind"), "*"))
    return out.filter(F.col("n") >= 2).select("kind", "entity", "wk", "n", "days")


def fleet_month_share(activity: DataFrame, fleets: DataFrame) -> DataFrame:
    """Each fleet's share of the month's rostered billings, minutes and rides."""
    facts = in_roster(activity, fleets)
    monthly = facts.groupBy(year_month(F.col("created_date_local")).alias("ym"), F.col("company_id").alias("cid")).agg(
        F.sum("gmv_eur").cast("decimal(28,2)").alias("gmv"),
        F.sum(online_minutes()).alias("minutes"),
        F.sum("finished_rides").alias("rides"),
    )
    monthly = with_month_totals(monthly, {"gmv": "t_gmv", "minutes": "t_minutes", "rides": "t_rides"})

    def share(c: str) -> F.Column:
        total = F.col(f"t_{c}")
        return F.when(total != 0, F.col(c).cast("double") / total.cast("double"))

    return monthly.select(
        "ym", "cid", "gmv", "minutes", "rides", share("gmv").alias("gmv_share"), share("minutes").alias("minutes_share"),
        share("rides").alias("rides_share"),
    )


def driver_cancellation_rates(activity: DataFrame, fleets: DataFrame) -> DataFrame:
    """Cancellations by kind relative to accepted tries, per driver and month."""
    names = ("after_accept", "after_arrival", "after_pickup", "noshow", "payment_fail")
    facts = in_roster(activity, fleets)
    monthly = facts.groupBy(year_month(F.col("created_date_local")).alias("ym"), "driver_id").agg(
        F.sum("accepted_orders_tries").alias("acc"),
        *[F.sum(c).alias(n) for c, n in zip(CANCELLATION_COUNTERS, names)],
    )
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    rate = F.when(F.col("acc") != 0, total.cast("double") / F.col("acc").cast("double"))
    return monthly.select("ym", "driver_id", "acc", *names, rate.alias("rate"))


def fleet_week_rollup(car_week: DataFrame, closed_weeks: DataFrame) -> DataFrame:
    """Closed-week billings, hours and rides at fleet-week, fleet, week and overall level."""
    rows = car_week.join(F.broadcast(closed_weeks.select("ym", "wk")), ["ym", "wk"], "left_semi")
    cubed = rows.cube("cid", "wk").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("id").alias("cars"),
        F.round(F.sum("oh"), 1).alias("oh"),
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        F.sum("rides").alias("rides"),
    )
    level = (
        F.when(F.col("gid") == 0, "fleet_week")
        .when(F.col("gid") == 1, "fleet")
        .when(F.col("gid") == 2, "week")
        .otherwise("all")
    )
    return cubed.select(level.alias("level"), "cid", "wk", "cars", "oh", "gmv", "rides")


def fleet_gmv_anomalies(activity: DataFrame, fleets: DataFrame, min_cars: int = 5, z: float = 3.0) -> DataFrame:
    """Car-weeks whose billings lie more than ``z`` standard deviations from their fleet-week mean.

    Statistics are aggregated per fleet-week and joined back, so no window
    has to hold a whole fleet-week.
    """
    facts = in_roster(activity.filter(F.col("driver_car_id") > 0), fleets)
    cw = facts.groupBy(
        F.col("company_id").alias("cid"), week_start(F.col("created_date_local")).alias("wk"), F.col("driver_car_id").alias("id")
    ).agg(F.sum("gmv_eur").cast("double").alias("gmv"))
    cw = cw.filter(F.col("gmv").isNotNull())
    stats = cw.groupBy("cid", "wk").agg(
        F.count("*").alias("n"), F.avg("gmv").alias("mean"), F.stddev_pop("gmv").alias("std")
    ).filter((F.col("n") >= min_cars) & (F.col("std") > 0))
    joined = cw.join(stats, ["cid", "wk"])
    return joined.filter(F.abs(F.col("gmv") - F.col("mean")) > z * F.col("std")).select(
        "cid", "wk", "id", "gmv", "mean", "std", ((F.col("gmv") - F.col("mean")) / F.col("std")).alias("z")
    )


def car_tier_streaks(scorecard: DataFrame) -> DataFrame:
    """Runs of consecutive closed weeks in which a car kept the same tier."""
    latest = scorecard.groupBy("id", "wk").agg(
        F.max_by(F.struct(F.coalesce(F.col("tier"), F.lit("none")).alias("tier"), "fleet_bonus"), "ym").alias("r")
    ).select("id", "wk", "r.tier", "r.fleet_bonus")
    w = Window.partitionBy("id").orderBy("wk")
    starts = latest.withColumn(
        "new",
        (F.lag("wk").over(w).isNull() | (F.date_add(F.lag("wk").over(w), 7) != F.col("wk")) | (F.lag("tier").over(w) != F.col("tier"))).cast("int"),
    ).withColumn("streak", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy("id", "streak").agg(
        F.first("tier").alias("tier"),
        F.min("wk").alias("first_wk"),
        F.max("wk").alias("last_wk"),
        F.count("*").cast("int").alias("weeks"),
        F.sum("fleet_bonus").cast("decimal(30,2)").alias("bonus"),
    ).select("id", "tier", "first_wk", "last_wk", "weeks", "bonus")


def campaign_vs_activity_gap(campaign_weeks: DataFrame, activity_weeks: DataFrame, peak_weeks: DataFrame) -> DataFrame:
    """Official campaign hours and billings against activity figures, per car and closed week."""
    a = activity_weeks.select("ym", "id", "wk", "a_oh", "a_gmv")
    p = peak_weeks.select("ym", "id", "wk", F.col("peak").alias("a_peak"))
    joined = campaign_weeks.join(a, ["ym", "id", "wk"]).join(p, ["ym", "id", "wk"], "left")
    return joined.select(
        "ym",
        "id",
        "wk",
        "a_oh",
        "c_oh",
        (F.col("c_oh") - F.col("a_oh")).alias("d_oh"),
        "a_peak",
        "c_ph",
        (F.col("c_ph") - F.col("a_peak")).alias("d_ph"),
        "a_gmv",
        "c_gmv",
        (F.col("c_gmv") - F.col("a_gmv")).alias("d_gmv"),
    )


def branding_validity_report(campaign_weeks: DataFrame, conditions: DataFrame, allowed) -> DataFrame:
    """Car-weeks whose summed branding percentage is not an allowed value, with the conditions behind it."""
    bad = campaign_weeks.filter(~F.col("brand_pct").isin(*allowed))
    conds = (
        conditions.filter(F.col("pct").isNotNull())
        .groupBy("ym", "id", "wk")
        .agg(F.array_sort(F.collect_set("condition_id")).alias("conditions"))
    )
    joined = bad.join(conds, ["ym", "id", "wk"], "left")
    return joined.select(
        "ym", "id", "wk", "cid", "brand_pct", "brand_amt",
        F.coalesce(F.col("conditions"), F.array().cast("array<bigint>")).alias("conditions"),
    )


def distinct_drivers_approx(activity: DataFrame, fleets: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct drivers and cars per fleet and month from HLL sketches.

    Sketches (``hll_sketch_agg``) merge across partitions and can be stored
    and unioned over long histories; at ``lg_k`` 14 the relative error is
    about 0.8 %, and small sets are counted exactly (list mode).
    """
    facts = in_roster(activity, fleets)
    car = F.when(F.col("driver_car_id") > 0, F.col("driver_car_id"))
    agg = facts.groupBy(year_month(F.col("created_date_local")).alias("ym"), F.col("company_id").alias("cid")).agg(
        F.hll_sketch_agg("driver_id", lg_k).alias("d_sketch"), F.hll_sketch_agg(car, lg_k).alias("c_sketch")
    )
    return agg.select(
        "ym",
        "cid",
        F.hll_sketch_estimate("d_sketch").alias("drivers"),
        F.coalesce(F.hll_sketch_estimate("c_sketch"), F.lit(0)).cast("long").alias("cars"),
    )


def car_week_gmv_quantiles_approx(activity: DataFrame, fleets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of car-week billings and online minutes per fleet and week."""
    facts = in_roster(activity.filter(F.col("driver_car_id") > 0), fleets)
    cw = facts.groupBy(
        F.col("company_id").alias("cid"), week_start(F.col("created_date_local")).alias("wk"), "driver_car_id"
    ).agg(F.sum("gmv_eur").cast("double").alias("gmv"), F.sum(online_minutes()).cast("double").alias("online"))
    q = cw.groupBy("cid", "wk").agg(
        F.count("*").alias("cars"),
        F.percentile_approx("gmv", [0.5, 0.9], accuracy).alias("g"),
        F.percentile_approx("online", [0.5, 0.9], accuracy).alias("o"),
    )
    return q.select(
        "cid", "wk", "cars",
        F.col("g")[0].alias("gmv_p50"), F.col("g")[1].alias("gmv_p90"),
        F.col("o")[0].alias("online_p50"), F.col("o")[1].alias("online_p90"),
    )


def heavy_driver_months(activity: DataFrame, fleets: DataFrame, share: float = 0.005) -> DataFrame:
    """Drivers whose rides are at least ``share`` of the month's rostered rides.

    One scan with map-side partial sums per driver and month; the month
    totals come from the same reduced rows, so no second pass over the data.
    The sums are exact, which lies within any heavy-hitter error bound.
    """
    facts = in_roster(activity, fleets)
    per = facts.groupBy(year_month(F.col("created_date_local")).alias("ym"), "driver_id").agg(
        F.sum(F.coalesce(F.col("finished_rides"), F.lit(0))).alias("rides")
    )
    # The share is compared as an exact decimal, so a driver at exactly the
    # threshold is kept whatever the month total.
    return with_month_totals(per, {"rides": "total"}).filter(
        (F.col("total") > 0) & (F.col("rides") >= F.lit(Decimal(str(share))) * F.col("total"))
    ).select("ym", "driver_id", "rides")


def driver_shifts(hourly: DataFrame, schedule=PEAK_SCHEDULE) -> DataFrame:
    """Runs of consecutive online wall-clock hours per driver, with minutes, peak hours and cars.

    Hours with online minutes are summed per driver and hour first; a window
    per driver then marks where a run starts (gaps and islands), and the
    run id is joined back to the rows to count distinct cars.
    """
    ts = F.col("created_hour_local")
    rows = hourly.filter(
        F.col("has_order").isNotNull() & F.col("waiting_orders").isNotNull() & (online_minutes() > 0)
    )
    per_hour = rows.groupBy("driver_id", "created_hour_local").agg(
        F.sum(online_minutes()).alias("online_min"), F.sum("has_order").alias("busy_min")
    )
    w = Window.partitionBy("driver_id").orderBy("created_hour_local")
    prev = F.lag(ts).over(w)
    starts = per_hour.withColumn(
        "new", (prev.isNull() | (prev + F.expr("INTERVAL 1 HOUR") != ts)).cast("int")
    ).withColumn("shift", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    shifts = starts.groupBy("driver_id", "shift").agg(
        F.min(ts).alias("shift_start"),
        (F.max(ts) + F.expr("INTERVAL 1 HOUR")).alias("shift_end"),
        F.count("*").cast("int").alias("hours"),
        F.sum("online_min").alias("online_min"),
        F.sum("busy_min").alias("busy_min"),
        F.count_if(is_peak(ts, schedule)).cast("int").alias("peak_hours"),
    )
    cars = (
        rows.filter(F.col("driver_car_id") > 0)
        .select("driver_id", "created_hour_local", "driver_car_id")
        .join(starts.select("driver_id", "created_hour_local", "shift"), ["driver_id", "created_hour_local"])
        .groupBy("driver_id", "shift")
        .agg(F.count_distinct("driver_car_id").alias("cars"))
    )
    out = shifts.join(cars, ["driver_id", "shift"], "left")
    return out.select(
        "driver_id", "shift_start", "shift_end", "hours", "online_min", "busy_min", "peak_hours",
        F.coalesce(F.col("cars"), F.lit(0)).cast("long").alias("cars"),
    )
