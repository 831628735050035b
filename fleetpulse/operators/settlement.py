"""Questions about settled and payable bonuses: corrections, traced payouts, other thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import AGREEMENT_TIERS, UNPAID_BONUS_STATES
from fleetpulse.functions.dates import MICROS_PER_DAY, day_start_micros, utc_to_local
from fleetpulse.operators.agreement import bonus_at
from fleetpulse.operators.campaigns import payouts

#: Hours into the Monday after a week, UTC, at which the week is settled.
SETTLED_AT = 16


def known_at_settlement(landed: Column, wk: Column) -> Column:
    """Whether a row of week ``wk`` had landed when that week was settled."""
    return F.unix_micros(landed) <= day_start_micros(wk) + 7 * MICROS_PER_DAY + SETTLED_AT * MICROS_PER_DAY // 24


def bonus_corrections(settled: DataFrame, current: DataFrame) -> DataFrame:
    """Per ``ym, cid, wk`` the bonuses of two scorecards, their difference and the cars that differ."""
    none = F.lit(0).cast("decimal(20,2)")
    keys = ["ym", "cid", "wk", "id"]
    both = settled.select(*keys, F.col("fleet_bonus").alias("settled"), none.alias("current")).unionByName(
        current.select(*keys, none.alias("settled"), F.col("fleet_bonus").alias("current"))
    )
    by_car = both.groupBy(*keys).agg(F.sum("settled").alias("settled"), F.sum("current").alias("current"))
    fleets = by_car.groupBy("ym", "cid", "wk").agg(
        F.sum("settled").cast("decimal(30,2)").alias("settled"),
        F.sum("current").cast("decimal(30,2)").alias("current"),
        F.count_if(F.col("settled") != F.col("current")).alias("cars_changed"),
    )
    correction = (F.col("current") - F.col("settled")).cast("decimal(30,2)").alias("correction")
    return fleets.select("ym", "cid", "wk", "settled", "current", correction, "cars_changed")


def payout_trace(bonus: DataFrame, calculation: DataFrame, enrollments: DataFrame, time_zone: str = "Europe/Madrid") -> DataFrame:
    """For every payout the first reason why it doesn't count, or the number of conditions that it is the amount of.

    A car's condition in a period counts the greatest payable amount among its calculations,
    the payout with the least id among equal ones. ``enrollments`` are the branding
    enrollments of rostered cars. See ``campaign_car_week`` for how counted amounts add up.
    """
    used = calculation.filter("bonus_id IS NOT NULL").select("bonus_id", "period_enrollment_id", "condition_id").distinct()
    periods = enrollments.select(F.col("id").alias("enrollment"), "target_id", utc_to_local(F.col("start"), time_zone).cast("date").alias("wk"))
    group = ["target_id", "wk", "condition_id"]
    reached = used.join(periods, F.col("period_enrollment_id") == F.col("enrollment")).select("bonus_id", *group).distinct()
    paid = payouts(bonus).withColumn("payable", F.coalesce(~F.col("b_state").isin(*UNPAID_BONUS_STATES), F.lit(True)))
    amounts = paid.filter("payable AND b_amount IS NOT NULL").select(F.col("b_id").alias("bonus_id"), "b_amount")
    greatest = reached.join(amounts, "bonus_id").groupBy(*group).agg(F.min(F.struct((-F.col("b_amount")).alias("less"), "bonus_id")).alias("_first"))
    facts = (
        used.select("bonus_id", F.lit(1).alias("calculated"), F.lit(0).alias("in_scope"), F.lit(0).alias("counted"))
        .unionByName(reached.select("bonus_id", F.lit(0).alias("calculated"), F.lit(1).alias("in_scope"), F.lit(0).alias("counted")))
        .unionByName(greatest.select("_first.bonus_id", F.lit(0).alias("calculated"), F.lit(0).alias("in_scope"), F.lit(1).alias("counted")))
        .groupBy("bonus_id")
        .agg(F.max("calculated").alias("calculated"), F.max("in_scope").alias("in_scope"), F.sum("counted").alias("groups"))
    )
    reason = (
        F.when(F.col("calculated").isNull(), "no_calculation")
        .when(F.col("in_scope") == 0, "out_of_scope")
        .when(~F.col("payable"), "not_payable")
        .when(F.col("b_amount").isNull(), "no_amount")
        .when(F.col("groups") == 0, "smaller")
        .otherwise("counted")
    )
    traced = paid.withColumnRenamed("b_id", "bonus_id").join(facts, "bonus_id", "left")
    return traced.select("bonus_id", reason.alias("reason"), F.col("b_amount").alias("amount"), F.coalesce("groups", F.lit(0)).cast("long").alias("groups"))


def threshold_grid(scorecard: DataFrame, most: int = 60, min_ar: float = 85.0, tiers=AGREEMENT_TIERS) -> DataFrame:
    """Car-weeks that would qualify at other hour thresholds, and what they would cost at each tier's rate.

    Each row falls into the last pair of thresholds that it reaches; the sums of all pairs
    below are then running sums over the grid, first along one threshold and then the other.
    """
    whole = {name: F.least(F.floor(column), F.lit(most)).cast("int") for name, column in (("oh_min", "oh"), ("ph_min", "ph"))}
    costs = {f"cost_{t.rate[2:]}": bonus_at(F.lit(t.rate).cast("decimal(4,2)")) for t in sorted(tiers, key=lambda t: t.rate)}
    own = scorecard.filter((F.col("ar") >= min_ar) & (F.col("oh") >= 0) & (F.col("ph") >= 0)).select(
        *(c.alias(n) for n, c in whole.items()), F.lit(1).alias("car_weeks"), F.coalesce(F.col("gmv").cast("decimal(20,2)"), F.lit(0)).alias("gmv"), *(c.alias(n) for n, c in costs.items())
    )
    types = {"car_weeks": "long", "gmv": "decimal(30,2)"} | dict.fromkeys(costs, "decimal(30,2)")
    steps = F.sequence(F.lit(0), F.lit(most))
    pairs = scorecard.sparkSession.range(1).select(F.explode(steps).alias("oh_min")).select("oh_min", F.explode(steps).alias("ph_min"))
    every = own.unionByName(pairs, allowMissingColumns=True).groupBy("oh_min", "ph_min").agg(*(F.sum(c).cast(t).alias(c) for c, t in types.items()))
    for along, across in (("oh_min", "ph_min"), ("ph_min", "oh_min")):
        from_here = Window.partitionBy(across).orderBy(F.desc(along)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        every = every.select("oh_min", "ph_min", *(F.coalesce(F.sum(c).over(from_here), F.lit(0)).cast(t).alias(c) for c, t in types.items()))
    return every
