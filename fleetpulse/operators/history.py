"""Weekly figures as they were known at any earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.dates import utc_date, week_start
from fleetpulse.functions.measures import hours, money
from fleetpulse.operators.activity import activity_measures, measure_sums
from fleetpulse.operators.roster import in_roster


def car_week_history(activity: DataFrame, fleets: DataFrame) -> DataFrame:
    """Every version of a car's weekly figures, with the landing dates between which it was valid.

    Rows are first summed per landing date, so the running sums meet one row for each date
    on which anything landed for the car and week.
    """
    keys = ["id", "cid", "wk"]
    rostered = activity_measures(in_roster(activity.filter("driver_car_id > 0"), fleets))
    landed = rostered.groupBy(
        F.col("driver_car_id").alias("id"), F.col("company_id").alias("cid"), week_start(F.col("created_date_local")).alias("wk"), utc_date(F.col("loaded_at")).alias("valid_from")
    ).agg(*measure_sums())
    by_date = Window.partitionBy(*keys).orderBy("valid_from")
    so_far = {c: F.sum(c).over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for c in ("online_min", "busy_min", "gmv", "rides")}
    known = landed.select(*keys, "valid_from", *(c.alias(n) for n, c in so_far.items())).select(
        *keys, "valid_from", F.struct(hours(F.col("online_min")).alias("oh"), hours(F.col("busy_min")).alias("busy"), money(F.col("gmv")).alias("gmv"), "rides").alias("figures")
    )
    versions = known.withColumn("_before", F.lag("figures").over(by_date)).filter("_before IS NULL OR NOT figures <=> _before")
    return versions.select(*keys, "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), "figures.*")
