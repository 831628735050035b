"""Billings estimated by weekday and hour, which no table records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import PEAK_SCHEDULE
from fleetpulse.functions.dates import week_start
from fleetpulse.functions.peak import peak_cells
from fleetpulse.operators.roster import in_roster


def billing_by_hour(activity: DataFrame, hourly: DataFrame, fleets: DataFrame, schedule=PEAK_SCHEDULE) -> DataFrame:
    """Each driver's weekly billings spread over the hours of that week in proportion to the minutes on an order.

    Returns ``cid, dow, hour, gmv, is_peak``, and for each fleet a row without hour that
    holds the billings of weeks without such minutes. A fleet's rows add up to its billings.
    Only weekly sums are held in memory: the hourly rows stream past them, each taking its share.
    """

    def week(date: str):
        return ["driver_id", F.coalesce("driver_car_id", F.lit(0)).alias("car"), F.col("driver_car_id").isNull().alias("no_car"), F.col("company_id").alias("cid"), week_start(F.col(date)).alias("wk")]

    keys = ["driver_id", "car", "no_car", "cid", "wk"]
    at = F.col("created_hour_local")
    hours = in_roster(hourly, fleets).select(*week("created_hour_local"), F.dayofweek(at).alias("dow"), F.hour(at).alias("hour"), F.coalesce("has_order", F.lit(0)).alias("minutes"))
    billed = in_roster(activity, fleets).groupBy(*week("created_date_local")).agg(F.sum("gmv_eur").alias("gmv"))
    weeks = hours.groupBy(*keys).agg(F.sum("minutes").alias("total")).unionByName(billed, allowMissingColumns=True).groupBy(*keys).agg(
        F.sum("total").alias("total"), F.coalesce(F.sum("gmv").cast("double"), F.lit(0.0)).alias("billed")
    )
    share = F.when(F.col("total") > 0, F.col("billed") * F.col("minutes") / F.col("total")).otherwise(0.0)
    placed = hours.join(weeks.hint("shuffle_hash"), keys).select("cid", "dow", "hour", share.alias("gmv"))
    unplaced = weeks.filter("total IS NULL OR total <= 0").select("cid", F.col("billed").alias("gmv"))
    rest = unplaced.unionByName(fleets.select(F.col("company_id").alias("cid"), F.lit(0.0).alias("gmv")))
    peak = [24 * day + hour for day, hour in peak_cells(schedule)]
    every = placed.unionByName(rest, allowMissingColumns=True).groupBy("cid", "dow", "hour").agg(F.sum("gmv").alias("gmv"))
    return every.withColumn("is_peak", (24 * F.col("dow") + F.col("hour")).isin(peak))
