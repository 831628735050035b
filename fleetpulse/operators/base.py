"""The report's shared base: unrounded sums from which every activity dataset can be read.

One row per driver, car, fleet, calendar month and week. Weeks that span two months are
two rows, so both weekly and monthly figures are sums of whole rows, for any report date.
Two bases, say of rows that landed on different days, add up to that of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import PEAK_SCHEDULE
from fleetpulse.functions.dates import week_start, year_month
from fleetpulse.functions.measures import online_minutes
from fleetpulse.functions.peak import is_peak
from fleetpulse.operators.activity import MEASURE_SUMS, activity_measures, measure_sums
from fleetpulse.operators.peak import peak_minutes
from fleetpulse.operators.roster import in_roster

BASE_KEYS = ["driver_id", "driver_car_id", "company_id", "ym", "wk"]
SUMMED = {"online_min": "long", "busy_min": "long", "gmv": "decimal(28,2)", "rides": "long", "acc": "long", "cxl": "long", "daily_rows": "long", "peak_min": "long", "hourly_rows": "long"}
BASE_COLUMNS = [*BASE_KEYS, *MEASURE_SUMS, "rode", "daily_rows", "peak_min", "hourly_rows"]


def add_up(rows: DataFrame, keys: list[str] = BASE_KEYS) -> DataFrame:
    """One row per key of several bases. Sums skip nulls and are null without a value."""
    return rows.groupBy(*keys).agg(*(F.sum(c).cast(t).alias(c) for c, t in SUMMED.items()), F.max("rode").alias("rode"))


def report_base(activity: DataFrame, hourly: DataFrame, schedule=PEAK_SCHEDULE, by: tuple[str, ...] = ()) -> DataFrame:
    """The base of daily and hourly rows, all fleets; each table is read once. Columns ``by`` of both tables join the key."""

    def key(date: str):
        return [*by, "driver_id", "driver_car_id", "company_id", year_month(F.col(date).cast("date")).alias("ym"), week_start(F.col(date)).alias("wk")]

    daily = activity_measures(activity).groupBy(*key("created_date_local")).agg(
        *measure_sums(), F.max(F.coalesce(F.col("finished_rides") > 0, F.lit(False))).alias("rode"), F.count("*").alias("daily_rows")
    )
    peak = hourly.withColumns({"online": online_minutes(), "is_peak": is_peak(F.col("created_hour_local"), schedule)}).groupBy(*key("created_hour_local")).agg(F.sum(peak_minutes()).alias("peak_min"), F.count("*").alias("hourly_rows"))
    both = daily.withColumns({"peak_min": F.lit(None).cast("long"), "hourly_rows": F.lit(0).cast("long")}).unionByName(
        peak.withColumns({c: F.lit(None).cast(SUMMED[c]) for c in MEASURE_SUMS} | {"rode": F.lit(False), "daily_rows": F.lit(0).cast("long")})
    )
    return add_up(both, [*by, *BASE_KEYS]).select(*by, *BASE_COLUMNS)


class BaseSums:
    """The sums that the report's datasets start from, for rostered fleets, read from a base."""

    def __init__(self, base: DataFrame, fleets: DataFrame):
        rostered = in_roster(base, fleets)
        self.daily, self.hourly = rostered.filter("daily_rows > 0"), rostered.filter("hourly_rows > 0")

    @staticmethod
    def _sum(rows: DataFrame, *keys) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in MEASURE_SUMS), F.max("rode").alias("any_ride"))

    @staticmethod
    def _month() -> F.Column:
        return F.to_date("ym", "yyyy-MM").alias("month_s")

    def car_weeks(self) -> DataFrame:
        return self._sum(self.daily.filter("driver_car_id > 0"), F.col("driver_car_id").alias("id"), F.col("company_id").alias("cid"), "wk")

    def car_months(self) -> DataFrame:
        return self._sum(self.daily.filter("driver_car_id > 0"), F.col("driver_car_id").alias("id"), F.col("company_id").alias("cid"), self._month())

    def driver_months(self) -> DataFrame:
        return self._sum(self.daily, F.col("driver_id").alias("id"), F.col("company_id").alias("cid"), self._month())

    def months_by_car(self) -> DataFrame:
        return self._sum(self.daily.filter("driver_car_id > 0"), self._month(), "driver_car_id")

    def car_peak_weeks(self) -> DataFrame:
        return self.hourly.filter("driver_car_id > 0").groupBy(F.col("driver_car_id").alias("id"), "wk").agg(F.sum("peak_min").alias("peak_min"))

    def driver_peak_months(self) -> DataFrame:
        return self.hourly.groupBy(F.col("driver_id").alias("id"), self._month()).agg(F.sum("peak_min").alias("peak_min"))
