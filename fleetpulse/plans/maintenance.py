"""Table maintenance jobs: validation, de-duplication, batch ingest, merges and restatements.

Jobs that write take an output folder; their registered forms create a fresh
folder under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.dates import utc_instant, week_start
from fleetpulse.functions.measures import hours, money, online_minutes
from fleetpulse.functions.peak import is_peak
from fleetpulse.operators import activity as A
from fleetpulse.operators import quality as Q
from fleetpulse.operators.roster import in_roster, roster_diff
from fleetpulse.plans.context import ReportContext, config_for
from fleetpulse.session import new_run_dir
from fleetpulse.sources import parts
from fleetpulse.sources.keyed import KeyedTable, latest, sums
from fleetpulse.sources.tables import Tables

# --- validation ---------------------------------------------------------------


def _validate(spark: SparkSession, clean: DataFrame, quarantine: DataFrame, out_dir: str) -> DataFrame:
    clean.write.mode("errorifexists").parquet(os.path.join(out_dir, "clean"))
    quarantine.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def activity_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Splits daily activity into clean rows and a quarantine with one row per failed rule."""
    out_dir = out_dir or new_run_dir(spark, "activity_validation")
    clean, quarantine = Q.validate_activity(Tables(spark, data_dir).activity)
    return _validate(spark, clean, quarantine, out_dir)


def hourly_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Splits hourly activity into clean rows and a quarantine, including clock-change checks."""
    out_dir = out_dir or new_run_dir(spark, "hourly_validation")
    clean, quarantine = Q.validate_hourly(Tables(spark, data_dir).activity_hourly)
    return _validate(spark, clean, quarantine, out_dir)


# --- de-duplication -----------------------------------------------------------


def activity_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes both activity tables without exact repeats and returns per-date repeat counts."""
    out_dir = out_dir or new_run_dir(spark, "activity_dedup")
    t = Tables(spark, data_dir)
    profiles = []
    for name, date_col in (
        ("activity", F.col("created_date_local")),
        ("activity_hourly", F.col("created_hour_local").cast("date")),
    ):
        df = getattr(t, name)
        counted = df.groupBy(*df.columns).agg(F.count("*").alias("__n")).persist(StorageLevel.MEMORY_AND_DISK)
        counted.drop("__n").write.mode("errorifexists").parquet(os.path.join(out_dir, name))
        profile = counted.groupBy(date_col.alias("created")).agg(
            F.sum("__n").alias("rows"), F.count("*").alias("distinct_rows")
        )
        profiles.append(
            profile.select(
                F.lit(name).alias("tbl"), "created", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")
            )
        )
    out = profiles[0].unionByName(profiles[1])
    out.write.mode("errorifexists").parquet(os.path.join(out_dir, "_profile"))
    return spark.read.parquet(os.path.join(out_dir, "_profile"))


# --- batch ingest -------------------------------------------------------------


def ingest_activity_batches(spark: SparkSession, batches: DataFrame, batch_col: str, table_dir: str) -> list[str]:
    """Lands load batches into the activity table partitioned by local date, each exactly once.

    ``batch_col`` identifies a row's batch; batches applied before are
    skipped, and any batch is written to its own partitions, so replaying a
    batch never counts it twice. Returns the batch ids written.
    """
    return parts.write_parts(spark, batches, table_dir, batch_col, partition_by=("created_date_local",))


def ingested_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed activity table (batch bookkeeping column dropped)."""
    return parts.read_parts(spark, table_dir).drop("part")


def ingest_summary(table: DataFrame) -> DataFrame:
    """Rows and billings per local date of a landed activity table."""
    return table.groupBy(F.col("created_date_local").cast("date").alias("created_date_local")).agg(
        F.count("*").alias("rows"), F.sum("gmv_eur").cast("decimal(28,2)").alias("gmv")
    )


# --- merges -------------------------------------------------------------------


def car_week_totals(activity: DataFrame, fleets: DataFrame) -> DataFrame:
    """Minutes, billings and rides per rostered car, fleet and week."""
    facts = in_roster(activity.filter(F.col("driver_car_id") > 0), fleets)
    return facts.groupBy(
        F.col("driver_car_id").alias("id"), F.col("company_id").alias("cid"), week_start(F.col("created_date_local")).alias("wk")
    ).agg(
        F.sum(online_minutes()).alias("online_min"),
        F.sum("has_order").alias("busy_min"),
        F.sum("gmv_eur").alias("gmv"),
        F.sum("finished_rides").alias("rides"),
    )


def _with_updated(table: KeyedTable, batch: str) -> DataFrame:
    """The rows of ``table`` and whether each key was in ``batch``."""
    touched = table.batch_keys(batch).withColumn("updated", F.lit(True))
    return table.read().join(touched, table.keys, "left").withColumn("updated", F.coalesce("updated", F.lit(False)))


def car_week_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, ["id", "cid", "wk"])


def merge_car_week_totals(spark: SparkSession, batch: DataFrame, fleets: DataFrame, table_dir: str, batch_id: str) -> bool:
    """Merges one batch of activity rows into stored weekly car totals (no-op when already merged)."""
    return car_week_table(spark, table_dir).merge(car_week_totals(batch, fleets), sums("online_min", "busy_min", "gmv", "rides"), batch_id)


def read_car_week_totals(spark: SparkSession, table_dir: str, last_batch: str) -> DataFrame:
    """Stored totals per key, with ``updated`` for keys that received ``last_batch``."""
    return _with_updated(car_week_table(spark, table_dir), last_batch).select(
        "id", "cid", "wk", "online_min", "busy_min", F.col("gmv").cast("decimal(28,2)").alias("gmv"), "rides", "updated"
    )


def car_week_hour_totals(hourly: DataFrame, schedule=None) -> DataFrame:
    """Online and peak minutes and row counts per car and week (any fleet)."""
    from fleetpulse.config import PEAK_SCHEDULE

    facts = hourly.filter(F.col("driver_car_id") > 0)
    online = online_minutes()
    return facts.groupBy(F.col("driver_car_id").alias("id"), week_start(F.col("created_hour_local")).alias("wk")).agg(
        F.coalesce(F.sum(online), F.lit(0)).alias("online_min"),
        F.coalesce(F.sum(F.when(is_peak(F.col("created_hour_local"), schedule or PEAK_SCHEDULE), online)), F.lit(0)).alias("peak_min"),
        F.count("*").alias("rows"),
    )


def merge_car_week_hours(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: str) -> bool:
    return KeyedTable(spark, table_dir, ["id", "wk"]).merge(car_week_hour_totals(batch), sums("online_min", "peak_min", "rows"), batch_id)


def read_car_week_hours(spark: SparkSession, table_dir: str, last_batch: str) -> DataFrame:
    return _with_updated(KeyedTable(spark, table_dir, ["id", "wk"]), last_batch).select("id", "wk", "online_min", "peak_min", "rows", "updated")


def latest_calculations(calculation: DataFrame) -> DataFrame:
    """The latest calculation per enrollment and condition (greatest time, then id)."""
    return calculation.groupBy("period_enrollment_id", "condition_id").agg(
        F.max_by(F.struct("id", "calculated_at", "bonus_id", "calculation_state"), F.struct("calculated_at", "id")).alias("r")
    ).select("period_enrollment_id", "condition_id", "r.*")


def calculation_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, ["period_enrollment_id", "condition_id"])


def merge_calculations(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: str) -> bool:
    """Merges a batch of calculations into the current-state table (no-op when already merged)."""
    rows = latest_calculations(batch).withColumn("source", F.lit(batch_id))
    return calculation_table(spark, table_dir).merge(rows, latest("calculated_at", "id"), batch_id)


def read_calculation_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current state per pair: its latest calculation, with the batch it came from."""
    return calculation_table(spark, table_dir).read().select(
        "period_enrollment_id", "condition_id", "id", "calculated_at", "bonus_id", "calculation_state", "source"
    )


# --- restatement --------------------------------------------------------------


def late_row_restatement(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 11, 11)) -> DataFrame:
    """Weekly car figures that change once rows loaded after the report date are included.

    One scan and one aggregation: each car-week carries its sums over all rows
    and, beside them, over the rows loaded before the report date (conditional
    sums), so the published and the restated figures come from the same pass.
    """
    ctx = ReportContext(spark, data_dir, config_for(as_of))
    early = F.col("loaded_at") < F.lit(utc_instant(as_of))
    facts = A.rostered_activity(ctx.t.activity, ctx.fleets, *ctx.bounds, with_car=True)

    def sums(prefix: str, cond: F.Column | None) -> list[F.Column]:
        pick = (lambda c: F.when(cond, F.col(c))) if cond is not None else F.col
        return [
            F.sum(pick("online_min")).alias(f"{prefix}_min"),
            F.sum(pick("gmv_eur")).alias(f"{prefix}_gmv"),
            F.sum(pick("finished_rides")).alias(f"{prefix}_rides"),
        ]

    weekly = facts.groupBy(
        F.col("driver_car_id").alias("id"),
        F.col("company_id").alias("cid"),
        week_start(F.col("created_date_local")).alias("wk"),
    ).agg(*sums("new", None), *sums("old", early), (F.count_if(early) > 0).alias("in_old"))
    keys = ["ym", "id", "cid", "wk"]
    both = weekly.join(F.broadcast(ctx.calendar.report_weeks.select("ym", "wk")), "wk").select(
        *keys,
        "in_old",
        *[F.when(F.col("in_old"), c).alias(n) for c, n in (
            (hours(F.col("old_min")), "old_oh"), (money(F.col("old_gmv")), "old_gmv"), (F.col("old_rides"), "old_rides")
        )],
        hours(F.col("new_min")).alias("new_oh"),
        money(F.col("new_gmv")).alias("new_gmv"),
        F.col("new_rides").alias("new_rides"),
    )
    differs = (
        ~F.col("old_oh").eqNullSafe(F.col("new_oh"))
        | ~F.col("old_gmv").eqNullSafe(F.col("new_gmv"))
        | ~F.col("old_rides").eqNullSafe(F.col("new_rides"))
    )
    return both.filter(differs).select(*keys, "old_oh", "new_oh", "old_gmv", "new_gmv", "old_rides", "new_rides")


# --- roster -------------------------------------------------------------------


def roster_versions_diff(old_raw: DataFrame, new_raw: DataFrame, label: str = "GROUPA") -> DataFrame:
    """Fleets added, removed or renamed between two raw roster versions."""
    from fleetpulse.operators.roster import roster_fleets

    return roster_diff(roster_fleets(old_raw, label), roster_fleets(new_raw, label))

