"""Continuously maintained report figures with Structured Streaming.

Sources are landing folders of Parquet files read with declared schemas,
``maxFilesPerTrigger`` files per micro-batch. Aggregation state lives in the
stream's checkpoint, so a restart resumes from saved progress without losing
or double counting rows. No watermark is set: late rows must update old weeks
rather than be dropped, so state is kept per key for the whole history (it is
the size of the result table) and lives in the RocksDB state store on
executor disk.

Each micro-batch emits the current value of the keys it changed (``update``
mode). ``foreachBatch`` merges them into the result table by key
(``sources.keyed``), which skips an epoch that it already holds, so a replay
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import PEAK_SCHEDULE
from fleetpulse.functions.dates import day_start_micros, utc_to_local, week_start
from fleetpulse.functions.measures import hours, online_minutes
from fleetpulse.functions.peak import is_peak
from fleetpulse.operators.campaigns import calculation_figures, campaign_car_week, with_payout
from fleetpulse.operators.roster import in_roster
from fleetpulse.sources.keyed import KeyedTable, latest
from fleetpulse.sources.schemas import ACTIVITY, ACTIVITY_HOURLY, CALCULATION

MICROS_PER_DAY = 86_400_000_000


def read_landing(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream. Each batch takes all new files, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def upsert_epochs(table_dir: str, keys: list[str]):
    """``foreachBatch`` function that replaces the rows of each epoch's keys."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, table_dir, keys)
        table.merge(batch.withColumn("epoch", F.lit(epoch_id).cast("long")), latest("epoch"), f"{epoch_id:012d}")

    return write


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keeps aggregation state in RocksDB unless the session chose a provider.

    State here grows with the result table (every car and week ever seen), so
    it is kept on executor disk rather than in executor memory. A restarted
    stream keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, DEFAULT_STATE_PROVIDER) == DEFAULT_STATE_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE_PROVIDER)


def _start(agg: DataFrame, keys: list[str], checkpoint_dir: str, table_dir: str, once: bool) -> StreamingQuery:
    use_disk_state(agg.sparkSession)
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert_epochs(table_dir, keys))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    return KeyedTable(spark, table_dir, keys).read().drop("epoch")


CAR_WEEKS, PEAK_WEEKS, LANDED_DATES, CONDITIONS = ["id", "cid", "wk"], ["id", "wk"], ["tbl", "created"], ["id", "wk", "condition_id"]


# --- weekly car totals from daily activity -------------------------------------


def car_week_activity_stream(
    spark: SparkSession, landing: str, fleets: DataFrame, checkpoint_dir: str, table_dir: str, once: bool = True
) -> StreamingQuery:
    """Keeps weekly minutes, billings, rides and row counts per car, fleet and week current."""
    src = read_landing(spark, landing, ACTIVITY)
    facts = in_roster(src.filter(F.col("driver_car_id") > 0), fleets)
    agg = facts.groupBy(
        F.col("driver_car_id").alias("id"), F.col("company_id").alias("cid"), week_start(F.col("created_date_local")).alias("wk")
    ).agg(
        F.sum(online_minutes()).alias("online_min"),
        F.sum("has_order").alias("busy_min"),
        F.sum("gmv_eur").alias("gmv"),
        F.sum("finished_rides").alias("rides"),
        F.count("*").alias("rows"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return _start(agg, CAR_WEEKS, checkpoint_dir, table_dir, once)


def car_week_activity_result(spark: SparkSession, table_dir: str) -> DataFrame:
    cur = current_rows(spark, table_dir, CAR_WEEKS)
    return cur.select(
        "id", "cid", "wk",
        hours(F.col("online_min")).alias("oh"), hours(F.col("busy_min")).alias("busy"),
        F.col("gmv").cast("decimal(28,2)").alias("gmv"), "rides", "rows", "last_loaded",
    )


# --- weekly peak hours from hourly activity ------------------------------------


def hourly_peak_stream(
    spark: SparkSession, landing: str, checkpoint_dir: str, table_dir: str, once: bool = True, schedule=PEAK_SCHEDULE
) -> StreamingQuery:
    """Keeps online and peak minutes per car and week current."""
    src = read_landing(spark, landing, ACTIVITY_HOURLY).filter(F.col("driver_car_id") > 0)
    online = online_minutes()
    agg = src.groupBy(F.col("driver_car_id").alias("id"), week_start(F.col("created_hour_local")).alias("wk")).agg(
        F.sum(online).alias("online_min"),
        F.sum(F.when(is_peak(F.col("created_hour_local"), schedule), online)).alias("peak_min"),
        F.count("*").alias("rows"),
    )
    return _start(agg, PEAK_WEEKS, checkpoint_dir, table_dir, once)


def hourly_peak_result(spark: SparkSession, table_dir: str) -> DataFrame:
    cur = current_rows(spark, table_dir, PEAK_WEEKS)
    return cur.select(
        "id", "wk", hours(F.col("online_min")).alias("online"),
        F.coalesce(hours(F.col("peak_min")), F.lit(0.0)).alias("peak"), "rows",
    )


# --- landing progress per local date -------------------------------------------


def freshness_monitor_stream(
    spark: SparkSession, activity_landing: str, hourly_landing: str, checkpoint_dir: str, table_dir: str, once: bool = True
) -> StreamingQuery:
    """Tracks rows landed, first and last load time and late rows per table and local date."""
    a = read_landing(spark, activity_landing, ACTIVITY).select(
        F.lit("activity").alias("tbl"), F.col("created_date_local").alias("created"), "loaded_at"
    )
    h = read_landing(spark, hourly_landing, ACTIVITY_HOURLY).select(
        F.lit("activity_hourly").alias("tbl"), F.col("created_hour_local").cast("date").alias("created"), "loaded_at"
    )
    late = F.unix_micros(F.col("loaded_at")) > day_start_micros(F.col("created")) + F.lit(2 * MICROS_PER_DAY)
    agg = a.unionByName(h).groupBy("tbl", "created").agg(
        F.count("*").alias("rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count_if(late).alias("late_rows"),
    )
    return _start(agg, LANDED_DATES, checkpoint_dir, table_dir, once)


def freshness_monitor_result(spark: SparkSession, table_dir: str) -> DataFrame:
    cur = current_rows(spark, table_dir, LANDED_DATES)
    return cur.select("tbl", "created", "rows", "first_loaded", "last_loaded", "late_rows")


# --- branding campaign figures from calculations --------------------------------


def campaign_condition_stream(
    spark: SparkSession,
    landing: str,
    enrollments: DataFrame,
    bonus: DataFrame,
    bonus_condition: DataFrame,
    checkpoint_dir: str,
    table_dir: str,
    once: bool = True,
    time_zone: str = "Europe/Madrid",
) -> StreamingQuery:
    """Keeps per car, period date and condition the maxima of payouts and official figures current.

    ``enrollments`` are the branding car enrollments of rostered cars
    (``id, target_id, start, car_company``), joined statically to each
    micro-batch of calculations; maxima make arrival order irrelevant.
    """
    calc = calculation_figures(read_landing(spark, landing, CALCULATION))
    joined = calc.join(enrollments, F.col("period_enrollment_id") == F.col("id"))
    enriched = with_payout(joined, bonus, bonus_condition, row_id="calc_id").select(
        F.col("target_id").alias("id"),
        utc_to_local(F.col("start"), time_zone).cast("date").alias("wk"),
        "condition_id", "car_company", "amt", "pct", "c_oh", "c_ph", "c_ar", "c_gmv",
    )
    agg = enriched.groupBy("id", "wk", "condition_id").agg(
        F.max("car_company").alias("c_cid"),
        *[F.max(c).alias(c) for c in ("amt", "pct", "c_oh", "c_ph", "c_ar", "c_gmv")],
    )
    return _start(agg, CONDITIONS, checkpoint_dir, table_dir, once)


def campaign_car_week_result(spark: SparkSession, table_dir: str, car: DataFrame) -> DataFrame:
    cond = current_rows(spark, table_dir, CONDITIONS)
    return campaign_car_week(cond, car, keys=("id", "wk"))
