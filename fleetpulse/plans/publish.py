"""The weekly job: build every dataset, check readiness, publish one snapshot.

``weekly_report_refresh`` reproduces a full run: roster, calendar, the seven
monthly datasets for every month with a closed week, the freshness gate, and
a new snapshot version written only when the gate is ready. The activity tables are
read once per job, into the sums that all activity datasets share. Exports and the
comparison of two reports build on the same datasets.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators import activity as A
from fleetpulse.operators import peak as P
from fleetpulse.operators.base import report_base
from fleetpulse.operators.calendar import calendars_by_run_date
from fleetpulse.operators.roster import in_roster
from fleetpulse.plans.context import ReportContext, config_for
from fleetpulse.plans.report import readiness
from fleetpulse.session import all_stored, new_run_dir, stored
from fleetpulse.sources import snapshots as S

DATASETS = ("fleets", "cw", "pk", "camp", "cm", "dm", "dp", "pa")

COUNTS_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("ym", T.StringType()), T.StructField("rows", T.LongType())]
)


def is_ready(ctx: ReportContext) -> bool:
    """Runs the freshness gate (one small row) for this context."""
    return bool(readiness(ctx).collect()[0]["ready"])


def with_base(ctx: ReportContext) -> ReportContext:
    """The same report, with the sums of its activity rows stored: one scan of each activity table serves all datasets."""
    daily = A.rostered_activity(ctx.t.activity, ctx.fleets, *ctx.bounds, with_car=False)
    hourly = P.hours_between(in_roster(ctx.t.activity_hourly, ctx.fleets), *ctx.bounds)
    return ReportContext(ctx.spark, ctx.t.data_dir, ctx.cfg, ctx.t, stored(report_base(daily, hourly, ctx.cfg.peak_schedule), "report_base"))


def publish(spark: SparkSession, data_dir: str, out_dir: str, as_of=None) -> DataFrame:
    """Gate, then write all datasets as one new snapshot version under ``out_dir``.

    Returns the rows read back from the new version (``dataset, ym, rows``),
    or no rows when the gate is not ready, in which case nothing is written.
    An empty roster or a calendar without closed weeks is an error.
    """
    ctx = ReportContext(spark, data_dir, config_for(as_of))
    ctx.require_roster_and_weeks()
    if not is_ready(ctx):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    version = S.write_snapshot(spark, with_base(ctx).datasets(), out_dir, ctx.cfg.as_of)
    return S.snapshot_counts(spark, out_dir, version)


def snapshot_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Publishes a snapshot into ``out_dir`` (default: a new folder under the shared folder)."""
    return publish(spark, data_dir, out_dir or new_run_dir(spark, "snapshots"), as_of)


def weekly_report_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """The whole weekly job; see ``publish``."""
    return publish(spark, data_dir, out_dir or new_run_dir(spark, "weekly_report"), as_of)


WINDOW = "concat_ws(' ', ym, span_e) AS campaign_window"


class ReportHistory:
    """The reports of several dates, all read from datasets that are computed once, for the last of them.

    A month's figures do not depend on the report date; only its closed weeks do. So an
    earlier report has the rows of its own months and weeks. Campaign figures join
    enrollments of a window that ends with the last closed week, and are computed for each
    such window (``ym`` and ``span_e``).
    """

    def __init__(self, last: ReportContext, dates: list[dt.date]):
        self.last = with_base(last)  # its bounds hold those of all others
        run_dates = last.spark.createDataFrame([(d,) for d in dates], "as_of date")
        windows = calendars_by_run_date(run_dates, last.cfg.first_month).selectExpr(WINDOW, "pre_s", "span_e").distinct()
        days = windows.select(F.col("campaign_window").alias("ym"), F.explode(F.sequence(F.date_sub("pre_s", 1), F.date_sub("span_e", 1))).alias("day"))
        campaigns = ReportContext(last.spark, last.t.data_dir, last.cfg, last.t)
        campaigns.calendar = replace(last.calendar, enrollment_days=days)
        self.rows = all_stored(self.last.datasets() | {"camp": campaigns.campaign_car_week()}, "report_history")

    def context(self, as_of: dt.date) -> ReportContext:
        return ReportContext(self.last.spark, self.last.t.data_dir, self.last.cfg.with_as_of(as_of), self.last.t, self.last.base)

    def datasets(self, ctx: ReportContext) -> dict[str, DataFrame]:
        """The same rows as ``ctx.datasets()``."""
        months, weeks = F.broadcast(ctx.calendar.months.select("ym")), F.broadcast(ctx.calendar.report_weeks)
        result = {}
        for name, rows in self.rows.items():
            if name == "camp":
                windows = F.broadcast(ctx.calendar.months.selectExpr("ym", WINDOW))
                result[name] = rows.withColumnRenamed("ym", "campaign_window").join(windows, "campaign_window")
            elif name == "fleets":
                result[name] = rows
            else:
                result[name] = rows.join(weeks, ["ym", "wk"], "left_semi") if "wk" in rows.columns else rows.join(months, "ym", "left_semi")
        return {name: rows.select(self.rows[name].columns) for name, rows in result.items()}


def report_history_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: dt.date = dt.date(2026, 6, 8),
    last: dt.date = dt.date(2026, 11, 9),
    workers: int = 4,
) -> DataFrame:
    """Rebuilds the report as published on every Monday from ``first`` to ``last``.

    One snapshot version per ready Monday. A Monday that already has a
    committed version under ``out_dir`` is not rebuilt, so a stopped backfill
    resumes at the first Monday without a finished snapshot. The input tables are read and
    the datasets computed once, whatever the number of Mondays (see ``ReportHistory``).
    """
    out_dir = out_dir or new_run_dir(spark, "report_history")
    mondays = [first + dt.timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]
    history = ReportHistory(ReportContext(spark, data_dir, config_for(last)), mondays)

    def one(monday: dt.date) -> DataFrame:
        version = S.latest_version(spark, out_dir, monday)
        if version is None:
            ctx = history.context(monday)
            ctx.require_roster_and_weeks()
            if is_ready(ctx):
                version = S.write_snapshot(spark, history.datasets(ctx), out_dir, monday)
        if version is None:
            return spark.createDataFrame(
                [(monday, False, None, None, None)], "as_of date, ready boolean, dataset string, ym string, rows bigint"
            )
        counts = S.snapshot_counts(spark, out_dir, version)
        return counts.select(F.lit(monday).alias("as_of"), F.lit(True).alias("ready"), "dataset", "ym", "rows")

    # Mondays are independent reports, each written to its own version
    # folder, so several are built at once: Spark runs the jobs of concurrent
    # driver threads side by side, which keeps the cluster busy while one
    # Monday's small jobs are being planned.
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        parts = list(pool.map(one, mondays))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_json(datasets: dict[str, DataFrame]) -> DataFrame:
    """Every dataset row as one JSON object safe to embed in a web page.

    NULLs are written, dates as ``YYYY-MM-DD``, numbers as JSON numbers, and
    every ``<`` as ``\\u003c`` so the text cannot close a script element.
    """
    parts = []
    for name, df in datasets.items():
        js = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
        parts.append(df.select(F.lit(name).alias("dataset"), F.replace(js, F.lit("<"), F.lit("\\u003c")).alias("json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_export_json(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All published rows serialised as JSON."""
    return export_json(ReportContext(spark, data_dir, config_for(as_of)).datasets())


def snapshot_changes(new: dict[str, DataFrame], old: dict[str, DataFrame]) -> DataFrame:
    """Rows added and removed per dataset, comparing whole rows as multisets.

    Each pair is stacked with a side tag and grouped by the full row, so equal
    rows cancel in one shuffle with partial counting.
    """
    parts = []
    for name in DATASETS:
        n, o = new[name], old[name]
        cols = n.columns
        stacked = n.select(*cols, F.lit(1).alias("__new"), F.lit(0).alias("__old")).unionByName(
            o.select(*cols, F.lit(0).alias("__new"), F.lit(1).alias("__old"))
        )
        per_row = stacked.groupBy(*cols).agg(F.sum("__new").alias("n_new"), F.sum("__old").alias("n_old"))
        diff = per_row.agg(
            F.coalesce(F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))), F.lit(0)).cast("long").alias("added"),
            F.coalesce(F.sum(F.greatest(F.col("n_old") - F.col("n_new"), F.lit(0))), F.lit(0)).cast("long").alias("removed"),
        )
        parts.append(diff.select(F.lit(name).alias("dataset"), "added", "removed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("changed", (F.col("added") + F.col("removed")) > 0)


def report_datasets(spark: SparkSession, data_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The published datasets of a run, without the gate (for comparisons)."""
    return ReportContext(spark, data_dir, config_for(as_of)).datasets()
