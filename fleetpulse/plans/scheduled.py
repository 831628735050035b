"""The scheduled job: hourly runs that publish the report once it is ready and has changed.

A run takes its report date from its start. It adds the rows that landed since the run
before it to the stored report base and the stored figures of calculations, so no run reads
the history of either again. It checks the latest closed week, builds the report once, and
compares it with the last published one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import ReportConfig
from fleetpulse.operators.base import BASE_KEYS, add_up, report_base
from fleetpulse.operators.campaigns import calculation_figures
from fleetpulse.plans.context import ReportContext, config_for
from fleetpulse.plans.publish import snapshot_changes
from fleetpulse.plans.report import readiness
from fleetpulse.session import all_stored, new_run_dir
from fleetpulse.sources import snapshots as S
from fleetpulse.sources.keyed import AppendedTable, KeyedTable, rows_or_none
from fleetpulse.sources.tables import Tables

RUN = "run_at timestamp, as_of date, ok_activity boolean, ok_campaign boolean, outcome string, added bigint, removed bigint"


def base_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored report base: one row per driver, car, fleet, month and week."""
    return KeyedTable(spark, folder, BASE_KEYS)


def land_activity(table: KeyedTable, activity: DataFrame, hourly: DataFrame, batch: str, schedule=ReportConfig().peak_schedule) -> bool:
    """Adds newly landed rows of both tables to the stored base; False if ``batch`` was added before."""
    return table.merge(report_base(activity, hourly, schedule), add_up, batch)


def write_activity_datasets(spark: SparkSession, data_dir: str, base: DataFrame, out_dir: str, as_of=None) -> str:
    """Writes the roster and the six activity datasets as one snapshot version, from the stored base alone."""
    ctx = ReportContext(spark, data_dir, config_for(as_of), base=base)
    datasets = {name: rows for name, rows in ctx.datasets().items() if name != "camp"}
    return S.write_snapshot(spark, datasets, out_dir, ctx.cfg.as_of)


class LandedTables(Tables):
    """The input tables as a run that started at ``until`` sees them. Other tables than those with load times are whole."""

    LOADED = {"activity": "loaded_at", "activity_hourly": "loaded_at", "calculation": "calculated_at"}

    def __init__(self, spark: SparkSession, data_dir: str, until: dt.datetime, after: dt.datetime | None = None):
        super().__init__(spark, data_dir)
        self.until, self.after = until, after

    def __getattr__(self, name: str) -> DataFrame:
        rows = super().__getattr__(name)
        if name not in self.LOADED:
            return rows
        landed = F.col(self.LOADED[name])
        rows = rows.filter(landed <= F.lit(self.until))
        return rows.filter(landed > F.lit(self.after)) if self.after else rows


def _last_published(spark: SparkSession, reports: str, before: str) -> dict[str, DataFrame] | None:
    version = S.manifests(spark, reports).filter(F.col("version") < before).agg(F.max("version")).first()[0]
    return S.read_snapshot(spark, reports, version) if version else None


def scheduled_run(spark: SparkSession, data_dir: str, out_dir: str, started: dt.datetime, cfg: ReportConfig | None = None) -> None:
    """One run. Its outcome is the last thing it writes, to the log under ``out_dir``.

    A run in the log is not done again. One that stopped after it published finds its own
    version and only logs it.
    """
    cfg = (cfg or ReportConfig()).at(started)
    runs, reports = os.path.join(out_dir, "runs"), os.path.join(out_dir, "reports")
    stamp = started.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    log = rows_or_none(spark, os.path.join(runs, "*"), RUN)
    before = log.agg(F.max("run_at").alias("last"), F.max(F.col("run_at") == F.lit(started)).alias("done")).first()
    if before.done:
        return
    after = before.last.astimezone(dt.timezone.utc) if before.last else None
    table = base_table(spark, os.path.join(out_dir, "base"))
    fresh = LandedTables(spark, data_dir, started, after)
    land_activity(table, fresh.activity, fresh.activity_hourly, stamp, cfg.peak_schedule)
    figures = AppendedTable(spark, os.path.join(out_dir, "calculations"))
    figures.append(calculation_figures(fresh.calculation), stamp)
    ctx = ReportContext(spark, data_dir, cfg, LandedTables(spark, data_dir, started), table.read())
    ctx.calculation_figures = figures.read()
    ctx.require_roster_and_weeks()
    gate = readiness(ctx).first()
    outcome, added, removed = "not_ready", None, None
    if gate.ready:
        published = S.manifests(spark, reports).filter(F.col("version") == stamp).isEmpty() is False
        datasets = S.read_snapshot(spark, reports, stamp) if published else all_stored(ctx.datasets(), "scheduled_report")
        last = _last_published(spark, reports, stamp) or {name: rows.limit(0) for name, rows in datasets.items()}
        changes = snapshot_changes(datasets, last).agg(F.sum("added").alias("added"), F.sum("removed").alias("removed")).first()
        added, removed = changes.added, changes.removed
        outcome = "published" if added or removed else "unchanged"
        if outcome == "published" and not published:
            S.write_snapshot(spark, datasets, reports, cfg.as_of, stamp)
    row = (started, cfg.as_of, gate.ok_activity, gate.ok_campaign, outcome, added, removed)
    spark.createDataFrame([row], RUN).coalesce(1).write.mode("errorifexists").json(os.path.join(runs, stamp))


def monday_publish_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None, monday: dt.date = dt.date(2026, 11, 9)) -> DataFrame:
    """The runs of one Monday, hourly from 06:00 to 16:00 UTC, each on the rows landed by its start.

    Returns one row per run: run_at, as_of, ok_activity, ok_campaign, outcome (not_ready,
    unchanged or published), added, removed. Called again with the same ``out_dir``, it goes on
    after the last finished run.
    """
    out_dir = out_dir or new_run_dir(spark, "scheduled")
    for hour in range(6, 17):
        scheduled_run(spark, data_dir, out_dir, dt.datetime(monday.year, monday.month, monday.day, hour, tzinfo=dt.timezone.utc))
    return spark.read.schema(RUN).json(os.path.join(out_dir, "runs", "*"))
