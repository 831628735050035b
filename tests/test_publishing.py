"""The stored report base, tables by key and the scheduled runs, also after a stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.base import BASE_COLUMNS, report_base
from fleetpulse.plans import publish, scheduled
from fleetpulse.plans.context import ReportContext, config_for
from fleetpulse.session import stored
from fleetpulse.sources.keyed import AppendedTable, KeyedTable, latest, sums

UTC = dt.timezone.utc


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("as_of", ["2026-07-15", "2026-11-11"])
def test_the_base_gives_every_activity_dataset(spark, sf001, as_of):
    plain = ReportContext(spark, sf001, config_for(as_of))
    based = ReportContext(spark, sf001, config_for(as_of), base=stored(report_base(plain.t.activity, plain.t.activity_hourly), "test"))
    for name, rows in plain.datasets().items():
        if name != "camp":
            assert same(based.datasets()[name], rows), name


def test_earlier_reports_are_read_from_the_datasets_of_the_last(spark, sf001):
    """Also for a month's first, middle and last closed week, and for campaign windows that end with them."""
    dates = [dt.date(2026, 6, 8), dt.date(2026, 8, 24), dt.date(2026, 9, 7), dt.date(2026, 11, 9)]
    history = publish.ReportHistory(ReportContext(spark, sf001, config_for(dates[-1])), dates)
    for as_of in dates:
        found = history.datasets(history.context(as_of))
        for name, rows in ReportContext(spark, sf001, config_for(as_of)).datasets().items():
            assert same(found[name], rows), (as_of, name)


def test_a_base_landed_in_batches_equals_one_of_all_rows(spark, sf001, tmp_path):
    tables = ReportContext(spark, sf001).t
    table = scheduled.base_table(spark, str(tmp_path))
    split = F.lit(dt.datetime(2026, 10, 1, tzinfo=UTC))
    for batch, landed in (("early", F.col("loaded_at") < split), ("late", F.col("loaded_at") >= split), ("late", F.col("loaded_at") >= split)):
        scheduled.land_activity(table, tables.activity.filter(landed), tables.activity_hourly.filter(landed), batch)
    assert same(table.read().select(*BASE_COLUMNS), report_base(tables.activity, tables.activity_hourly))


def test_a_stopped_merge_is_replayed_once(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["k"], buckets=4)
    rows = lambda *r: spark.createDataFrame(r, "k long, n long")
    assert table.merge(rows((1, 1), (2, 2), (None, 5)), sums("n"), "a")
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped before the log entry")))
        with pytest.raises(RuntimeError):
            table.merge(spark.range(1, 2).select(F.col("id").alias("k"), F.lit(10).cast("long").alias("n")), sums("n"), "b")
    assert sorted(map(tuple, table.read().collect()), key=str) == [(1, 1), (2, 2), (None, 5)]
    for applied in (True, False):
        assert table.merge(rows((1, 10), (3, 3), (None, 1)), sums("n"), "b") is applied
    assert sorted(map(tuple, table.read().collect()), key=str) == [(1, 11), (2, 2), (3, 3), (None, 6)]
    assert not table.merge(rows((9, 9)), latest("n"), "a")


def test_a_batch_is_landed_as_one_file_a_task(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=16)
    table.merge(spark.range(1000).repartition(4).withColumn("n", F.lit(1).cast("long")), sums("n"), "a")
    assert len(list((tmp_path / "batches").rglob("part-*.parquet"))) == 4
    assert table.read().count() == 1000


def test_appended_rows_are_added_once_also_after_a_stop(spark, tmp_path, monkeypatch):
    table = AppendedTable(spark, str(tmp_path))
    assert table.append(spark.range(3), "a") and table.append(spark.range(0), "none")
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped before the log entry")))
        with pytest.raises(RuntimeError):
            table.append(spark.range(3, 5), "b")
    assert table.append(spark.range(3, 5), "b") and not table.append(spark.range(3, 5), "b")
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]


def test_a_run_reads_only_the_states_of_new_calculations(spark, sf001, tmp_path, monkeypatch):
    read, figures = [], scheduled.calculation_figures
    monkeypatch.setattr(scheduled, "calculation_figures", lambda rows: read.append(rows.count()) or figures(rows))
    for hour in (6, 16):
        scheduled.scheduled_run(spark, sf001, str(tmp_path), dt.datetime(2026, 11, 9, hour, tzinfo=UTC))
    landed = scheduled.LandedTables(spark, sf001, dt.datetime(2026, 11, 9, 16, tzinfo=UTC)).calculation.count()
    assert sum(read) == landed and read[1] < read[0]


def test_runs_publish_only_a_ready_report_that_changed(spark, sf001, tmp_path, monkeypatch):
    """The run before the last stops between publishing and its log entry; the next attempt publishes nothing twice."""
    runs = [dt.datetime(2026, 11, 8, 23, 30, tzinfo=UTC), dt.datetime(2026, 11, 9, 16, tzinfo=UTC), dt.datetime(2026, 11, 10, 16, tzinfo=UTC)]
    out = str(tmp_path)
    scheduled.scheduled_run(spark, sf001, out, runs[0])
    write = scheduled.S.write_snapshot

    def stop_after(*args):
        write(*args)
        raise RuntimeError("stopped before the log entry")

    with monkeypatch.context() as stopped:
        stopped.setattr(scheduled.S, "write_snapshot", stop_after)
        for run in runs[1:]:
            try:
                scheduled.scheduled_run(spark, sf001, out, run)
            except RuntimeError:
                break
    for run in runs:
        scheduled.scheduled_run(spark, sf001, out, run)
    log = spark.read.schema(scheduled.RUN).json(os.path.join(out, "runs", "*")).orderBy("run_at").collect()
    assert [r.as_of for r in log] == [dt.date(2026, 11, 9), dt.date(2026, 11, 9), dt.date(2026, 11, 10)]  # 23:30 UTC is the next day in Madrid
    published = [r for r in log if r.outcome == "published"]
    versions = scheduled.S.manifests(spark, os.path.join(out, "reports")).select("version").distinct().count()
    assert versions == len(published) > 0 and published[0].removed == 0 and published[0].added > 0
    assert all(r.added is None for r in log if r.outcome == "not_ready")
