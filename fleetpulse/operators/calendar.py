"""Report calendar: reporting months, their closed weeks and date bounds.

Weeks run Monday to Sunday and belong to the month of their Sunday. A week is
closed once its Sunday is before ``as_of``. Reporting months run from
``first_month`` through the month of ``as_of``; months without a closed week
are dropped. Each month's weekly figures cover its closed weeks plus one
look-back week (the week before the first closed one), so the last week of a
month is also the next month's look-back week.

The calendar is generated by Spark from the parameters alone: its size is one
row per reporting week (about five per month), independent of the data, which
is what makes it safe to broadcast into the fact joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.config import MONTH_ABBREVIATIONS, ReportConfig


def month_count(cfg: ReportConfig) -> int:
    """Number of candidate months (0 when ``first_month`` is after ``as_of``)."""
    first = cfg.first_month_start
    return max(0, (cfg.as_of.year - first.year) * 12 + cfg.as_of.month - first.month + 1)


def week_label(wk: F.Column) -> F.Column:
    """Labels like ``W27 · 29 JUN``: ISO week, then the Monday's day and month."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.format_string("W%d · %d %s", F.weekofyear(wk), F.dayofmonth(wk), F.element_at(names, F.month(wk)))


@dataclass
class Calendar:
    """The calendar tables of one report run.

    - ``months``: one row per reporting month with a closed week:
      ``ym, month_s, month_e, prev_s, prev_e, span_s, span_e, pre_s, n_weeks``.
    - ``closed_weeks``: ``ym, wk, wk_end, label`` for each closed week.
    - ``report_weeks``: ``ym, wk, closed`` — closed weeks plus the look-back week.
    - ``enrollment_days``: ``ym, day`` for each day whose 00:00..24:00 lies in
      the month's campaign window ``[pre_s - 1 day, span_e)``.
    """

    months: DataFrame
    closed_weeks: DataFrame
    report_weeks: DataFrame
    enrollment_days: DataFrame
    size_bound: int


def report_calendar(spark: SparkSession, cfg: ReportConfig) -> Calendar:
    n = month_count(cfg)
    first = F.lit(cfg.first_month_start)
    as_of = F.lit(cfg.as_of)
    seed = spark.range(0, 1, 1, 1).select(
        F.explode(
            F.when(F.lit(n) > 0, F.sequence(first, F.trunc(as_of, "month"), F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("month_s")
    )
    months_all = seed.select(
        F.date_format("month_s", "yyyy-MM").alias("ym"),
        "month_s",
        F.last_day("month_s").alias("month_e"),
        F.add_months("month_s", -1).alias("prev_s"),
        F.date_sub("month_s", 1).alias("prev_e"),
    )
    weeks = (
        months_all.select(
            "ym",
            "month_s",
            "month_e",
            F.explode(F.sequence(F.trunc("month_s", "week"), F.col("month_e"), F.expr("INTERVAL 7 DAYS"))).alias("wk"),
        )
        .withColumn("wk_end", F.date_add("wk", 6))
        .filter(
            (F.col("wk_end") >= F.col("month_s")) & (F.col("wk_end") <= F.col("month_e")) & (F.col("wk_end") < as_of)
        )
        .select("ym", "wk", "wk_end", week_label(F.col("wk")).alias("label"))
    )
    spans = weeks.groupBy("ym").agg(
        F.min("wk").alias("span_s"), F.max("wk_end").alias("span_e"), F.count("*").alias("n_weeks")
    )
    months = months_all.join(spans, "ym").select(
        "ym",
        "month_s",
        "month_e",
        "prev_s",
        "prev_e",
        "span_s",
        "span_e",
        F.date_sub("span_s", 7).alias("pre_s"),
        "n_weeks",
    )
    report_weeks = weeks.select("ym", "wk", F.lit(True).alias("closed")).unionByName(
        months.select("ym", F.col("pre_s").alias("wk"), F.lit(False).alias("closed"))
    )
    enrollment_days = months.select(
        "ym", F.explode(F.sequence(F.date_sub("pre_s", 1), F.date_sub("span_e", 1))).alias("day")
    )
    return Calendar(
        months=months,
        closed_weeks=weeks,
        report_weeks=report_weeks,
        enrollment_days=enrollment_days,
        size_bound=max(n, 1) * 45,
    )


def latest_closed_week(closed_weeks: DataFrame) -> DataFrame:
    """The last closed week of the latest month that has one: ``ym, wk``."""
    return closed_weeks.orderBy(F.desc("ym"), F.desc("wk")).limit(1).select("ym", "wk")



def calendars_by_run_date(run_dates: DataFrame, first_month: str) -> DataFrame:
    """The closed weeks that a run on each ``as_of`` date sees, with the bounds of their month.

    A week belongs to its Sunday's month and is closed when that Sunday is before
    ``as_of``. Months start at ``first_month`` (``yyyy-MM``).
    """
    first = F.lit(f"{first_month}-01").cast("date")
    # The first month's first Sunday ends the first week that can be closed.
    start = F.next_day(F.date_sub(first, 1), "SUN")
    closed = run_dates.filter(F.col("as_of") > start).select("as_of", F.explode(F.sequence(start, F.date_sub("as_of", 1), F.expr("INTERVAL 7 DAYS"))).alias("wk_end"))
    weeks = closed.select("as_of", F.date_format("wk_end", "yyyy-MM").alias("ym"), F.date_sub("wk_end", 6).alias("wk"), "wk_end")
    month = F.trunc("wk_end", "month")
    span_s = F.date_sub(F.next_day(F.date_sub(month, 1), "SUN"), 6)
    span_e = F.max("wk_end").over(Window.partitionBy("as_of", "ym"))
    return weeks.select(
        "as_of",
        "ym",
        "wk",
        "wk_end",
        week_label(F.col("wk")).alias("label"),
        F.date_sub(span_s, 7).alias("pre_s"),
        span_s.alias("span_s"),
        span_e.alias("span_e"),
        month.alias("month_s"),
        F.last_day("wk_end").alias("month_e"),
        F.add_months(month, -1).alias("prev_s"),
        F.date_sub(month, 1).alias("prev_e"),
    )
