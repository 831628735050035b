"""Agreement rules: official figures per car and closed week, tier, branding check and fleet bonus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import AGREEMENT_TIERS, ALLOWED_BRANDING_PCT
from fleetpulse.functions.measures import hours


def merge_car_companies(company_weeks: DataFrame, weeks: DataFrame) -> DataFrame:
    """Activity figures per ``ym, id, wk`` with a car's companies merged.

    Minutes and money are summed across companies before rounding, so a car
    that changed fleet within a week counts once. ``weeks`` (``ym, wk``) picks
    the weeks kept, normally the closed weeks.
    """
    merged = company_weeks.groupBy("id", "wk").agg(
        F.sum("online_min").alias("online_min"), F.sum("gmv").alias("gmv"), F.max("cid").alias("a_cid")
    )
    return merged.join(F.broadcast(weeks.select("ym", "wk")), "wk").select(
        "ym", "id", "wk", hours(F.col("online_min")).alias("a_oh"), F.col("gmv").cast("double").alias("a_gmv"), "a_cid"
    )


_METRIC_TYPES = {
    "a_oh": "double",
    "a_gmv": "double",
    "a_cid": "long",
    "peak": "double",
    "cid": "long",
    "brand_amt": "double",
    "brand_pct": "double",
    "c_oh": "double",
    "c_ph": "double",
    "c_ar": "double",
    "c_gmv": "double",
}


def _conform(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    return df.select(
        "ym", "id", "wk",
        *[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in _METRIC_TYPES.items()],
    )


def sourced_metrics(activity_weeks: DataFrame, peak_weeks: DataFrame, campaign_weeks: DataFrame) -> DataFrame:
    """One row per ``ym, id, wk`` present in any input, with the source of each figure.

    Campaign figures are official; activity is the fallback for hours and
    billing, hourly activity for peak hours; acceptance has no fallback.
    The three inputs (each at most one row per key) are stacked and grouped
    once, a single shuffle on the key, instead of chained full outer joins.
    """
    stacked = _conform(activity_weeks).unionByName(_conform(peak_weeks)).unionByName(_conform(campaign_weeks))
    g = stacked.groupBy("ym", "id", "wk").agg(*[F.max(c).alias(c) for c in _METRIC_TYPES])

    def source(official: str, fallback: str) -> F.Column:
        return F.when(F.col(official).isNotNull(), "campaign").when(F.col(fallback).isNotNull(), "activity")

    return g.select(
        "ym",
        "id",
        "wk",
        F.coalesce("cid", "a_cid").alias("cid"),
        F.coalesce("c_oh", "a_oh").alias("oh"),
        source("c_oh", "a_oh").alias("oh_from"),
        F.coalesce("c_ph", "peak").alias("ph"),
        source("c_ph", "peak").alias("ph_from"),
        F.col("c_ar").alias("ar"),
        F.coalesce("c_gmv", "a_gmv").alias("gmv"),
        source("c_gmv", "a_gmv").alias("gmv_from"),
        F.col("brand_amt").isNotNull().alias("in_campaign"),  # a campaign row always has an amount
        F.coalesce("brand_amt", F.lit(0.0)).alias("brand_amt"),
        F.coalesce("brand_pct", F.lit(0.0)).alias("brand_pct"),
    )


def official_metrics(sourced: DataFrame) -> DataFrame:
    return sourced.drop("oh_from", "ph_from", "gmv_from", "in_campaign")


def tier(tiers=AGREEMENT_TIERS) -> F.Column:
    """The highest tier whose three inclusive thresholds are met; NULL figures fail."""
    expr = None
    for t in tiers:
        met = (F.col("oh") >= t.min_oh) & (F.col("ph") >= t.min_ph) & (F.col("ar") >= t.min_ar)
        expr = F.when(met, F.lit(t.name)) if expr is None else expr.when(met, F.lit(t.name))
    return expr


def fleet_bonus(tiers=AGREEMENT_TIERS) -> F.Column:
    """``max(0, rate x billing - branding)`` in decimals, rounded to cents; 0 without tier or billing."""
    rate = None
    for t in tiers:
        r = F.lit(t.rate).cast("decimal(4,2)")
        rate = F.when(F.col("tier") == t.name, r) if rate is None else rate.when(F.col("tier") == t.name, r)
    return bonus_at(rate)


def bonus_at(rate: F.Column) -> F.Column:
    """The bonus of a row at ``rate``, whatever its tier; 0 without a rate or billing."""
    raw = rate * F.col("gmv").cast("decimal(20,2)") - F.col("brand_amt").cast("decimal(20,2)")
    bonus = F.greatest(F.lit(0).cast("decimal(20,2)"), F.when(raw.isNotNull(), F.round(raw, 2)))
    return F.coalesce(bonus, F.lit(0)).cast("decimal(20,2)")


def agreement_scorecard(metrics: DataFrame, tiers=AGREEMENT_TIERS, allowed=ALLOWED_BRANDING_PCT) -> DataFrame:
    """Tier, branding check and fleet bonus per car and closed week."""
    scored = metrics.withColumn("tier", tier(tiers))
    return scored.select(
        "ym", "id", "wk", "cid", "oh", "ph", "ar", "gmv", "brand_amt", "brand_pct", "tier",
        F.col("brand_pct").isin(*allowed).alias("branding_ok"),
        fleet_bonus(tiers).alias("fleet_bonus"),
    )


def fleet_week_bonus(scorecard: DataFrame) -> DataFrame:
    """Per fleet and closed week: cars by tier, total bonus, branding and flagged cars."""
    return scorecard.groupBy("ym", "cid", "wk").agg(
        F.count("*").alias("cars"),
        F.count_if(F.col("tier") == "N2").cast("long").alias("n2"),
        F.count_if(F.col("tier") == "N1").cast("long").alias("n1"),
        F.count_if(F.col("tier").isNull()).cast("long").alias("untiered"),
        F.sum("fleet_bonus").cast("decimal(30,2)").alias("bonus"),
        F.round(F.sum("brand_amt"), 2).alias("branding"),
        F.count_if(~F.col("branding_ok")).cast("long").alias("flagged"),
    )
