"""Branding-campaign datasets: enrollments, calculations, payouts and car-week figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import UNPAID_BONUS_STATES
from fleetpulse.functions import jsonfields as J
from fleetpulse.functions.dates import utc_to_local
from fleetpulse.operators.common import left_join_spread_nulls
from fleetpulse.operators.roster import in_roster


def enrollment_local_week(enrollment: DataFrame, time_zone: str = "Europe/Madrid") -> DataFrame:
    """Each enrollment's UTC period start as local time and the local date labelling its week."""
    local = utc_to_local(F.col("start"), time_zone)
    return enrollment.select(
        "id",
        local.alias("start_local"),
        local.cast("date").alias("wk"),
        (F.dayofweek(local.cast("date")) == 2).alias("on_monday"),
    )


def branding_campaigns(campaign: DataFrame, text: str = "CarBranding") -> DataFrame:
    """Campaigns whose name contains ``text`` (case-sensitive)."""
    return campaign.filter(F.col("name").contains(text)).select(F.col("id").alias("campaign_key"))


def branding_enrollments(
    enrollment: DataFrame,
    campaign: DataFrame,
    car: DataFrame,
    fleets: DataFrame,
    enrollment_days: DataFrame,
    bounds: tuple[dt.date, dt.date],
    text: str = "CarBranding",
) -> DataFrame:
    """Car enrollments of branding campaigns for rostered cars, per reporting month.

    A month's window is ``[pre_s - 1 day, span_e)`` at 00:00 on the stored
    (UTC) start. The window is matched as an equi join of the start's date to
    the calendar's window days, so months overlap without a range join; the
    literal bounds prune the scan first. ``campaign`` is expected small (a
    broadcast-checked list); cars grow with the data and are left to the planner.
    """
    lo, hi = bounds
    ts = F.col("start")
    e = enrollment.filter(
        (F.col("target_type") == "car")
        & (ts >= F.lit(lo - dt.timedelta(days=1)).cast("timestamp_ntz"))
        & (ts < F.lit(hi).cast("timestamp_ntz"))
    )
    e = e.join(campaign, F.col("campaign_id") == F.col("campaign_key"), "left_semi")
    rostered_cars = in_roster(car, fleets).select(F.col("id").alias("car_id"), F.col("company_id").alias("car_company"))
    e = e.join(rostered_cars, F.col("target_id") == F.col("car_id"))
    e = e.join(F.broadcast(enrollment_days), F.col("start").cast("date") == F.col("day"))
    return e.select("ym", "id", "target_id", "campaign_id", "start", "car_company")


def branding_car_enrollments(enrollment: DataFrame, campaign: DataFrame, car: DataFrame, fleets: DataFrame) -> DataFrame:
    """Car enrollments of branding campaigns for rostered cars, of all periods: ``id, target_id, start, car_company``."""
    rostered = in_roster(car, fleets).select(F.col("id").alias("car_id"), F.col("company_id").alias("car_company"))
    branded = enrollment.filter(F.col("target_type") == "car").join(campaign, F.col("campaign_id") == F.col("campaign_key"), "left_semi")
    return branded.join(rostered, F.col("target_id") == F.col("car_id")).select("id", "target_id", "start", "car_company")


STATE_FIELDS = {
    "c_oh": "online_hours",
    "c_ph": "online_hours_during_peak_hours",
    "c_ar": "acceptance_rate",
}


# Figures of which each condition keeps the greatest.
MAXIMA = ("amt", "pct", "c_oh", "c_ph", "c_ar", "c_gmv")


def campaign_metrics(calculation: DataFrame) -> DataFrame:
    """Official online hours, peak hours and acceptance rate from the JSON state."""
    return J.with_top_level_numbers(calculation, "calculation_state", STATE_FIELDS, keep=["id"])


def trip_price_totals(calculation: DataFrame) -> DataFrame:
    """Sum of every trip price in each calculation's raw state text."""
    return calculation.select("id", J.trip_price_total(F.col("calculation_state")).alias("c_gmv"))


def payouts(bonus: DataFrame) -> DataFrame:
    """Payout rows with their amount read from the earning JSON (once per payout)."""
    return J.with_top_level_numbers(
        bonus.select(F.col("id").alias("b_id"), F.col("state").alias("b_state"), "earning"),
        "earning",
        {"b_amount": "amount"},
        keep=["b_id", "b_state"],
    )


def condition_percentages(bonus_condition: DataFrame) -> DataFrame:
    """Branding percentage of each condition (once per condition)."""
    return bonus_condition.select(
        F.col("id").alias("cond_id"), J.number(J.document(F.col("bonus"), "value: struct<bonus: struct<percentage: string>>")["value"]["bonus"]["percentage"]).alias("cond_pct")
    )


def with_payout(calculation: DataFrame, bonus: DataFrame, bonus_condition: DataFrame, row_id: str = "id") -> DataFrame:
    """Adds ``payable``, ``amt`` and ``pct`` to calculation rows; no row is dropped.

    Payout amounts and condition percentages are read from their own (smaller)
    tables before the join. Rows without a payout id are spread across
    partitions (see ``left_join_spread_nulls``).
    """
    joined = left_join_spread_nulls(calculation, payouts(bonus), "bonus_id", "b_id", [row_id])
    joined = joined.join(condition_percentages(bonus_condition), F.col("condition_id") == F.col("cond_id"), "left")
    payable = F.col("b_id").isNotNull() & (
        F.col("b_state").isNull() | ~F.col("b_state").isin(*UNPAID_BONUS_STATES)
    )
    return joined.withColumns(
        {
            "payable": payable,
            "amt": F.when(payable, F.col("b_amount")),
            "pct": F.when(payable, F.col("cond_pct")),
        }
    ).drop("b_id", "b_state", "b_amount", "cond_id", "cond_pct")


def payable_bonus_amounts(calculation: DataFrame, bonus: DataFrame, bonus_condition: DataFrame) -> DataFrame:
    """Per calculation: whether its payout is payable, and the amount and percentage."""
    return with_payout(calculation.select("id", "bonus_id", "condition_id"), bonus, bonus_condition).select(
        "id", "payable", "amt", "pct"
    )


def calculation_figures(calculation: DataFrame) -> DataFrame:
    """Calculation ids with the official figures read from the JSON state.

    Columns ``calc_id, period_enrollment_id, condition_id, bonus_id, calculated_at,
    c_gmv, c_oh, c_ph, c_ar``; the state text itself is dropped.
    """
    ids = ["calc_id", "period_enrollment_id", "condition_id", "bonus_id", "calculated_at"]
    calc = calculation.select(
        F.col("id").alias("calc_id"),
        "period_enrollment_id",
        "condition_id",
        "bonus_id",
        "calculated_at",
        "calculation_state",
        J.trip_price_total(F.col("calculation_state")).alias("c_gmv"),
    )
    return J.with_top_level_numbers(calc, "calculation_state", STATE_FIELDS, keep=[*ids, "c_gmv"])


def calculated_figures(
    enrollments: DataFrame, calculation: DataFrame, bonus: DataFrame, bonus_condition: DataFrame, time_zone: str = "Europe/Madrid"
) -> DataFrame:
    """Payout and official figures of each calculation of ``enrollments``, with its car, period date and condition.

    The JSON state is read into its four figures in the scan's own stage,
    before any join, so the shuffles move ids and numbers, never the state
    text, which is most of the table's bytes.
    """
    return enrolled_figures(enrollments, calculation_figures(calculation), bonus, bonus_condition, time_zone)


def enrolled_figures(enrollments: DataFrame, figures: DataFrame, bonus: DataFrame, bonus_condition: DataFrame, time_zone: str = "Europe/Madrid") -> DataFrame:
    """``calculated_figures`` from figures that ``calculation_figures`` read before."""
    joined = enrollments.join(figures, F.col("period_enrollment_id") == F.col("id"))
    return with_payout(joined, bonus, bonus_condition, row_id="calc_id").select(
        "ym",
        F.col("target_id").alias("id"),
        utc_to_local(F.col("start"), time_zone).cast("date").alias("wk"),
        "condition_id",
        "calculated_at",
        "car_company",
        *MAXIMA,
    )


def collapsed_conditions(calculated: DataFrame, car: DataFrame) -> DataFrame:
    """Collapses repeated calculations to one row per ``ym, id, wk, condition_id``.

    Each figure's maximum is taken separately, so repeating a calculation row
    changes nothing. ``calculated`` comes from ``calculated_figures``.
    """
    # Numeric maxima only, so the aggregation stays hash based; the plate is a
    # function of the car id and is attached to the (much smaller) result.
    collapsed = calculated.groupBy("ym", "id", "wk", "condition_id").agg(F.max("car_company").alias("c_cid"), *[F.max(c).alias(c) for c in MAXIMA])
    plates = car.select(F.col("id").alias("car_id"), F.col("reg_number").alias("c_reg"))
    return collapsed.join(plates, F.col("id") == F.col("car_id"), "left").select("ym", "id", "wk", "condition_id", "c_reg", "c_cid", *MAXIMA)


def campaign_conditions(
    enrollments: DataFrame, car: DataFrame, calculation: DataFrame, bonus: DataFrame, bonus_condition: DataFrame, time_zone: str = "Europe/Madrid"
) -> DataFrame:
    """Greatest figures per ``ym, id, wk, condition_id``. ``enrollments`` comes from ``branding_enrollments``."""
    return collapsed_conditions(calculated_figures(enrollments, calculation, bonus, bonus_condition, time_zone), car)


def _exact_sum(col: str, scale: int) -> F.Column:
    """Sum of a double column (NULL as 0) taken as exact decimals, rounded half up."""
    total = F.sum(F.coalesce(F.col(col), F.lit(0.0)).cast("decimal(30,10)"))
    return F.round(total, scale).cast("double")


def campaign_car_week(conditions: DataFrame, car: DataFrame, keys: tuple[str, ...] = ("ym", "id", "wk")) -> DataFrame:
    """Branding figures per car and period: payable amounts and percentages summed
    across conditions (NULL as 0), the other figures' maxima, rounded."""
    out = conditions.groupBy(*keys).agg(
        F.max("c_cid").alias("cid"),
        _exact_sum("amt", 2).alias("brand_amt"),
        _exact_sum("pct", 1).alias("brand_pct"),
        F.round(F.max("c_oh"), 1).alias("c_oh"),
        F.round(F.max("c_ph"), 1).alias("c_ph"),
        F.round(F.max("c_ar").cast("decimal(28,12)") * 100, 0).cast("double").alias("c_ar"),
        F.round(F.max("c_gmv"), 2).alias("c_gmv"),
    )
    plates = car.select(F.col("id").alias("car_id"), F.col("reg_number").alias("reg"))
    out = out.join(plates, F.col("id") == F.col("car_id"), "left")
    return out.select(*keys, "reg", "cid", "brand_amt", "brand_pct", "c_oh", "c_ph", "c_ar", "c_gmv")
