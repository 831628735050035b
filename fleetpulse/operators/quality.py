"""Data-quality checks and audits of the report inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import UNPAID_BONUS_STATES
from fleetpulse.functions import jsonfields as J
from fleetpulse.functions.dates import day_start_micros, local_to_utc, ntz_micros, utc_date, utc_to_local, week_start
from fleetpulse.functions.measures import CANCELLATION_COUNTERS, online_minutes
from fleetpulse.operators.common import left_join_spread_nulls
from fleetpulse.operators.roster import in_roster


def row_hash(df: DataFrame) -> F.Column:
    """Identifies a row's full content: SHA-256 of its JSON text (NULLs kept)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256)


def split_by_rules(df: DataFrame, rules: dict[str, F.Column], keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Clean rows and one quarantine row per failing (row, rule).

    The rule flags are computed once into an array of failed rule names; the
    quarantine explodes it, the clean output keeps rows where it is empty.
    """
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    flagged = df.withColumn("__failed", failed)
    clean = flagged.filter(F.size("__failed") == 0).drop("__failed")
    quarantine = flagged.filter(F.size("__failed") > 0).select(
        row_hash(df).alias("row_hash"), F.explode("__failed").alias("rule"), *keep
    )
    return clean, quarantine


def activity_rules() -> dict[str, F.Column]:
    measures = ["has_order", "waiting_orders", "gmv_eur", "finished_rides", "accepted_orders_tries", *CANCELLATION_COUNTERS]
    any_null = F.lit(False)
    for m in measures:
        any_null = any_null | F.col(m).isNull()
    return {
        "null_measure": any_null,
        "negative_minutes": (F.col("has_order") < 0) | (F.col("waiting_orders") < 0),
        "negative_gmv": F.col("gmv_eur") < 0,
        "day_over_24h": online_minutes() > 1440,
        "accepts_below_rides": F.col("accepted_orders_tries") < F.col("finished_rides"),
        "no_car": F.col("driver_car_id").isNull() | (F.col("driver_car_id") == 0),
        "loaded_before_date": F.unix_micros(F.col("loaded_at")) < day_start_micros(F.col("created_date_local")),
    }


def validate_activity(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_rules(activity, activity_rules(), ["driver_id", "company_id", "created_date_local"])


def hourly_rules(time_zone: str = "Europe/Madrid") -> dict[str, F.Column]:
    ts = F.col("created_hour_local")
    # A wall-clock hour occurs twice when it maps to two UTC hours an hour
    # apart (autumn change); it does not exist when mapping to UTC and back
    # changes it (spring change).
    as_utc = local_to_utc(ts, time_zone)
    round_trip = utc_to_local(as_utc, time_zone)
    repeated = utc_to_local(as_utc + F.expr("INTERVAL 1 HOUR"), time_zone) == ts
    limit = F.when(repeated, F.lit(120)).otherwise(F.lit(60))
    return {
        "null_measure": F.col("has_order").isNull() | F.col("waiting_orders").isNull(),
        "negative_minutes": (F.col("has_order") < 0) | (F.col("waiting_orders") < 0),
        "hour_over_60": online_minutes() > limit,
        "not_whole_hour": F.date_trunc("hour", ts) != ts,
        "nonexistent_hour": round_trip != ts,
        "no_car": F.col("driver_car_id").isNull() | (F.col("driver_car_id") == 0),
        "loaded_before_hour": F.unix_micros(F.col("loaded_at")) < ntz_micros(as_utc),
    }


def validate_hourly(hourly: DataFrame, time_zone: str = "Europe/Madrid") -> tuple[DataFrame, DataFrame]:
    return split_by_rules(hourly, hourly_rules(time_zone), ["driver_id", "company_id", "created_hour_local"])


def dedup_profile(df: DataFrame, tbl: str, date_col: F.Column) -> tuple[DataFrame, DataFrame]:
    """Deduplicated table and per-date counts of input, distinct and repeated rows.

    Rows are grouped by their full content (NULLs equal), so each set of
    equal rows collapses in one shuffle with partial counting.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("__n"))
    deduped = counted.drop("__n")
    profile = counted.groupBy(date_col.alias("created")).agg(
        F.sum("__n").alias("rows"), F.count("*").alias("distinct_rows")
    )
    profile = profile.select(
        F.lit(tbl).alias("tbl"), "created", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")
    )
    return deduped, profile


def daily_hourly_reconcile(activity: DataFrame, hourly: DataFrame) -> DataFrame:
    """Driver-car-fleet-weeks whose daily and hourly minutes disagree.

    Both tables are stacked and grouped once, so a NULL car id forms its own
    group on both sides without a null-safe full outer join.
    """
    keys = ["driver_id", "driver_car_id", "company_id"]
    d = activity.select(
        *keys, week_start(F.col("created_date_local")).alias("wk"),
        F.col("has_order").alias("d_busy"), F.col("waiting_orders").alias("d_wait"),
        F.lit(None).cast("long").alias("h_busy"), F.lit(None).cast("long").alias("h_wait"),
    )
    h = hourly.select(
        *keys, week_start(F.col("created_hour_local")).alias("wk"),
        F.lit(None).cast("long").alias("d_busy"), F.lit(None).cast("long").alias("d_wait"),
        F.col("has_order").alias("h_busy"), F.col("waiting_orders").alias("h_wait"),
    )
    g = d.unionByName(h).groupBy(*keys, "wk").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("d_busy", "h_busy", "d_wait", "h_wait")]
    )
    return g.filter((F.col("d_busy") != F.col("h_busy")) | (F.col("d_wait") != F.col("h_wait"))).select(
        *keys, "wk", "d_busy", "h_busy", "d_wait", "h_wait"
    )


def late_arrival_profile(activity: DataFrame) -> DataFrame:
    """Rows and billings per activity date and days between the date and the load."""
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("created_date_local")).cast("int")
    per = activity.groupBy("created_date_local", lag.alias("lag_days")).agg(
        F.count("*").alias("rows"), F.sum("gmv_eur").cast("decimal(28,2)").alias("gmv")
    )
    totals = per.groupBy(F.col("created_date_local").alias("d")).agg(F.sum("rows").alias("day_rows"))
    joined = per.join(totals, F.col("created_date_local") == F.col("d"))
    return joined.select(
        "created_date_local", "lag_days", "rows", "gmv", (F.col("rows") / F.col("day_rows")).cast("double").alias("share")
    )


def unknown_cars(activity: DataFrame, car: DataFrame, fleets: DataFrame) -> DataFrame:
    """Cars driving for rostered fleets that are missing from the car dimension.

    Rows are reduced to one per car and day (partial sums before the shuffle)
    ahead of the anti join, so a car with very many rows reaches the join as
    one row per day. Money is decimal, so the sum of day sums is exact.
    """
    facts = in_roster(activity.filter(F.col("driver_car_id") > 0), fleets)
    days = facts.groupBy("driver_car_id", "created_date_local").agg(F.sum("gmv_eur").alias("gmv"))
    missing = days.join(car.select(F.col("id").alias("car_id")), F.col("driver_car_id") == F.col("car_id"), "left_anti")
    return missing.groupBy("driver_car_id").agg(
        F.count("created_date_local").alias("days"),
        F.min("created_date_local").alias("first_date"),
        F.max("created_date_local").alias("last_date"),
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
    )


def unknown_drivers(activity: DataFrame, driver: DataFrame, fleets: DataFrame) -> DataFrame:
    """Driver-fleet pairs of rostered activity without a driver row."""
    pairs = in_roster(activity, fleets).groupBy("driver_id", "company_id").agg(F.count("*").alias("rows"))
    known = driver.select(F.col("target_id").alias("t"), F.col("company_id").alias("c")).distinct()
    missing = pairs.join(known, (F.col("driver_id") == F.col("t")) & (F.col("company_id") == F.col("c")), "left_anti")
    anywhere = driver.select(F.col("target_id").alias("t2")).distinct()
    flagged = missing.join(anywhere, F.col("driver_id") == F.col("t2"), "left")
    return flagged.select("driver_id", "company_id", "rows", F.col("t2").isNotNull().alias("other_fleet"))


def car_fleet_moves(activity: DataFrame, car: DataFrame) -> DataFrame:
    """Cars whose activity falls under two or more fleets in a week, against the car dimension."""
    pairs = (
        activity.filter(F.col("driver_car_id") > 0)
        .select("driver_car_id", week_start(F.col("created_date_local")).alias("wk"), "company_id")
        .distinct()
    )
    moved = pairs.groupBy("driver_car_id", "wk").agg(
        F.count("*").alias("fleets"), F.array_sort(F.collect_list("company_id")).alias("companies")
    ).filter(F.col("fleets") >= 2)
    dim = car.select(F.col("id").alias("car_id"), F.col("company_id").alias("dim_company"))
    joined = moved.join(dim, F.col("driver_car_id") == F.col("car_id"), "left")
    return joined.select(
        "driver_car_id", "wk", "fleets", "companies", "dim_company",
        F.coalesce(F.array_contains("companies", F.col("dim_company")), F.lit(False)).alias("dim_in_week"),
    )


def enrollment_start_audit(enrollment: DataFrame, campaign: DataFrame, car: DataFrame, time_zone: str = "Europe/Madrid") -> DataFrame:
    """Enrollments whose period start or target type keeps them out of weekly reports."""
    local = utc_to_local(F.col("start"), time_zone)
    cars = car.select(F.col("id").alias("car_id")).distinct()
    camps = campaign.select(F.col("id").alias("camp_id")).distinct()
    e = enrollment.join(cars, F.col("target_id") == F.col("car_id"), "left").join(
        camps, F.col("campaign_id") == F.col("camp_id"), "left"
    )
    is_car = F.lower(F.col("target_type")) == "car"
    out = e.select(
        "id",
        "campaign_id",
        local.cast("date").alias("wk"),
        (F.dayofweek(local.cast("date")) != 2).alias("not_monday"),
        (F.date_trunc("day", local) != local).alias("not_midnight"),
        (is_car & (F.col("target_type") != "car")).alias("type_case"),
        (is_car & F.col("car_id").isNull()).alias("unknown_car"),
        F.col("camp_id").isNull().alias("unknown_campaign"),
    )
    flags = ["not_monday", "not_midnight", "type_case", "unknown_car", "unknown_campaign"]
    any_issue = F.lit(False)
    for f in flags:
        any_issue = any_issue | F.col(f)
    return out.filter(any_issue)


def calculation_json_audit(calculation: DataFrame) -> DataFrame:
    """Calculation states that are missing, empty, invalid or carry figures in unexpected form."""
    state = F.col("calculation_state")
    # The variant tells a number from a quoted one, but exists only without repeated keys.
    doc, variant = J.document(state, "online_hours: string, online_hours_during_peak_hours: string"), F.try_parse_json(state)

    def kind_of(path: str) -> F.Column:
        return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))

    def missing(key: str) -> F.Column:
        return F.when(variant.isNotNull(), F.try_variant_get(variant, f"$.{key}", "variant").isNull()).otherwise(doc[key].isNull())

    quoted = F.lit(False)
    for key in ("online_hours", "online_hours_during_peak_hours", "acceptance_rate"):
        quoted = quoted | (F.coalesce(kind_of(f"$.{key}"), F.lit("")) == "STRING")
    odd_price = state.rlike(r'"total_trip_price"\s*:\s*("|-|[0-9.]*[eE])')
    kind = (
        F.when(state.isNull(), "null")
        .when(doc.isNull(), "invalid")
        .when(missing("online_hours"), "empty")
        .when(quoted, "quoted_number")
        .when(missing("online_hours_during_peak_hours"), "missing_peak")
        .when(odd_price, "odd_price")
    )
    return calculation.select("id", "period_enrollment_id", kind.alias("kind"), F.length(state).cast("int").alias("length")).filter(
        F.col("kind").isNotNull()
    )


def bonus_state_audit(calculation: DataFrame, bonus: DataFrame) -> DataFrame:
    """Payouts referenced by calculations, summarised by state."""
    ids = calculation.filter(F.col("bonus_id").isNotNull()).select("bonus_id").distinct()
    b = J.with_top_level_numbers(bonus.select("id", "state", "earning"), "earning", {"amount": "amount"}, keep=["id", "state"])
    joined = ids.join(b, F.col("bonus_id") == F.col("id"), "left")
    group = F.when(F.col("id").isNull(), "<missing>").when(F.col("state").isNull(), "<null>").otherwise(F.col("state"))
    payable = F.col("id").isNotNull() & (F.col("state").isNull() | ~F.col("state").isin(*UNPAID_BONUS_STATES))
    return joined.groupBy(group.alias("state_group")).agg(
        F.count("*").alias("bonuses"),
        F.max(payable).alias("payable"),
        F.round(F.sum(F.col("amount").cast("decimal(30,10)")), 2).cast("double").alias("amount"),
        F.count_if(F.col("amount") < 0).alias("negative"),
    )


def campaign_calculation_backlog(
    enrollment: DataFrame, campaigns: DataFrame, calculation: DataFrame, bonus: DataFrame, time_zone: str = "Europe/Madrid"
) -> DataFrame:
    """Per branding campaign and period date: enrolled, calculated, uncalculated and paid car enrollments."""
    e = enrollment.filter(F.col("target_type") == "car").join(campaigns, F.col("campaign_id") == F.col("campaign_key"), "left_semi")
    paid_ids = bonus.filter(F.col("state") == "paid").select(F.col("id").alias("paid_id"))
    calc = left_join_spread_nulls(
        calculation.select(F.col("id").alias("calc_id"), "period_enrollment_id", "bonus_id", "calculated_at"),
        paid_ids, "bonus_id", "paid_id", ["calc_id"],
    )
    per_enrollment = calc.groupBy("period_enrollment_id").agg(
        F.max(F.col("paid_id").isNotNull()).alias("any_paid"), F.max("calculated_at").alias("last_at")
    )
    joined = e.join(per_enrollment, F.col("id") == F.col("period_enrollment_id"), "left")
    wk = utc_to_local(F.col("start"), time_zone).cast("date")
    out = joined.groupBy("campaign_id", wk.alias("wk")).agg(
        F.count("*").alias("enrolled"),
        F.count_if(F.col("period_enrollment_id").isNotNull()).alias("calculated"),
        F.count_if(F.coalesce(F.col("any_paid"), F.lit(False))).alias("paid"),
        F.max("last_at").alias("last_calculated"),
    )
    return out.select(
        "campaign_id", "wk", "enrolled", "calculated", (F.col("enrolled") - F.col("calculated")).alias("uncalculated"),
        "paid", "last_calculated",
    )

