"""Predictive views: fleet billing forecast, car churn and next-week agreement tier.

Features are built with DataFrame aggregations and windows per car or fleet;
models are fitted with Spark ML (distributed gradient steps) or with SQL
regression aggregates, so no history is collected to the driver. Each model
reports a held-out score on the latest labelled week next to its predictions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.dates import week_start
from fleetpulse.functions.measures import online_minutes
from fleetpulse.operators.roster import in_roster


def fleet_gmv_forecast(activity: DataFrame, fleets: DataFrame, latest: dt.date, horizon: int = 4) -> DataFrame:
    """Billings per rostered fleet for the ``horizon`` weeks after ``latest``, the latest closed one, from a linear trend.

    The trend is fitted per fleet over all weeks from its first one to ``latest``; a week
    without activity counts as 0. A fleet that never drove has one such week, and so a
    forecast of 0. The interval is ±1.96 times the fit's residual RMSE. ``holdout_error`` is
    the relative error of the same fit, made one week earlier, on the latest closed week;
    null where there is no earlier week or no billings to compare with.
    """
    billed = (
        in_roster(activity, fleets)
        .groupBy(F.col("company_id").alias("cid"), week_start(F.col("created_date_local")).alias("wk"))
        .agg(F.sum("gmv_eur").cast("double").alias("gmv"))
        .filter(F.col("wk") <= F.lit(latest))
    )
    # One map of weeks per fleet lets the gaps be filled without a second pass over the activity.
    known = billed.groupBy("cid").agg(F.min("wk").alias("first"), F.map_from_entries(F.collect_list(F.struct("wk", "gmv"))).alias("billed"))
    every_week = F.sequence(F.coalesce("first", F.lit(latest)), F.lit(latest), F.expr("INTERVAL 7 DAYS"))
    rostered = fleets.select(F.col("company_id").alias("cid")).filter("cid IS NOT NULL").distinct()
    weekly = rostered.join(known, "cid", "left").select("cid", "billed", F.explode(every_week).alias("wk"))
    gmv = F.coalesce(F.try_element_at("billed", F.col("wk")), F.lit(0.0))
    weekly = weekly.select("cid", gmv.alias("gmv"), (F.datediff("wk", F.lit(latest)) / 7).alias("x"))
    before = F.when(F.col("x") < 0, F.col("gmv"))
    fit = weekly.groupBy("cid").agg(
        F.coalesce(F.regr_slope("gmv", "x"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("gmv", "x"), F.avg("gmv")).alias("level"),
        F.coalesce(F.regr_intercept(before, F.col("x")), F.avg(before)).alias("expected"),
        F.max(F.when(F.col("x") == 0, F.col("gmv"))).alias("newest"),
        F.regr_syy("gmv", "x").alias("syy"),
        F.regr_sxy("gmv", "x").alias("sxy"),
        F.count("*").alias("weeks_used"),
    )
    rmse = F.sqrt(F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)) / F.col("weeks_used"))
    ahead = fit.select("*", rmse.alias("rmse"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    forecast = F.col("level") + F.col("slope") * F.col("horizon")
    return ahead.select(
        "cid",
        F.date_add(F.lit(latest), F.col("horizon") * 7).alias("wk"),
        "horizon",
        forecast.alias("gmv_forecast"),
        (forecast - 1.96 * F.col("rmse")).alias("gmv_low"),
        (forecast + 1.96 * F.col("rmse")).alias("gmv_high"),
        "weeks_used",
        (F.abs(F.col("expected") - F.col("newest")) / F.nullif(F.abs("newest"), F.lit(0.0))).alias("holdout_error"),
    )


def _week_before(column: str, w) -> Column:
    """A figure of the calendar week before; 0 if the car has no row for that week."""
    return F.coalesce(F.when(F.lag("wk").over(w) == F.date_sub("wk", 7), F.lag(column).over(w)), F.lit(0.0))


def car_week_features(activity: DataFrame, hourly: DataFrame, fleets: DataFrame, peak_flag) -> DataFrame:
    """Weekly figures per rostered car with the previous week's hours and the car's age in weeks."""
    act = in_roster(activity.filter(F.col("driver_car_id") > 0), fleets)
    daily = act.groupBy(F.col("driver_car_id").alias("id"), week_start(F.col("created_date_local")).alias("wk")).agg(
        (F.coalesce(F.sum(online_minutes()), F.lit(0)) / 60).alias("oh"),
        F.coalesce(F.sum("gmv_eur"), F.lit(0)).cast("double").alias("gmv"),
        F.coalesce(F.sum("finished_rides"), F.lit(0)).cast("double").alias("rides"),
        F.count_distinct("created_date_local").cast("double").alias("days"),
        F.count_distinct("driver_id").cast("double").alias("drivers"),
    )
    hrs = in_roster(hourly.filter(F.col("driver_car_id") > 0), fleets)
    peak = hrs.groupBy(F.col("driver_car_id").alias("id"), week_start(F.col("created_hour_local")).alias("wk")).agg(
        (F.coalesce(F.sum(F.when(peak_flag(F.col("created_hour_local")), online_minutes())), F.lit(0)) / 60).alias("ph")
    )
    w = Window.partitionBy("id").orderBy("wk")
    feats = daily.join(peak, ["id", "wk"], "left").fillna({"ph": 0.0})
    return feats.select(
        "*",
        _week_before("oh", w).alias("prev_oh"),
        (F.datediff("wk", F.first("wk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))) / 7).cast("double").alias("age"),
        F.lead("wk").over(w).alias("next_wk"),
    )


CHURN_FEATURES = ["oh", "gmv", "rides", "days", "drivers", "ph", "prev_oh", "age"]


def car_churn_model(features: DataFrame, latest: dt.date) -> DataFrame:
    """Probability that a car active in the latest closed week does not drive the week after.

    Labels: a car-week is churned when the car has no activity the next week.
    The model trains on all weeks of activity before the last labelled one, is scored
    on that week (``holdout_auc``), and predicts for the latest closed week.
    """
    holdout_wk = latest - dt.timedelta(days=7)
    f = features.withColumn("label", (F.col("next_wk").isNull() | (F.col("next_wk") != F.date_add("wk", 7))).cast("double"))
    train = f.filter(F.col("wk") < F.lit(holdout_wk))
    holdout = f.filter(F.col("wk") == F.lit(holdout_wk))
    score = f.filter(F.col("wk") == F.lit(latest))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(holdout))
    scored = model.transform(score)
    p = vector_to_array("probability")[1]
    return scored.select(
        "id", "wk", p.alias("churn_probability"), (p >= 0.5).alias("churn_predicted"), F.lit(float(auc)).alias("holdout_auc")
    )


TIER_FEATURES = ["oh", "ph", "ar", "gmv", "brand_pct", "prev_tier_index"]
TIERS = ("none", "N1", "N2")


def next_week_tier_model(scorecard: DataFrame, latest: dt.date) -> DataFrame:
    """Predicted agreement tier of each car for the week after its latest closed week.

    One row per car-week (latest month when a week appears twice); the label
    is the next week's tier. A multinomial logistic regression trains on all
    but the last labelled week, reports its accuracy there, and predicts
    from the latest closed week's figures.
    """
    rows = scorecard.groupBy("id", "wk").agg(F.max_by(F.struct("oh", "ph", "ar", "gmv", "brand_pct", "tier"), "ym").alias("r"))
    rows = rows.select("id", "wk", "r.*").withColumn("tier", F.coalesce("tier", F.lit("none")))
    index = F.when(F.col("tier") == "N2", 2.0).when(F.col("tier") == "N1", 1.0).otherwise(0.0)
    w = Window.partitionBy("id").orderBy("wk")
    rows = rows.withColumn("tier_index", index).select(
        "id", "wk", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("oh", "ph", "ar", "gmv", "brand_pct")], "tier_index",
        _week_before("tier_index", w).alias("prev_tier_index"),
        F.lead("tier_index").over(w).alias("label"),
        F.lead("wk").over(w).alias("next_wk"),
    )
    holdout_wk = latest - dt.timedelta(days=7)
    labelled = rows.filter(F.col("next_wk") == F.date_add("wk", 7))
    train = labelled.filter(F.col("wk") < F.lit(holdout_wk))
    holdout = labelled.filter(F.col("wk") == F.lit(holdout_wk))
    score = rows.filter(F.col("wk") == F.lit(latest))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=TIER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(model.transform(holdout))
    scored = model.transform(score)
    prob = vector_to_array("probability")
    names = F.array(*[F.lit(t) for t in TIERS])
    return scored.select(
        "id",
        F.date_add("wk", 7).alias("wk"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_tier"),
        # A tier that no training row has is missing at the end of the vector.
        *[F.coalesce(F.get(prob, F.lit(i)), F.lit(0.0)).alias(c) for i, c in ((2, "p_n2"), (1, "p_n1"), (0, "p_none"))],
        F.lit(float(acc)).alias("holdout_accuracy"),
    )
