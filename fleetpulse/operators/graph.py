"""Connected components, and those of the graph of drivers and cars.

Edges are moved rather than labels: each node's neighbours are linked to the least
node among them, first the greater neighbours, then the lesser ones ("large star"
and "small star"). Every round halves the way to the least node at least, so a long
chain needs about log(n) rounds, and all ends as stars around least nodes. Each
round's edges are written to the cluster's shared folder and read back, which cuts the
lineage so that a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges[a, b]``; a component is named by its least node.

    An edge from a node to itself makes that node appear. Edges with a null end are left out.
    """
    edges = edges.filter("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "components")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    state = None
    while True:
        both = edges.filter("a != b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("_e")).select("_e.*")
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        lesser = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(lesser, "a").select(F.explode(F.array(F.struct("a", F.col("_least").alias("b")), F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias("_e"))
        edges = stored(small.select("_e.*").filter("a != b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def driver_car_edges(activity: DataFrame) -> DataFrame:
    return activity.filter(F.col("driver_car_id") > 0).select(
        F.col("driver_id").alias("d"), F.col("driver_car_id").alias("c")
    ).distinct()


def component_labels(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(driver_labels[d, label], car_labels[c, label])`` with label = least driver id of the component."""
    edges = driver_car_edges(activity).checkpoint()
    # Drivers come before cars, so that a component's least node is a driver.
    driver, car = (F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in ((0, "d"), (1, "c")))
    alone = activity.select(F.col("driver_id").alias("d")).distinct().select(driver.alias("a"), driver.alias("b"))
    labels = connected_components(edges.select(driver.alias("a"), car.alias("b")).unionByName(alone)).select("node.*", F.col("component.id").alias("label")).checkpoint()
    return labels.filter("kind = 0").select(F.col("id").alias("d"), "label"), labels.filter("kind = 1").select(F.col("id").alias("c"), "label")


def driver_car_components(activity: DataFrame) -> DataFrame:
    """One row per node: kind, entity, component (least driver id), size, fleets of its rows."""
    drivers, cars = component_labels(activity)
    nodes = drivers.select(F.lit("driver").alias("kind"), F.col("d").alias("entity"), F.col("label").alias("component")).unionByName(
        cars.select(F.lit("car").alias("kind"), F.col("c").alias("entity"), F.col("label").alias("component"))
    )
    sizes = nodes.groupBy("component").agg(F.count("*").alias("size"))
    fleets = (
        activity.select(F.col("driver_id").alias("d"), "company_id")
        .distinct()
        .join(drivers, "d")
        .groupBy(F.col("label").alias("component"))
        .agg(F.count_distinct("company_id").alias("fleets"))
    )
    return nodes.join(sizes, "component").join(fleets, "component", "left").select(
        "kind", "entity", "component", "size", F.coalesce(F.col("fleets"), F.lit(0)).cast("long").alias("fleets")
    )
