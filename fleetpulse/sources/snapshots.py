"""Versioned report snapshots.

Layout under a snapshot root::

    data/<version>/<attempt>/<dataset>/ym=.../part-*.parquet   monthly datasets, partitioned by month
    data/<version>/<attempt>/fleets/part-*.parquet             the roster, unpartitioned
    manifests/<version>/part-*.json                            one row per dataset: name, path

A version becomes visible only when its manifest is committed, and the
manifest is written after every dataset. Each dataset and the manifest are
written by Spark's output committer, which moves finished files into place;
a run that stops midway leaves data without a manifest, which readers ignore,
so they always see the previous complete version or the new one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.sources.keyed import rows_or_none

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("partitioned", T.BooleanType()),
        T.StructField("written_at", T.StringType()),
    ]
)


def new_version(as_of: dt.date) -> str:
    """A version id that sorts by report date, then by time of writing."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{as_of.isoformat()}_{stamp}_{uuid.uuid4().hex[:8]}"


def write_snapshot(spark: SparkSession, datasets: dict[str, DataFrame], root: str, as_of: dt.date, version: str | None = None) -> str:
    """Writes every dataset to a new version folder, then its manifest; returns the version.

    A run that names its ``version`` can tell after a stop whether it was committed. What
    an earlier attempt left of it is not read.
    """
    version = version or new_version(as_of)
    base = os.path.join(root, "data", version, uuid.uuid4().hex[:8])

    def write(name: str, df: DataFrame) -> tuple:
        path = os.path.join(base, name)
        partitioned = "ym" in df.columns
        writer = df.write.mode("errorifexists")
        if partitioned:
            writer = writer.partitionBy("ym")
        writer.parquet(path)
        return version, as_of.isoformat(), name, path, partitioned

    with ThreadPoolExecutor(len(datasets)) as pool:
        entries = list(pool.map(write, datasets.keys(), datasets.values()))
    written_at = dt.datetime.now(dt.timezone.utc).isoformat()
    manifest = spark.createDataFrame([(*e, written_at) for e in entries], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(os.path.join(root, "manifests", version))
    return version


def manifests(spark: SparkSession, root: str) -> DataFrame:
    """Committed manifest rows of all versions (empty when none)."""
    return rows_or_none(spark, os.path.join(root, "manifests", "*"), MANIFEST_SCHEMA)


def latest_version(spark: SparkSession, root: str, as_of: dt.date | None = None) -> str | None:
    """The newest committed version, optionally only among those of ``as_of``."""
    m = manifests(spark, root)
    if as_of is not None:
        m = m.filter(F.col("as_of") == as_of.isoformat())
    row = m.agg(F.max("version").alias("v")).collect()[0]
    return row["v"]


def read_snapshot(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    """The datasets of one committed version, with their written types."""
    rows = manifests(spark, root).filter(F.col("version") == version).collect()
    out = {}
    for r in rows:
        df = spark.read.parquet(r["path"])
        if r["partitioned"]:
            df = df.withColumn("ym", F.col("ym").cast("string"))
        out[r["dataset"]] = df
    return out


def snapshot_counts(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Rows read back from a version: ``dataset, ym, rows`` (``ym`` NULL for the roster)."""
    parts = []
    for name, df in read_snapshot(spark, root, version).items():
        if "ym" in df.columns:
            counts = df.groupBy(F.col("ym").cast("string").alias("ym")).agg(F.count("*").alias("rows"))
        else:
            counts = df.agg(F.count("*").alias("rows")).select(F.lit(None).cast("string").alias("ym"), "rows")
        parts.append(counts.select(F.lit(name).alias("dataset"), "ym", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
