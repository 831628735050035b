"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "fleetpulse", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development runs: UTC session zone, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``); set it to
    a folder every executor can read, never a machine-local one.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "fleetpulse", job, uuid.uuid4().hex)


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written once to a fresh folder of ``job`` and read back, so that several uses compute them once."""
    path = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def all_stored(datasets: dict[str, DataFrame], job: str) -> dict[str, DataFrame]:
    """``stored`` for each of several datasets, side by side: while Spark plans one, the others run."""
    with ThreadPoolExecutor(len(datasets)) as pool:
        return dict(zip(datasets, pool.map(lambda rows: stored(rows, job), datasets.values()), strict=True))
