"""Tables kept as one partition per applied batch.

Each batch is written into its own partition (``part=<id>``, under any other
partition columns) with dynamic partition overwrite, so writing the same batch
again replaces exactly what it wrote before: a replay after a stop can never
count a batch twice, even if the stop came after the data and before the
ledger. The ledger (``_applied/``) records finished batches so that reruns
skip them. Many batches can be applied in one write (a backfill is one job,
not one job per batch). Readers fold the parts by key (sum, latest, ...),
which is what an upsert by key means for these tables; compaction can fold
old parts later.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def applied(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids of batches already applied to the table (``part``)."""
    try:
        return spark.read.schema("part string").json(os.path.join(table_dir, "_applied", "*"))
    except AnalysisException:
        return spark.createDataFrame([], "part string")


def write_parts(
    spark: SparkSession, df: DataFrame, table_dir: str, part_col: str, partition_by: tuple[str, ...] = ()
) -> list[str]:
    """Applies every batch of ``df`` (identified by ``part_col``) not applied before.

    Returns the batch ids written. The ledger entry is written after the data.
    """
    done = applied(spark, table_dir)
    todo = df.withColumn("part", F.col(part_col).cast("string")).drop(part_col) if part_col != "part" else df
    todo = todo.join(done, "part", "left_anti")
    # Distinct batch ids of the write: one row per batch.
    new_parts = sorted(r["part"] for r in todo.select("part").distinct().collect())
    if not new_parts:
        return []
    (
        todo.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "part")
        .parquet(os.path.join(table_dir, "data"))
    )
    spark.createDataFrame([(p,) for p in new_parts], "part string").coalesce(1).write.mode("overwrite").json(
        os.path.join(table_dir, "_applied", uuid.uuid4().hex)
    )
    return new_parts


def write_part(spark: SparkSession, df: DataFrame, table_dir: str, part: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Applies ``df`` as the single batch ``part``; False when it was applied before."""
    return bool(write_parts(spark, df.withColumn("part", F.lit(part)), table_dir, "part", partition_by))


def read_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of all applied parts, with the ``part`` column as text."""
    df = spark.read.parquet(os.path.join(table_dir, "data"))
    return df.withColumn("part", F.col("part").cast("string"))
