"""Tables with one row per key, brought up to date by batches.

Rows lie in hash buckets of their key. A batch is first stored as it is, so it is computed
once; then only the buckets that it touches are read, combined with it and written as new
files. The log entry written last makes them the current ones and names the batch. A run
that stops before leaves files that nobody reads, and a batch in the log is never applied
again, so a replay changes nothing.

Layout: ``batches/<entry>``, ``data/<entry>`` partitioned by ``bucket``, and
``log/<number>`` with the entry's name, batch and buckets.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "number long, entry string, batch string, buckets array<int>"


def rows_or_none(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """JSON rows under ``path``, none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class KeyedTable:
    """The table under ``root``. Every use of a table must give the same ``keys`` and ``buckets``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 32):
        self.spark, self.root, self.keys, self.buckets = spark, root, keys, buckets

    def _log(self) -> DataFrame:
        return rows_or_none(self.spark, os.path.join(self.root, "log", "*"), LOG)

    def applied(self, batch: str) -> bool:
        return not self._log().filter(F.col("batch") == batch).isEmpty()

    def _stored(self, only: list[int] | None = None) -> DataFrame | None:
        """Current rows with their bucket; ``only`` of some buckets."""
        newest = self._log().select(F.explode("buckets").alias("bucket"), "number", "entry").groupBy("bucket").agg(F.max_by("entry", "number").alias("entry"))
        places: dict[str, list[int]] = {}
        for row in newest.collect():  # at most one row a bucket
            if only is None or row.bucket in only:
                places.setdefault(row.entry, []).append(row.bucket)
        result = None
        for entry, own in places.items():
            rows = self.spark.read.parquet(os.path.join(self.root, "data", entry)).filter(F.col("bucket").isin(own))
            result = rows if result is None else result.unionByName(rows)
        return result

    def read(self) -> DataFrame:
        """The current rows. A table must have been given a batch before."""
        rows = self._stored()
        if rows is None:
            raise ValueError(f"no batch was merged into {self.root} yet")
        return rows.drop("bucket")

    def batch_keys(self, batch: str) -> DataFrame:
        """The keys that ``batch`` brought."""
        entry = self._log().filter(F.col("batch") == batch).first().entry
        return self.spark.read.parquet(os.path.join(self.root, "batches", entry)).select(*self.keys).distinct()

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, list[str]], DataFrame], batch: str) -> bool:
        """Applies ``rows`` as ``batch``; False if that was done before.

        ``combine(rows, keys)`` makes one row per key of stored and new rows together, with
        the same columns, and must not depend on their order.
        """
        log = self._log().agg(F.max("number").alias("last"), F.max(F.col("batch") == batch).alias("applied")).first()
        if log.applied:
            return False
        number = 0 if log.last is None else log.last + 1
        entry = f"{number:012d}_{uuid.uuid4().hex}"
        landed = os.path.join(self.root, "batches", entry)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        # Not partitioned: every task has rows of every bucket, and would write a file for each.
        rows.withColumn("bucket", bucket).write.parquet(landed)
        new = self.spark.read.schema(f"{_ddl(rows)}, bucket int").parquet(landed)
        touched = sorted(r.bucket for r in new.select("bucket").distinct().collect())
        if touched:
            old = self._stored(touched)
            both = new if old is None else old.select(new.columns).unionByName(new)
            # Keys of one bucket meet in one task, so combining needs no further shuffle and a bucket is one file.
            merged = combine(both.repartition(self.buckets, "bucket"), ["bucket", *self.keys])
            merged.select(new.columns).write.partitionBy("bucket").parquet(os.path.join(self.root, "data", entry))
        done = self.spark.createDataFrame([(number, entry, batch, touched)], LOG)
        done.coalesce(1).write.mode("errorifexists").json(os.path.join(self.root, "log", f"{number:012d}"))
        return True


class AppendedTable:
    """Rows that only ever join those before them, under ``root``. A batch in the log is never added again."""

    LOG = "batch string, path string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _log(self) -> DataFrame:
        return rows_or_none(self.spark, os.path.join(self.root, "log", "*"), self.LOG)

    def append(self, rows: DataFrame, batch: str) -> bool:
        """Adds ``rows`` as ``batch``; False if that was done before. What a stopped attempt left is not read."""
        if not self._log().filter(F.col("batch") == batch).isEmpty():
            return False
        path = os.path.join(self.root, "data", uuid.uuid4().hex)
        rows.write.parquet(path)
        self.spark.createDataFrame([(batch, path)], self.LOG).coalesce(1).write.mode("errorifexists").json(os.path.join(self.root, "log", batch))
        return True

    def read(self) -> DataFrame:
        """The rows of all batches, of which there must be one."""
        return self.spark.read.parquet(*(row.path for row in self._log().collect()))  # one row a batch


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def sums(*columns: str) -> Callable[[DataFrame, list[str]], DataFrame]:
    """Combines rows by adding up ``columns``, nulls skipped; each keeps its type."""

    def combine(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in columns))

    return combine


def latest(*order: str) -> Callable[[DataFrame, list[str]], DataFrame]:
    """Combines rows by keeping the one that is greatest by ``order``."""

    def combine(rows: DataFrame, keys: list[str]) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_row")).select(*keys, "_row.*")

    return combine
