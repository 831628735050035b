"""Table readers.

Tables live as Parquet datasets named ``<name>.parquet`` under one folder (a
file or a directory of part files, possibly partitioned). ``Tables`` reads each
one lazily with its declared schema, so the Parquet scan sees the column
pruning and predicates of the query that uses it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class Tables:
    """Lazily read input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
