"""Input tables and shared working tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import new_run_dir
from fleetpulse.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(rows: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``rows`` written once to the cluster's shared folder and read back.

    What is read from the result never recomputes ``rows``, also after an
    executor is lost. With ``by``, a filter on that column reads its part alone.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    (rows.write.partitionBy(by) if by else rows.write).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
