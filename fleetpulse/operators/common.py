"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def left_join_spread_nulls(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, salt_cols: list[str], spread: int = 1024
) -> DataFrame:
    """Left equi join whose NULL-key rows are spread over many partitions.

    NULL keys never match, but in a shuffle join they all hash to one
    partition; when many rows lack the key (a payout id before payment) that
    partition becomes the straggler. The join key is extended with a salt
    that is 0 for keyed rows and a hash of ``salt_cols`` in ``[0, spread)`` for
    NULL-key rows, so NULL rows scatter while matches are unchanged. The salt
    is deterministic, so a recomputed task routes rows the same way. When the planner
    broadcasts ``right`` the salt costs nothing.
    """
    salt = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(*salt_cols), F.lit(spread))).otherwise(F.lit(0))
    lhs = left.withColumn("__salt", salt)
    rhs = right.withColumn("__rsalt", F.lit(0).cast("long"))
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("__salt") == F.col("__rsalt"))
    return lhs.join(rhs, cond, "left").drop("__salt", "__rsalt")


def require_rows(df: DataFrame, message: str) -> None:
    """Fails when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(message)


def first_rows_per_group(
    df: DataFrame,
    group: list[str],
    order: list,
    k: int,
    rank_col: str = "rank",
    buckets: int = 64,
    bucket_by: list[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    An exact two-level top-k: rows are first ranked within ``buckets`` hash
    buckets inside each group (a hash of ``bucket_by``, all columns by
    default), and only each bucket's first ``k`` rows reach the group-wide
    ranking; the group's first ``k`` rows are always among them. A large
    group is therefore sorted in ``buckets`` tasks, and the final ranking
    sees at most ``buckets * k`` rows per group, whatever ``k`` is (Spark's
    own per-task group limit only applies to small ``k``).
    """
    bucket = F.pmod(F.xxhash64(*(bucket_by or df.columns)), F.lit(buckets))
    inner = Window.partitionBy(*group, "__bucket").orderBy(*order)
    pre = (
        df.withColumn("__bucket", bucket)
        .withColumn("__inner", F.row_number().over(inner))
        .filter(F.col("__inner") <= k)
        .drop("__bucket", "__inner")
    )
    outer = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(outer)).filter(F.col(rank_col) <= k)
