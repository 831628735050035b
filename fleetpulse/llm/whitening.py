"""Whitening of embeddings that are fitted on distinct vectors.

Entries are first rounded down to integers, so equal vectors can be told exactly.
Each distinct vector is then counted once, or as often as it occurs, in the mean and
the covariance; it is whitened once, and the result is joined back to all its rows.
The vectors stay on the executors. Only sums per dimension and the covariance, whose
size depends on the number of dimensions alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import corpus_table, stored

#: An entry c becomes the integer floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Integers of a larger size than this can't be summed exactly over many rows; such entries count as not finite.
MOST = 1 << 40
#: The rows of one vector are dealt over so many tasks when results are joined back.
SPREAD = 1024
#: Components with less than this share of the greatest variance hold rounding errors alone.
LEAST_VARIANCE = 1e-10


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct integer vector of a batch, with the ids of all its rows."""
    for batch in batches:
        ids, vectors = batch.column(0), batch.column(1)
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            scaled = np.floor(entries.reshape(-1, length) * SCALE) + SHIFT  # a null entry is not a number here
            usable = (np.abs(scaled) < MOST).all(axis=1)
            x = np.ascontiguousarray(scaled[usable].astype("<i8"))
            if not len(x):
                continue
            distinct, codes = np.unique(x.view(f"V{8 * length}").ravel(), return_inverse=True)
            sizes = np.bincount(codes)
            members = ids.take(pa.array(rows[usable][np.argsort(codes, kind="stable")]))
            bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in distinct], pa.binary()), pa.ListArray.from_arrays(bounds, members.cast(pa.int64()))], ["x", "vec_ids"])


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i8").reshape(-1, dimensions)


def _sums(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray]:
    """Total weight, and weighted sum of each dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(dimensions + 1, np.int64)
        for batch in batches:
            weight = batch["weight"].to_numpy()
            sums += np.concatenate((weight @ _matrix(batch["x"], dimensions), [weight.sum()]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions + 1)), pa.array(sums)], ["place", "value"])

    found = vectors.select("x", "weight").mapInArrow(partial, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
    sums = np.array([r.value for r in found.orderBy("place").collect()], np.int64)
    return int(sums[-1]), sums[:-1]


def _products(rows: DataFrame, columns: int, centred) -> np.ndarray:
    """Sum over all rows of the outer product of ``centred(batch)``, whose rows already carry the root of their weight."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((columns, columns))
        for batch in batches:
            own = centred(batch)
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(columns * columns)), pa.array(total.ravel())], ["place", "value"])

    found = rows.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in found.orderBy("place").collect()]).reshape(columns, columns)


def _squares(deviations: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest * largest * deviations.shape[1] < 1 << 63:
        return pa.array((deviations * deviations).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(v * v for v in row)) for row in deviations.tolist()], pa.decimal128(38, 0))


RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = 16, by_count: bool = False) -> DataFrame:
    """The first principal components of each vector, with unit variance.

    ``embeddings`` has an id and an array of numbers as its first two columns; others
    are ignored. Each distinct integer vector has weight one in the fit, or with
    ``by_count`` the number of its rows. Returns per row and component: vec_id,
    component (from 1, by falling variance), n (total weight), deviation (the exact
    sum over dimensions of (n * x - S)^2, where S is the weighted sum), whitened,
    explained (share of the total variance) and identity_error (the largest entry by
    which the covariance of all whitened vectors differs from the identity).

    Left out are vectors that are null, empty or of another length than most, and those
    with a null, infinite or huge entry. Repeated ids give repeated rows. There are fewer
    components when the vectors span fewer dimensions, and none for a single vector.
    """
    spark = embeddings.sparkSession
    read = embeddings.select(F.col(embeddings.columns[0]).cast("long"), embeddings.columns[1])
    entries = read.mapInArrow(_entries, "x binary, vec_ids array<long>").withColumn("part", F.pmod(F.xxhash64("vec_ids"), F.lit(SPREAD)))
    entries = stored(entries, "whitening")
    lengths = entries.groupBy(F.octet_length("x").alias("bytes")).agg(F.sum(F.size("vec_ids")).alias("rows"))
    most = lengths.orderBy(F.desc("rows"), F.desc("bytes")).first()
    if most is None:
        return spark.createDataFrame([], RESULT)
    dimensions = most.bytes // 8
    # The rows of a frequent vector are few here: one for each input batch that holds it.
    weight = F.sum(F.size("vec_ids")) if by_count else F.lit(1)
    grouped = entries.filter(F.octet_length("x") == most.bytes).groupBy("x").agg(weight.cast("long").alias("weight"), F.collect_set("part").alias("parts"))
    vectors = stored(grouped, "whitening")
    n, sums = _sums(vectors, dimensions)

    def weighted(batch: pa.RecordBatch) -> np.ndarray:
        deviations = n * _matrix(batch["x"], dimensions) - sums  # exact, so that the shift cancels before any rounding
        return deviations / n * np.sqrt(batch["weight"].to_numpy())[:, None]

    covariance = _products(vectors.select("x", "weight"), dimensions, weighted) / n
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), np.finfo(float).tiny)]
    if not len(order):
        return spark.createDataFrame([], RESULT)
    turn = directions[:, order] / np.sqrt(variances[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = n * _matrix(batch["x"], dimensions) - sums
            whitened = (deviations / n) @ turn
            bounds = pa.array(np.arange(len(whitened) + 1) * len(order), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["weight"], batch["parts"], _squares(deviations), pa.ListArray.from_arrays(bounds, pa.array(whitened.ravel()))],
                ["x", "weight", "parts", "deviation", "whitened"],
            )

    projected = stored(vectors.mapInArrow(project, "x binary, weight long, parts array<long>, deviation decimal(38,0), whitened array<double>"), "whitening")

    def rooted(batch: pa.RecordBatch) -> np.ndarray:
        return batch["whitened"].flatten().to_numpy().reshape(-1, len(order)) * np.sqrt(batch["weight"].to_numpy())[:, None]

    unit = _products(projected.select("whitened", "weight"), len(order), rooted) / n
    error = float(np.abs(unit - np.eye(len(order))).max())
    explained = F.array(*(F.lit(float(v)) for v in variances[order] / np.trace(covariance)))
    by_part = projected.select("x", "deviation", "whitened", F.explode("parts").alias("part"))
    rows = entries.join(by_part, ["x", "part"]).select(F.explode("vec_ids").alias("vec_id"), "deviation", "whitened")
    placed = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    whitened = whiten(corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
