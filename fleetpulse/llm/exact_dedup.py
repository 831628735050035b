"""Exact duplicates through an extendible-hash index of all texts.

The directory maps the first bits of a text's hash to a bucket. It starts with one
bucket and doubles as long as a bucket holds more than its share, so a bucket is a
range of hashes. Its owner task reads the bucket in order of the hashes, chains
different texts with equal hashes and compares bytes. The index it leaves in the
shared folder has an entry for each text of an input batch, not for each copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import corpus_table, stored

#: A bucket that would hold more text is split while the directory has bits left.
BUCKET_BYTES = 64 << 20
#: The directory has at most two to this power places.
MOST_BITS = 16


def _normal(text: str | None) -> bytes:
    return (text or "").encode().lower()  # of bytes, only A-Z are lower-cased


def _hash(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big")


def directory(sizes: dict[int, int], most: int = BUCKET_BYTES, bits: int = MOST_BITS) -> np.ndarray:
    """The bucket of each value of the first bits of a hash.

    ``sizes`` has the bytes of text by the first ``bits`` bits. Each bucket with
    more than ``most`` bytes is split by the next bit; the directory doubles when a
    split bucket already used all its bits.
    """
    counts = np.zeros(1 << bits, np.int64)
    counts[list(sizes)] = list(sizes.values())
    sums = np.concatenate(([0], np.cumsum(counts)))
    places, depth = np.zeros(1, np.int64), 0
    depths = {0: 0}
    while over := [b for b, d in depths.items() if d < bits and _bytes_in(places, depth, b, sums, bits) > most]:
        for bucket in over:
            if depths[bucket] == depth:
                places, depth = np.repeat(places, 2), depth + 1
            own = np.flatnonzero(places == bucket)
            new = len(depths)
            places[own[len(own) // 2 :]] = new
            depths[bucket] = depths[new] = depths[bucket] + 1
    return places


def _bytes_in(places: np.ndarray, depth: int, bucket: int, sums: np.ndarray, bits: int) -> int:
    own = np.flatnonzero(places == bucket)
    width = 1 << (bits - depth)
    return int(sums[(own[-1] + 1) * width] - sums[own[0] * width])


def _first_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_normal(t) for t in batch["text"].to_pylist()]
        first = [_hash(hashlib.sha256(t).digest()) >> (64 - MOST_BITS) for t in texts]
        keys, codes = np.unique(np.array(first, np.int64), return_inverse=True)
        sizes = np.bincount(codes, [len(t) for t in texts], len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sizes)], ["first", "size"])


def _entries(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each different text of a batch, with all its documents."""
    shift = 64 - (len(places).bit_length() - 1)
    for batch in batches:
        found: dict[bytes, list[int]] = {}
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found.setdefault(_normal(text), []).append(doc_id)
        digests = [hashlib.sha256(t).digest() for t in found]
        hashes = np.array([_hash(d) for d in digests], np.uint64)
        at = (hashes >> np.uint64(shift)).astype(np.int64) if shift < 64 else np.zeros(len(hashes), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places[at]), pa.array(hashes.view(np.int64)), pa.array([d.hex() for d in digests], pa.string()), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.list_(pa.int64()))],
            ["bucket", "hash", "text_sha256", "text", "doc_ids"],
        )


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the texts of an owner's buckets. The rows come in order of bucket and hash."""
    last, chain, number = None, [], -1
    for batch in batches:
        texts = []
        for key, text in zip(zip(batch["bucket"].to_pylist(), batch["hash"].to_pylist(), strict=True), batch["text"].to_pylist(), strict=True):
            if key != last:
                last, chain = key, []
            same = next((n for n, known in chain if known == text), None)
            if same is None:
                same = number = number + 1
                chain.append((number, text))
            texts.append(same)
        yield pa.RecordBatch.from_arrays([batch["bucket"], batch["text_sha256"], pa.array(texts, pa.int64()), batch["doc_ids"]], ["bucket", "text_sha256", "text_no", "doc_ids"])


def text_index(documents: DataFrame) -> DataFrame:
    """The stored index: ``bucket, text_sha256, text_no, doc_ids, entry``; bucket, owner and text_no tell a text."""
    spark = documents.sparkSession
    read = documents.select("doc_id", "text")
    sizes = read.mapInArrow(_first_bits, "first long, size long").groupBy("first").agg(F.sum("size").alias("size"))
    places = directory({r["first"]: r["size"] for r in sizes.collect()})
    buckets = int(places.max()) + 1
    entries = read.mapInArrow(lambda batches: _entries(batches, places), "bucket long, hash long, text_sha256 string, text binary, doc_ids array<long>")
    owners = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # An owner's ranges are parts of buckets, so that few buckets still have many owners.
    owned = entries.repartition(owners, "bucket", F.shiftright("hash", 48)).sortWithinPartitions("bucket", "hash")
    index = owned.mapInArrow(_chained, "bucket long, text_sha256 string, text_no long, doc_ids array<long>")
    return stored(index.withColumn("owner", F.spark_partition_id()).withColumn("entry", F.monotonically_increasing_id()), "exact_dedup")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Groups documents whose texts are equal but for the case of A-Z; the largest doc_id of a group stays.

    Returns for every row: doc_id, keep_id, group_size, kept, text_sha256. A null
    text is an empty one. Of rows that repeat the largest doc_id one is kept. Other
    columns of ``documents`` are ignored.
    """
    index = text_index(documents)
    text = ["owner", "text_no"]
    best = F.max(F.struct(F.array_max("doc_ids").alias("keep_id"), "entry"))
    groups = index.groupBy(*text).agg(best.alias("_best"), F.sum(F.size("doc_ids")).alias("group_size"))
    rows = index.join(groups, text).select("*", F.posexplode("doc_ids").alias("_at", "doc_id"))
    first = F.array_position("doc_ids", F.col("_best.keep_id")) - 1
    kept = (F.col("entry") == F.col("_best.entry")) & (F.col("_at") == first)
    return rows.select("doc_id", F.col("_best.keep_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact duplicates among all documents."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
