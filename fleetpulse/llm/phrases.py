"""Phrase collocations by dynamic itemset counting.

The texts are dealt into shards that are read in turn, over and over. All words are
counted from the first shard on. A longer phrase is counted from the shard after the one
in which both phrases it consists of but for one word have become frequent, and for one
full cycle, so each shard counts once. Phrases of all lengths are thus counted in the same
scans, and most are done long before one scan for each length would be.

These counts go by hash, which keeps the many rare phrases small. Phrases that share a
hash can only seem too frequent, so none is lost; those that seem frequent are then counted
once more by their words. Which are frequent is kept as bits of their hashes. Bits are only
ever added, so from the bits of now and of one cycle ago each task can tell whether a
phrase is being counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import corpus_table, stored
from fleetpulse.llm.textarrays import chunks, code_points, distinct_spans, lower_ascii, mix, span_texts, words
from fleetpulse.operators.common import first_rows_per_group

#: Parts of the texts, each read by one job at a time.
SHARDS = 2
#: Phrases are told apart by so many bits of a hash until they are named.
COUNTED_BITS = 40
#: Two to this power bits say which phrases are frequent: 16 MB, whatever the number of phrases.
HASH_BITS = 27
#: Bytes of text whose words are numbered together; bounds a worker's memory.
BLOCK_BYTES = 1 << 19
#: So many phrases of one size are summed up before they leave a task.
COUNTED_TOGETHER = 1 << 19

BLANKS = [0x20, 0x09]
#: Phrases don't go on across these.
STOPS = [*map(ord, ".,;:!?"), *range(0x0A, 0x0E)]

BLOCKS = "lang string, words array<string>, hashes binary, codes binary, n long"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, -1 where a phrase ends, with the words they stand for."""
    names = ["lang", "words", "hashes", "codes", "n"]
    types = [pa.string(), pa.list_(pa.string()), pa.binary(), pa.binary(), pa.int64()]
    for batch in batches:
        langs, texts = pd.factorize(np.array(batch["lang"].to_pylist(), object)), batch["text"]
        for number, lang in enumerate(langs[1].tolist()):
            for chunk in chunks(texts.take(pa.array(np.flatnonzero(langs[0] == number))), BLOCK_BYTES):
                points, bounds = code_points(chunk)
                points = lower_ascii(points)
                stop = np.isin(points, STOPS)
                starts, ends, _ = words(points, bounds, ~stop & ~np.isin(points, BLANKS))
                if not len(starts):
                    continue
                codes, example = distinct_spans(points, starts, ends)
                own = span_texts(points, starts[example], ends[example])
                seed = xxhash.xxh32_intdigest(lang)
                hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in own], "<u8")
                # Words with the same number of stops and text starts before them are in one piece.
                stop[bounds[1:-1][bounds[1:-1] < len(stop)]] |= True
                piece = np.cumsum(stop)[starts]
                breaks = np.flatnonzero(piece[1:] != piece[:-1]) + 1
                row = lang, own, hashes.tobytes(), np.insert(codes.astype("<i4"), breaks, -1).tobytes(), len(codes)
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)


def _known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - HASH_BITS)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _occurrences(hashes: np.ndarray, codes: np.ndarray, longest: int, now: np.ndarray, before: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, places and hashes of the phrases that are being counted.

    ``now`` has the bits of the frequent phrases, ``before`` those of one cycle ago, or is
    None in the first cycle, which counts the words.
    """
    inside = codes >= 0
    single = hashed = hashes[codes]
    if before is None:
        at = np.flatnonzero(inside)
        yield 1, at, hashed[at]
    frequent = inside & _known(now, hashed)
    was_frequent = inside & _known(before, hashed) if before is not None else np.zeros(len(codes), bool)
    for size in range(2, longest + 1):
        counted, done = frequent[:-1] & frequent[1:], was_frequent[:-1] & was_frequent[1:]
        if not counted.any():
            return
        hashed = mix(hashed[:-1] * np.uint64(31) + single[size - 1 :])
        at = np.flatnonzero(counted & ~done)
        yield size, at, hashed[at]
        frequent = counted & _known(now, hashed)
        was_frequent = done & _known(before, hashed) if before is not None else done


def _counted(blocks: DataFrame, longest: int, now, before) -> DataFrame:
    """``hash, n`` of the phrases of one shard; ``now`` and ``before`` are broadcast bits."""

    def summed(found: list[np.ndarray]) -> pa.RecordBatch:
        numbers, keys = pd.factorize(np.concatenate(found) >> np.uint64(64 - COUNTED_BITS))
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(numbers, minlength=len(keys)))], ["hash", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for hashes, codes in zip(batch["hashes"], batch["codes"], strict=True):
                arrays = (np.frombuffer(x.as_buffer(), kind) for x, kind in ((hashes, "<u8"), (codes, "<i4")))
                for size, _, found in _occurrences(*arrays, longest, now.value, before and before.value):
                    waiting.setdefault(size, []).append(found)
                    if sum(map(len, waiting[size])) >= COUNTED_TOGETHER:
                        yield summed(waiting.pop(size))
        yield from map(summed, waiting.values())

    return blocks.select("hashes", "codes").mapInArrow(count, "hash long, n long")


def _named(blocks: DataFrame, longest: int, frequent) -> DataFrame:
    """``lang, size, phrase, n`` of the phrases in each block whose bits are set."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, own, hashes, codes in zip(*(batch[c] for c in ("lang", "words", "hashes", "codes")), strict=True):
                own, codes = np.array(own.as_py(), object), np.frombuffer(codes.as_py(), "<i4")
                for size, at, found in _occurrences(np.frombuffer(hashes.as_py(), "<u8"), codes, longest, frequent.value, None):
                    at = at[_known(frequent.value, found)]
                    key = codes[at].astype(np.int64)
                    for k in range(1, size):
                        key = pd.factorize(key)[0] * len(own) + codes[at + k]
                    numbers, keys = pd.factorize(key)
                    example = np.empty(len(keys), np.int64)
                    example[numbers] = at
                    phrases = map(" ".join, zip(*(own[codes[example + k]] for k in range(size)), strict=True))
                    columns = [pa.array([lang.as_py()] * len(keys), pa.string()), pa.array(np.full(len(keys), size, np.int32)), pa.array(list(phrases), pa.string()), pa.array(np.bincount(numbers, minlength=len(keys)))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])

    return blocks.select("lang", "words", "hashes", "codes").mapInArrow(name, "lang string, size int, phrase string, n long")


def _bits(frequent: DataFrame) -> np.ndarray:
    """The bits of all ``frequent[hash]``, put together by Spark into at most 2 ** (HASH_BITS - 6) rows."""
    slot = F.shiftright("hash", COUNTED_BITS - HASH_BITS)
    places = frequent.select(F.shiftright(slot, 6).alias("place"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int")).alias("bit"))
    found = places.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (HASH_BITS - 6), np.uint64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def frequent_phrases(documents: DataFrame, least: int = 30, longest: int = 4, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs at least ``least`` times, with its exact count; and the words per language.

    Returns ``lang, size, phrase, n`` and ``lang, n``. See ``collocations`` for what a phrase is.
    """
    spark = documents.sparkSession
    read = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = stored(read.mapInArrow(_blocks, BLOCKS).withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")), "phrases", "shard")
    versions = [spark.sparkContext.broadcast(np.zeros(1 << (HASH_BITS - 6), np.uint64))]
    counts, step = None, 0
    while step < shards or not np.array_equal(versions[step].value, versions[step - shards].value):
        before = versions[step - shards] if step >= shards else None
        own = _counted(blocks.filter(F.col("shard") == step % shards), longest, versions[step], before).withColumn("since", F.lit(step))
        every = own if counts is None else counts.unionByName(own)
        summed = every.groupBy("hash").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # A cycle after its first occurrence a phrase has met every shard; what is rare by then stays rare.
        counts = stored(summed.filter((F.col("n") >= least) | (F.col("since") > step + 1 - shards)), "phrases")
        step += 1
        versions.append(spark.sparkContext.broadcast(_bits(counts.filter(F.col("n") >= least))))
        if before:
            before.unpersist()
    exact = _named(blocks, longest, versions[step]).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return exact.filter(F.col("n") >= least), blocks.groupBy("lang").agg(F.sum("n").alias("n"))


def _part(first: Column, size: Column) -> Column:
    """``size`` words of the phrase, from word ``first`` on (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Words are runs without blanks or tabs, with A-Z in lower case; phrases of 2 to
    ``longest`` words don't go on across punctuation or line ends. With a occurrences of a
    phrase, cut into two parts that occur l and r times, the score is 2,000,000 * a / (l + r),
    rounded down, for the cut that makes it least. A phrase is left out if a longer frequent
    one with at least 80 % of its occurrences contains it. Returns: lang, rank, phrase, a, l,
    r, n (all words of the language), score.

    A null language is ``und``, a null text is empty. Repeated rows count as often as they
    occur. Other columns are ignored.
    """
    found, totals = frequent_phrases(documents, least, longest, shards)
    counts = stored(found, "phrases")
    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("*", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    shorter = phrases.filter("size > 2").select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("own"))
    inner = shorter.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("own") + 1)).alias("at")).select("lang", _part(F.col("at"), F.col("own")).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(F.expr("longer IS NULL OR 100 * CAST(longer AS DECIMAL(20,0)) < 80 * CAST(a AS DECIMAL(20,0))")).drop("longer")
    best = first_rows_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 phrases of each language in all documents."""
    return collocations(corpus_table(spark, data_dir, "documents"))
