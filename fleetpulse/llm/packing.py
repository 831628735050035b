"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Only the lengths decide which documents share a sequence, and there are no more
lengths than tokens in a sequence. So the plan is made from one count per length,
whatever the number of documents: first sets of one to three lengths that provably
lose to no other choice for their longest member are fixed (Martello and Toth's
dominance), then the rest is placed by best fit: longest first, each in the fullest
sequence that has room for it. The documents of each length are then numbered
in parallel, and their numbers lead them to the places planned for that length.
"""

from __future__ import annotations

import bisect
import functools
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.byte_bpe import read_ranks
from fleetpulse.llm.tables import corpus_table, stored
from fleetpulse.llm.textarrays import PieceMemo, byte_bpe_pieces, chunks, code_points

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
SEPARATOR = 2
#: Documents of one length are numbered in so many groups, each by one task.
NUMBER_GROUPS = 4096
#: A length and a document number within it make one sorted key.
KEY_SHIFT = np.int64(48)


@functools.cache
def _worker(path: str) -> tuple[tiktoken.Encoding, PieceMemo]:
    encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens=SPECIAL)

    def solve(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [encoding.encode_ordinary(p) for p in pieces]
        return np.fromiter((i for x in ids for i in x), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    return encoding, PieceMemo(solve)


def token_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text and the separator after it. A special string inside a text is its special token."""
    encoding, memo = _worker(path)
    end = np.array([SEPARATOR], np.int32)
    for chunk in chunks(texts):
        points, bounds = code_points(chunk)
        starts, ends, of_text = byte_bpe_pieces(points, bounds)
        places = memo(points, starts, ends)
        ids = memo.lists(places)
        cuts = np.concatenate(([0], np.cumsum(memo.lengths[places])))[of_text]
        special = pc.match_substring(chunk, next(iter(SPECIAL))).to_pylist()
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
            own = np.array(encoding.encode(chunk[i].as_py(), allowed_special="all"), np.int32) if special[i] else ids[a:b]
            yield np.concatenate((own, end))


def cut_pieces(text: Column, capacity: int, folder: str | None = None) -> Column:
    """The pieces of a text's ids: ``piece, start, length, ids_crc32``. All but the first have ``capacity`` tokens."""

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces_of(texts: pa.Array) -> pa.Array:
        rows, sizes = [], [0]
        for ids in token_ids(texts, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)):
            raw = ids.astype("<u4").tobytes()
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            rows += [(i, a, b - a, zlib.crc32(raw[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            sizes.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        fields = [pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])]
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"]))

    return pieces_of(text)


def longest_pair(sizes: list[int], counts: Counter, room: int) -> int:
    """The greatest sum of two of the documents that fits in ``room``, or 0. ``sizes`` ascend."""
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        both = sizes[low] + sizes[high]
        if both > room or (low == high and counts[sizes[low]] < 2):
            high -= 1
        else:
            best = max(best, both)
            low += 1
    return best


def dominant_set(longest: int, sizes: list[int], counts: Counter, capacity: int) -> tuple[int, ...] | None:
    """Lengths to put beside ``longest`` such that no other choice is better, or None if none is proven.

    ``sizes`` are the lengths left in ascending order, ``longest`` included;
    ``counts`` says how many documents have each, that of ``longest`` without the one placed.
    A choice is no better if each of its documents fits in the place that one of the
    proven set would take elsewhere; two of them may share such a place.
    """
    room = capacity - longest
    if room and counts[room]:
        return (room,)  # whatever else fits here also fits in its place elsewhere
    left = [s for s in sizes[: bisect.bisect_right(sizes, room)] if counts[s]]
    if not left:
        return ()
    least = [s for s in left[:3] for _ in range(min(counts[s], 3))][:3]
    if len(least) == 3 and sum(least) <= room:
        return None  # three further documents fit: too many choices to rule out
    first = left[-1]
    if longest_pair(left, counts, room) <= first:
        return (first,)
    second = next((s for s in reversed(left) if s <= room - first and counts[s] > (s == first)), None)
    if second is None:
        return None
    # Pairs whose shorter document is longer than the second have to share the place of the first.
    return (first, second) if longest_pair([s for s in left if s > second], counts, room) <= first else None


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Places documents, longest first, each in the fullest sequence that still has room for it.

    Sequences with the same content are handled together, so the work depends on the
    number of lengths.
    """
    rooms: list[int] = []  # the rooms left in open sequences, in ascending order
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def keep(chosen: tuple[int, ...], room: int, times: int) -> None:
        if times:
            if room not in open_by_room:
                bisect.insort(rooms, room)
            open_by_room.setdefault(room, []).append((chosen, times))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect.bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                chosen, times = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                chosen, room, times = (), capacity, left
            # A sequence just added to is the fullest one, so it takes the next ones of this length too.
            per = room // size
            full = min(times, left // per)
            keep(chosen + (size,) * per, room - size * per, full)
            left -= full * per
            rest = left if full < times else 0
            if rest:
                keep(chosen + (size,) * rest, room - size * rest, 1)
                left = 0
            if chosen:
                keep(chosen, room, times - full - (rest > 0))
    return [group for groups in open_by_room.values() for group in groups]


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences are filled that way.

    ``lengths`` says how many documents have each length up to ``capacity``. The
    work depends on the number of different lengths, not on that of documents.
    """
    counts = Counter({s: n for s, n in lengths.items() if n})
    fixed = dominant_sequences(counts, capacity)
    return fixed + best_fit(counts, capacity)


def dominant_sequences(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that some best plan has, as in ``plan_sequences``; their documents are taken out of ``counts``."""
    plan, sizes = [], sorted(counts)
    for longest in reversed(list(sizes)):
        while counts[longest]:
            counts[longest] -= 1
            beside = dominant_set(longest, sizes, counts, capacity)
            counts[longest] += 1
            if beside is None:
                break
            need = Counter((longest, *beside))
            times = min(counts[s] // n for s, n in need.items())
            plan.append(((longest, *beside), times))
            for s, n in need.items():
                counts[s] -= n * times
                if not counts[s]:
                    sizes.remove(s)
    return plan


def planned_places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length and pattern: the first document number, its first sequence and offset, and documents per sequence."""
    taken, rows, sequence = Counter(), [], 0
    for chosen, times in plan:
        offset = 0
        for size, per in Counter(chosen).items():
            rows.append((size, taken[size], sequence, offset, per))
            taken[size] += per * times
            offset += size * per
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return {"key": (table[0] << KEY_SHIFT) + table[1]} | dict(zip(("first", "sequence", "offset", "per"), table[1:], strict=True))


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``number``: 0, 1, 2, … within each length. No task sorts all documents of a length."""
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBER_GROUPS)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32"))
    return grouped.withColumn("_own", own).join(firsts, ["length", "_group"]).withColumn("number", F.col("_first") + F.col("_own") - 1).drop("_group", "_own", "_first")


def packed(documents: DataFrame, capacity: int = 1024, folder: str | None = None) -> DataFrame:
    """Places every document's tokens in sequences of at most ``capacity`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    A null or empty text is its separator alone. Longer documents alone are cut.
    Rows with the same doc_id are packed as separate documents; other columns are ignored.
    """
    spark = documents.sparkSession
    cut = documents.select("doc_id", F.explode(cut_pieces(F.col("text"), capacity, folder)).alias("_piece")).select("doc_id", "_piece.*")
    pieces = stored(cut, "packing")
    lengths = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(planned_places(plan_sequences(lengths, capacity)))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        table = places.value
        sizes, numbers = (np.asarray(x, np.int64) for x in (length, number))
        at = np.searchsorted(table["key"], (sizes << KEY_SHIFT) + numbers, "right") - 1
        own, per = numbers - table["first"][at], table["per"][at]
        return pa.StructArray.from_arrays(
            [pa.array(table["sequence"][at] + own // per), pa.array(table["offset"][at] + own % per * sizes)], ["sequence_id", "offset"]
        )

    return numbered_by_length(pieces).withColumn("_place", place("length", "number")).select("doc_id", "piece", "start", "length", "ids_crc32", "_place.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed(corpus_table(spark, data_dir, "documents"))
