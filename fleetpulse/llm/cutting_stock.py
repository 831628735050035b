"""Sequences without padding, planned as a cutting-stock problem by column generation.

A pattern says how many documents of each length class share a sequence. A linear
program chooses how often each pattern is used so that as many documents as possible
stay whole; its columns are generated one by one, each by a knapsack over the prices of
the classes. Only the number of documents of each length enters, so the plan has the same
size for any number of documents. The rounded patterns take the documents of a length in
the order of their number. A few documents are left over: they are laid end to end and cut
to fill the gaps that the patterns leave, then further sequences, the last of which have
lengths that are powers of two and need no padding.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.packing import KEY_SHIFT, SEPARATOR, numbered_by_length, planned_places
from fleetpulse.llm.tables import corpus_table, stored
from fleetpulse.llm.textarrays import PieceMemo, chunks, code_points, lower_case, word_bpe_pieces
from fleetpulse.llm.token_prefixes import VOCABULARY, byte_symbols, normalised

#: Lengths are rounded up to a multiple of this many tokens to make the classes of the linear program.
STEP = 16
#: The program ends when no solution can keep more documents whole by a greater share than this.
GAP = 1e-3


def word_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary's merges for words that each end in a space, and the id of each of its tokens.

    The space stands for the word end, which the vocabulary joins to a word's last byte before any merge.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end, byte = model["end_of_word_suffix"], {symbol: bytes([b]) for b, symbol in enumerate(byte_symbols())}

    def plain(token: str) -> bytes:
        return b"".join(byte[c] for c in token.removesuffix(end)) + b" " * token.endswith(end)

    single = [bytes([b]) for b in range(256)]
    ranks = {token: rank for rank, token in enumerate([*(b + b" " for b in single), *single, *(plain(a + b) for a, b in model["merges"])])}
    ids = np.zeros(len(ranks), np.int32)
    for token, number in model["vocab"].items():
        if not token.startswith("<|"):
            ids[ranks[plain(token)]] = number
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}), ids


@functools.cache
def _worker(path: str) -> tuple[Tokenizer, PieceMemo]:
    encoding, ids = word_encoding(path)
    ends = np.array([encoding.decode_single_token_bytes(rank).endswith(b" ") for rank in range(len(ids))])

    def solve(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = np.array(encoding.encode_ordinary(" ".join([*words, ""])), np.int64)
        return ids[found], np.diff(np.flatnonzero(ends[found]), prepend=-1)

    return Tokenizer.from_file(path), PieceMemo(solve)


def token_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text and the separator after it, as 16-bit integers. A special string inside a text is its special token."""
    library, memo = _worker(path)
    for chunk in chunks(texts):
        special = pc.match_substring(chunk, "<|").to_pylist()
        plain = chunk if pc.all(pc.string_is_ascii(chunk)).as_py() else pa.array([normalised(t) for t in chunk.to_pylist()], pa.large_string())
        points, bounds = code_points(plain)
        points = lower_case()[points]
        starts, ends, of_text = word_bpe_pieces(points, bounds)
        places = memo(points, starts, ends)
        ids = memo.lists(places)
        cuts = np.concatenate(([0], np.cumsum(memo.lengths[places])))[of_text].tolist()
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            own = library.encode(chunk[i].as_py(), add_special_tokens=False).ids if special[i] else ids[a:b]
            yield np.append(own, SEPARATOR).astype("<u2")


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encoded_pieces(text: Column, capacity: int, folder: str | None = None) -> Column:
    """The pieces of a text's ids: ``piece, start, length, ids_crc32, doc_tokens, ids``. All but the last have ``capacity`` tokens."""

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long, doc_tokens: long, ids: binary>>")
    def pieces_of(texts: pa.Array) -> pa.Array:
        rows, sizes = [], [0]
        for ids in token_ids(texts, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)):
            for piece, start in enumerate(range(0, len(ids), capacity)):
                own = ids[start : start + capacity]
                rows.append((piece, start, len(own), _crc32(own), len(ids), own.tobytes()))
            sizes.append(len(rows))
        types = [pa.int32(), *[pa.int64()] * 4, pa.binary()]
        names = ["piece", "start", "length", "ids_crc32", "doc_tokens", "ids"]
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names))

    return pieces_of(text)


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits the room, by dynamic programming over the room used."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    useful = np.flatnonzero(values > 0)
    useful = useful[np.argsort(sizes[useful])]
    own_sizes, own_values = sizes[useful], values[useful]
    fitting = np.searchsorted(own_sizes, np.arange(room + 1), "right").tolist()
    for used in range(1, room + 1):
        best[used] = best[used - 1]
        if k := fitting[used]:
            gains = best[used - own_sizes[:k]] + own_values[:k]
            at = int(gains.argmax())
            if gains[at] > best[used]:
                best[used], last[used] = gains[at], useful[at]
    pattern, used = np.zeros(len(sizes)), room
    while used > 0:
        if last[used] < 0:
            used -= 1
        else:
            pattern[last[used]] += 1
            used -= sizes[last[used]]
    return float(best[room]), pattern


def solve_patterns(sizes: np.ndarray, supply: np.ndarray, room: int, sequences: int) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, in fractions, such that most documents are placed in ``sequences`` sequences.

    A revised simplex method whose columns come from ``best_pattern``. It starts with no
    pattern, so every step has a valid solution.
    """
    m = len(sizes)
    inverse, amounts = np.eye(m + 1), np.append(supply, sequences).astype(float)
    costs, columns = np.zeros(m + 1), [None] * (m + 1)
    for _ in range(100 * (m + 1)):
        prices = costs @ inverse
        unused = int(prices.argmin())
        if prices[unused] < -1e-9:  # leaving something of this class out is worth more than its place
            column, pattern, cost = np.eye(m + 1)[unused], None, 0.0
        else:
            value, pattern = best_pattern(1 - prices[:m], sizes, room)
            if (value - prices[m]) * sequences <= GAP * (costs @ amounts) + 1e-9:
                break
            column, cost = np.append(pattern, 1.0), pattern.sum()
        change = inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = np.where(change > 1e-9, amounts / change, np.inf)
        leaving = int(steps.argmin())
        step = steps[leaving]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaving] = step
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        costs[leaving], columns[leaving] = cost, pattern
    return [(p, x) for p, x in zip(columns, amounts.tolist(), strict=True) if p is not None and x > 1e-9]


def rounded_patterns(solution: list[tuple[np.ndarray, float]], sizes: np.ndarray, supply: np.ndarray, room: int, sequences: int) -> list[tuple[np.ndarray, int]]:
    """Whole numbers of uses. What is lost by rounding down is filled from the patterns with the largest rest, then largest first."""
    left, plan = supply.astype(np.int64), []
    for pattern, times in solution:
        whole = int(min(times + 1e-6, sequences))
        needed = pattern > 0
        whole = int(min([whole, *(left[needed] // pattern[needed])]))
        if whole:
            plan.append((pattern.astype(np.int64), whole))
            left -= plan[-1][0] * whole
            sequences -= whole
    rests = [p for p, _ in sorted(solution, key=lambda s: -(s[1] % 1))]
    by_size = np.argsort(-sizes).tolist()
    while sequences and left.any():
        chosen = np.minimum(rests.pop(0).astype(np.int64) if rests else 0, left)
        free = room - int(chosen @ sizes)
        for i in by_size:
            more = min(int(left[i] - chosen[i]), free // int(sizes[i]))
            chosen[i] += more
            free -= more * int(sizes[i])
        needed = chosen > 0
        times = 1 if rests else int(min(sequences, (left[needed] // chosen[needed]).min()))
        plan.append((chosen, times))
        left -= chosen * times
        sequences -= times
    return plan


@dataclass
class Layout:
    """Where the documents of each length go.

    ``places`` leads those that stay whole to their sequences. ``whole`` is their number by
    length. The others lie end to end on one line, from ``line[length]`` on, and the line is
    cut to fill the gaps: ``gaps`` has columns for the place on the line, the size, first
    sequence, offset in it, of each series of equal gaps in consecutive sequences.
    """

    places: dict[str, np.ndarray]
    whole: dict[int, int]
    line: dict[int, int]
    gaps: np.ndarray


def planned_layout(lengths: dict[int, int], capacity: int, step: int = STEP) -> Layout:
    """The plan for ``lengths``, the number of pieces of each length up to ``capacity``."""
    total = sum(s * n for s, n in lengths.items())
    plan: list[tuple[tuple[int, ...], int]] = []
    if lengths.get(capacity):
        plan.append(((capacity,), lengths[capacity]))
    ranked: dict[int, list[list[int]]] = {}
    for size in sorted(lengths):
        if size < capacity:
            ranked.setdefault(-(-size // step), []).append([size, lengths[size]])
    sizes = np.array(list(ranked), np.int64)
    supply = np.array([sum(n for _, n in r) for r in ranked.values()], np.int64)
    room, sequences = capacity // step, total // capacity - lengths.get(capacity, 0)
    if sequences:
        solution = solve_patterns(sizes, supply, room, sequences)
        for pattern, times in rounded_patterns(solution, sizes, supply, room, sequences):
            slots = [ranked[int(sizes[i])] for i in np.flatnonzero(pattern) for _ in range(pattern[i])]
            while times:
                # The next documents of each class; as long as none of their lengths changes, the sequences are alike.
                chosen = tuple(next(r[0] for r in slot if r[1]) for slot in slots)
                need = Counter(chosen)
                own = {r[0]: r for slot in slots for r in slot}
                run = min([times, *(own[s][1] // n for s, n in need.items())])
                if not run:  # fewer are left of a length than slots take at once: one sequence takes them one by one
                    run, chosen = 1, ()
                    for slot in slots:
                        record = next(r for r in slot if r[1])
                        record[1] -= 1
                        chosen += (record[0],)
                else:
                    for s, n in need.items():
                        own[s][1] -= n * run
                plan.append((chosen, run))
                times -= run
    used = Counter()
    for chosen, times in plan:
        for size in chosen:
            used[size] += times
    line, at = {}, 0
    for size in sorted(lengths):
        line[size] = at
        at += size * (lengths[size] - used[size])
    gaps, place, sequence = [], 0, 0
    for chosen, times in plan:
        if gap := capacity - sum(chosen):
            gaps.append((place, gap, sequence, capacity - gap))
            place += gap * times
        sequence += times
    if at - place >= capacity:
        more = (at - place) // capacity
        gaps.append((place, capacity, sequence, 0))
        place, sequence = place + more * capacity, sequence + more
    for bit in reversed(range(capacity.bit_length())):
        if (at - place) >> bit & 1:
            gaps.append((place, 1 << bit, sequence, 0))
            place, sequence = place + (1 << bit), sequence + 1
    return Layout(planned_places(plan), dict(used), line, np.array(gaps, np.int64).reshape(-1, 4).T)


def cut_at_gaps(gaps: np.ndarray, first: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Start, length, sequence and offset of each part of the line from ``first`` on."""
    places, sizes, sequences, offsets = gaps
    at = first
    while at < first + length:
        k = int(np.searchsorted(places, at, "right")) - 1
        number, inside = divmod(at - int(places[k]), int(sizes[k]))
        part = min(int(sizes[k]) - inside, first + length - at)
        yield at - first, part, int(sequences[k]) + number, int(offsets[k]) + inside
        at += part


PARTS = "array<struct<start: long, length: long, ids_crc32: long, sequence_id: long, offset: long>>"


def packed_without_padding(documents: DataFrame, capacity: int = 4096, folder: str | None = None) -> DataFrame:
    """Places every document's tokens in sequences of ``capacity`` tokens, or a lesser power of two at the end.

    ``capacity`` is a power of two and at least ``STEP``. Returns per piece: doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset. A null or empty text is its separator
    alone. Rows with the same doc_id are packed as separate documents; other columns are ignored.
    """
    spark = documents.sparkSession
    cut = documents.select("doc_id", F.explode(encoded_pieces(F.col("text"), capacity, folder)).alias("_piece")).select("doc_id", "_piece.*")
    pieces = stored(cut.withColumn("row", F.monotonically_increasing_id()), "cutting_stock")
    lengths = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    layout = spark.sparkContext.broadcast(planned_layout(lengths, capacity))  # its size depends on capacity alone

    @F.arrow_udf("sequence_id long, offset long, line long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        """The place of a document that stays whole, or else where it lies on the line."""
        table, sizes, numbers = layout.value.places, np.asarray(length, np.int64), np.asarray(number, np.int64)
        own_lengths, codes = np.unique(sizes, return_inverse=True)
        whole = np.array([layout.value.whole.get(s, 0) for s in own_lengths.tolist()], np.int64)[codes]
        first = np.array([layout.value.line[s] for s in own_lengths.tolist()], np.int64)[codes]
        cut = numbers >= whole
        sequence, offset = np.zeros((2, len(sizes)), np.int64)
        if not cut.all():
            kept = ~cut
            at = np.searchsorted(table["key"], (sizes[kept] << KEY_SHIFT) + numbers[kept], "right") - 1
            own, per = numbers[kept] - table["first"][at], table["per"][at]
            sequence[kept], offset[kept] = table["sequence"][at] + own // per, table["offset"][at] + own % per * sizes[kept]
        line = first + (numbers - whole) * sizes
        return pa.StructArray.from_arrays([pa.array(sequence, mask=cut), pa.array(offset, mask=cut), pa.array(line, mask=~cut)], ["sequence_id", "offset", "line"])

    @F.arrow_udf(PARTS)
    def parts(line: pa.Array, start: pa.Array, ids: pa.Array) -> pa.Array:
        found = []
        for first, before, raw in zip(line.to_pylist(), start.to_pylist(), ids.to_pylist(), strict=True):
            own = np.frombuffer(raw, "<u2")
            found.append([(before + a, n, _crc32(own[a : a + n]), sequence, offset) for a, n, sequence, offset in cut_at_gaps(layout.value.gaps, first, len(own))])
        flat = np.array([p for x in found for p in x], np.int64).reshape(-1, 5).T
        bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(c) for c in flat], ["start", "length", "ids_crc32", "sequence_id", "offset"]))

    numbered = numbered_by_length(pieces.drop("ids"))
    placed = stored(numbered.withColumn("_place", place("length", "number")).select(*pieces.drop("ids").columns, "_place.*"), "cutting_stock")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rest = placed.filter("line IS NOT NULL").select("row", "line").join(pieces, "row")
    rest = rest.select("doc_id", "doc_tokens", F.explode(parts("line", "start", "ids")).alias("_part")).select("doc_id", "doc_tokens", "_part.*")
    return placed.filter("line IS NULL").select(columns).unionByName(rest.select(columns))


def documents_without_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return packed_without_padding(corpus_table(spark, data_dir, "documents"))
