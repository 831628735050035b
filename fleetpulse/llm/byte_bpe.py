"""Byte-level BPE encoding and decoding of whole texts from a file of ranks.

The distinct pieces of a batch are the rows of padded matrices, one per range of
lengths. In each step every row merges its leftmost pair of least rank, which a
hash table of pairs gives for all rows at once; rows without a pair left go out
of the matrix.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import corpus_table
from fleetpulse.llm.textarrays import PieceMemo, byte_bpe_pieces, chunks, code_points, ranges

RANKS = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = np.int32((1 << 31) - 1)
#: Longer pieces, in bytes, merge one by one through a queue: a matrix step costs their whole length.
LONGEST_ROW = 256


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairTable:
    """The rank of the token that two adjacent tokens make, by open addressing over a power of two of slots."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        self.bits = int(np.ceil(np.log2(max(len(pairs), 1)))) + 2
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        slots, left = self._slots(pairs), np.arange(len(pairs))
        while len(left):
            free = left[self.keys[slots[left]] < 0]
            self.keys[slots[free]] = pairs[free]  # of several for one slot the last stays
            placed = self.keys[slots[left]] == pairs[left]
            self.ranks[slots[left[placed]]] = ranks[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """The rank for each pair, NO_PAIR where the two make no token."""
        slots = self._slots(pairs)
        keys = self.keys[slots]
        found = np.where(keys == pairs, self.ranks[slots], NO_PAIR)
        left = np.flatnonzero((keys != pairs) & (keys >= 0))
        while len(left):
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)
            keys = self.keys[slots[left]]
            hit = keys == pairs[left]
            found[left[hit]] = self.ranks[slots[left[hit]]]
            left = left[~hit & (keys >= 0)]
        return found


class ByteBpe:
    """Encodes pieces and decodes ids by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.shift = np.int64(max(ranks.values()) + 1)
        pairs = [(ranks[t[:i]] * int(self.shift) + ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.merged = PairTable(*np.array(pairs, np.int64).reshape(-1, 2).T)
        tokens = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in tokens])
        self.sizes = np.zeros(int(self.shift), np.int64)
        self.sizes[ids] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _matrix(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Merges every row to its end; the places and the tokens of the rows, as they end."""
        at, done, ended = np.arange(len(rows)), [], []
        while len(rows):
            pairs = rows[:, :-1] * self.shift + rows[:, 1:]
            inside = np.arange(1, rows.shape[1]) < lengths[:, None]
            ranks = np.full(pairs.shape, NO_PAIR)
            ranks[inside] = self.merged(pairs[inside])
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            whole = least == NO_PAIR
            done.append(at[whole])
            ended.append((rows[whole], lengths[whole]))
            rows, at, best, least, lengths = (x[~whole] for x in (rows, at, best, least, lengths))
            if len(rows):
                columns = np.arange(rows.shape[1] - 1)
                rows = np.where(columns > best[:, None], rows[:, 1:], rows[:, :-1])
                rows[np.arange(len(rows)), best] = least
                lengths = lengths - 1
                rows = rows[:, : lengths.max()]
        return done, ended

    def _long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, in order of rank and place from a queue."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.merged(np.array(ids[:-1], np.int64) * self.shift + np.array(ids[1:]))
        queue = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first.tolist()) if rank != NO_PAIR]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = following[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], following[i] = rank, -1, following[j]
            if following[j] < len(ids):
                before[following[j]] = i
            for a, b in ((before[i], i), (i, following[i])):
                if a >= 0 and b < len(ids) and (new := int(self.merged(np.array([ids[a] * int(self.shift) + ids[b]]))[0])) != NO_PAIR:
                    heapq.heappush(queue, (new, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and how many each has."""
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in raw], np.int64)
        starts = np.cumsum(sizes) - sizes
        ids = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)].astype(np.int64)
        counts = np.zeros(len(raw), np.int64)
        found = []
        for low, high in ((0, 4), (4, 8), (8, 16), (16, 32), (32, 64), (64, LONGEST_ROW)):
            at = np.flatnonzero((sizes > low) & (sizes <= high))
            if not len(at):
                continue
            rows = np.zeros((len(at), int(sizes[at].max())), np.int64)
            rows[np.arange(rows.shape[1]) < sizes[at][:, None]] = ids[ranges(starts[at], sizes[at])]
            done, ended = self._matrix(rows, sizes[at])
            for places, (tokens, lengths) in zip(done, ended, strict=True):
                counts[at[places]] = lengths
                found.append((at[places], tokens[np.arange(tokens.shape[1]) < lengths[:, None]]))
        for i in np.flatnonzero(sizes > LONGEST_ROW).tolist():
            tokens = self._long(raw[i])
            counts[i] = len(tokens)
            found.append((np.array([i]), tokens))
        result, first = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - counts
        for places, tokens in found:
            result[ranges(first[places], counts[places])] = tokens
        return result, counts

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes[ranges(self.starts[ids], self.sizes[ids])].tobytes()


@functools.cache
def _worker(path: str) -> tuple[ByteBpe, PieceMemo]:
    bpe = ByteBpe(read_ranks(path))
    return bpe, PieceMemo(bpe.encode)


def encode_texts(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text; a null text has none."""
    memo = _worker(path)[1]
    for chunk in chunks(texts):
        points, bounds = code_points(chunk)
        starts, ends, of_text = byte_bpe_pieces(points, bounds)
        places = memo(points, starts, ends)
        ids = memo.lists(places)
        cuts = np.concatenate(([0], np.cumsum(memo.lengths[places])))[of_text]
        yield from (ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))


def _path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def encoded(text: Column, folder: str | None = None) -> Column:
    """The token ids of ``text`` as an array; ``folder`` holds the ranks and defaults to the worker's TOKENIZER_DIR."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        found = list(encode_texts(texts, _path(folder)))
        bounds = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return ids_of(text)


def decoded(ids: Column, folder: str | None = None) -> Column:
    """The bytes that an array of token ids stands for; null stands for none."""

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        bpe = _worker(_path(folder))[0]
        return pa.array([bpe.decode(np.array(x or [], np.int64)) for x in lists.to_pylist()], pa.binary())

    return bytes_of(ids)


def round_trip(text: Column, folder: str | None = None) -> Column:
    """Digests of the ids of ``text`` and of the bytes decoded from them, in one pass."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe = _worker(_path(folder))[0]
        rows = [(len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()) for ids in encode_texts(texts, _path(folder))]
        counts, of_ids, of_bytes = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its tokens, and digests of its ids (little-endian, 32 bits) and of the text decoded from them."""
    return corpus_table(spark, data_dir, "documents").select("doc_id", round_trip(F.col("text")).alias("_trip")).select("doc_id", "_trip.*")
