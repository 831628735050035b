"""Exact token counts at every prefix of a text, for a BPE vocabulary with word ends.

The BPE encoding of a word's prefix ends in exactly one token that stays next to
the last token of the encoding before it. So one pass over a word, longest token
first, gives the encoding of all its prefixes from those of its shorter ones. A
text's counts are running sums of its words' counts. They answer how many tokens
a truncated text has, and how much of it fits a budget, without encoding again.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import corpus_table
from fleetpulse.llm.textarrays import PieceMemo, chunks, code_points, lower_case, ranges, word_bpe_pieces

VOCABULARY = "word_bpe_49k.json"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PrefixCounter:
    """Token counts of every prefix of a word: dynamic programming over the word's prefixes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model = tokenizer["model"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.tokens = set(model["vocab"])
        self.longest = max(map(len, self.tokens))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in tokenizer["added_tokens"]))
        self.symbols = byte_symbols()
        self.halves = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.edges: tuple[dict, dict] = {}, {}
        self.stay = functools.lru_cache(maxsize=1 << 18)(self._stay)

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: merges the leftmost pair of least rank until none is left."""
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == 1 << 30:
                break
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at one side of ``token`` while it is built, with the rank of the merge that ends each."""
        if token not in self.edges[side]:
            found, rank, part = [(token, 1 << 30)], 1 << 30, token
            while part in self.halves:
                rank, part = self.ranks[self.halves[part]], self.halves[part][side]
                found.append((part, rank))
            self.edges[side][token] = found
        return self.edges[side][token]

    def _stay(self, left: str, right: str) -> bool:
        """Whether the two tokens remain as they are when their characters are encoded together.

        Merges happen in order of rank, so a pair across the border merges if its
        rank comes before those that end its two parts; of equal pairs the left one is first.
        """
        for x, x_ends in self._edge(left, 1):
            for y, y_ends in self._edge(right, 0):
                rank = self.ranks.get((x, y))
                if rank is not None and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def _extend(self, text: str, last: list[str], opened: list[int]) -> None:
        """Adds the last token of every further prefix of ``text`` and the number of its tokens, for a word that goes on."""
        tokens, longest = self.tokens, self.longest
        for i in range(len(last), len(text) + 1):
            for j in range(max(0, i - longest), i):
                token = text[j:i]
                if token in tokens and (not j or self.stay(last[j], token)):
                    last.append(token)
                    opened.append(opened[j] + 1)
                    break

    def _closed(self, text: str, end: int, last: list[str], opened: list[int]) -> int:
        """Tokens of ``text[:end]`` as a whole word, from those of its shorter prefixes."""
        for j in range(max(0, end - self.longest), end):
            token = text[j:end] + self.end
            if token in self.tokens and (not j or self.stay(last[j], token)):
                return opened[j] + 1
        raise ValueError("the vocabulary has no token for the end of a word")

    def _symbols(self, word: str) -> str:
        return "".join(map(self.symbols.__getitem__, word.encode()))

    def counts(self, word: str) -> list[int]:
        """Tokens of ``word[:1]``, ``word[:2]``, …, each encoded as a word of its own."""
        if word in ("'re", "'ve", "'ll"):  # split as a whole, but its prefix is an apostrophe and a letter
            return [1, 2, len(self.merge([*word[:2], word[2] + self.end]))]
        text, last, opened = self._symbols(word), [""], [0]
        self._extend(text[:-1], last, opened)
        stops = range(1, len(text) + 1) if len(text) == len(word) else np.cumsum([len(c.encode()) for c in word]).tolist()
        return [self._closed(text, i, last, opened) for i in stops]

    def solve(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.counts(w) for w in words]
        return np.fromiter((c for x in found for c in x), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def solve_whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``solve``, for the whole words alone. In sorted order, words that begin alike share the encodings of their prefixes."""
        texts = list(map(self._symbols, words))
        totals, before, last, opened = np.zeros(len(words), np.int32), "", [""], [0]
        for place in sorted(range(len(texts)), key=texts.__getitem__):
            text, shared = texts[place], 0
            beginning = text[:-1]
            for a, b in zip(before, beginning, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], opened[shared + 1 :]
            self._extend(beginning, last, opened)
            totals[place] = self._closed(text, len(text), last, opened)
            before = beginning
        return totals, np.ones(len(words), np.int64)


@functools.cache
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


@functools.cache
def _memo(path: str, every: bool) -> PieceMemo:
    """Token counts of ``every`` prefix of a word, or of the whole word alone."""
    counter = _counter(path)
    return PieceMemo(counter.solve if every else counter.solve_whole)


def normalised(text: str) -> str:
    return text if text.isascii() else unicodedata.normalize("NFC", text).replace("\u0130", "i\u0307")


def _prefix_counts(texts: list[str], path: str, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Token counts of ``every`` prefix, the empty one first, or of the last alone; and each text's bounds in them.

    The texts hold no special strings.
    """
    memo = _memo(path, every)
    found, sizes = [], []
    for chunk in chunks(pa.array(texts, pa.large_string())):
        points, bounds = code_points(chunk)
        points = lower_case()[points]
        starts, ends, _ = word_bpe_pieces(points, bounds)
        places = memo(points, starts, ends)
        totals = memo.values[memo.starts[places] + memo.lengths[places] - 1] if len(places) else np.zeros(0, np.int64)
        before = np.concatenate(([0], np.cumsum(totals)))
        whole = before[np.searchsorted(ends, bounds, "right")]
        if not every:
            found.append(np.diff(whole))
            sizes.append(np.ones(len(chunk), np.int64))
            continue
        counts = before[np.searchsorted(ends, np.arange(len(points) + 1), "right")]
        counts[ranges(starts, ends - starts) + 1] = np.repeat(before[:-1], ends - starts) + memo.lists(places)
        # A text's counts start at 0; the count at a bound belongs to the text before it.
        lengths = np.diff(bounds)
        own = np.zeros(len(points) + len(chunk), np.int64)
        own[ranges(bounds[:-1] + np.arange(len(chunk)) + 1, lengths)] = counts[1:] - np.repeat(whole[:-1], lengths)
        found.append(own)
        sizes.append(lengths + 1)
    sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    return np.concatenate(found) if found else np.zeros(0, np.int64), np.concatenate(([0], np.cumsum(sizes)))


def prefix_counts(texts: list[str | None], path: str, every: bool = True) -> list[np.ndarray]:
    """For each text, the tokens of its first 0, 1, 2, … code points after normalisation, or the last of these alone.

    A special string inside a text is one token; positions inside it count it whole.
    """
    special = _counter(path).special
    parts, firsts, gaps = [], [0], []
    for text in texts:
        text = text or ""
        gaps.append([len(m.group()) for m in special.finditer(text)])
        parts += map(normalised, special.split(text)) if gaps[-1] else [normalised(text)]
        firsts.append(len(parts))
    counts, bounds = _prefix_counts(parts, path, every)
    result = []
    for first, gap in zip(firsts, gaps, strict=False):
        own = counts[bounds[first] : bounds[first + 1]]
        for i, length in enumerate(gap, first + 1):
            rest = counts[bounds[i] + every : bounds[i + 1]]
            own = np.concatenate((own, np.full(length, own[-1] + 1), own[-1] + 1 + rest))
        result.append(own)
    return result


def _path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def prefix_tokens(text: Column, folder: str | None = None) -> Column:
    """Array of the tokens in the first 0, 1, 2, … code points of ``text``; null counts as empty.

    ``folder`` holds the vocabulary and defaults to the worker's TOKENIZER_DIR.
    """

    @F.arrow_udf("array<int>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = prefix_counts(texts.to_pylist(), _path(folder))
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in found])))
            flat = np.concatenate(found) if found else np.zeros(0)
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.astype(np.int32)))

    return counted(text)


def tokens_at(prefixes: Column, n_chars: Column | int) -> Column:
    """Tokens of the text cut to its first ``n_chars`` code points."""
    return F.get(prefixes, F.least(F.lit(n_chars), F.size(prefixes) - 1))


def chars_within(prefixes: Column, budget: Column | int) -> Column:
    """The longest prefix, in code points, with at most ``budget`` tokens."""
    return F.array_max(F.transform(prefixes, lambda count, i: F.when(count <= F.lit(budget), i)))


def token_total(text: Column, folder: str | None = None) -> Column:
    """Tokens of the whole ``text``: its last prefix count."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            totals = [x[-1] for chunk in chunks(texts) for x in prefix_counts(chunk.to_pylist(), _path(folder), every=False)]
            yield pa.array(np.array(totals, np.int64))

    return counted(text)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether its tokens exceed a context of ``limit``. A null text has none."""
    counted = corpus_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_total(F.col("text")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
