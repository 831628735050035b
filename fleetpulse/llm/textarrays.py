"""Texts of an Arrow batch as numpy arrays of code points, words, pieces and hashes.

The operators here work on whole batches at once: a batch's texts become one
array of code points, words are spans of it, and a span's 64-bit hash comes from
prefix sums. A null text counts as an empty one.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Code points worked on at once; bounds a worker's memory. A longer text is worked on alone.
CHUNK_CHARS = 1 << 20

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
#: No code point from these on is a letter or number, or has a lower case.
LAST_LETTER, LAST_CASED = 0x40000, 0x20000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def chunks(texts: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of at most ``limit`` bytes each, or of one text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = _offsets(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield texts.slice(first, last - first)
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``texts`` (large strings without nulls) and each text's bounds in them."""
    offsets = _offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if raw.max() < 128:
        return raw.astype(np.uint32), offsets
    before = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32), before[offsets]


@functools.cache
def char_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.full(0x110000, OTHER, np.uint8)
    table[:LAST_LETTER] = [kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(LAST_LETTER)]
    # Unicode's White_Space property.
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


@functools.cache
def lower_case() -> np.ndarray:
    """The lower case of every code point; U+0130, which has two, stays."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:LAST_CASED] = [ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(LAST_CASED)]
    return table


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        with np.errstate(over="ignore"):
            for i, base in enumerate((_BASE, _BASE_INVERSE)):
                steps = np.full(max(n, CHUNK_CHARS + 1), base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``: equal spans have equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def lower_ascii(points: np.ndarray) -> np.ndarray:
    return np.where((points >= 65) & (points <= 90), points + np.uint32(32), points)


def words(points: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``is_word`` code points within a text, and each text's bounds in them."""
    n = len(points)
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    before = np.concatenate(([False], is_word[:-1])) if n else is_word
    starts = np.flatnonzero(is_word & (~before | first[:n]))
    after = np.concatenate((is_word[1:], [False])) if n else is_word
    ends = np.flatnonzero(is_word & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, …`` for ``lengths[0]`` steps, then the same for the next."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def distinct_spans(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each span, the same for equal spans alone, and the place of one span of each number.

    Hashes find the equal spans; their code points are then compared.
    """
    codes, keys = pd.factorize(span_hashes(points, starts, ends))
    example = np.empty(len(keys), np.int64)
    example[codes] = np.arange(len(codes))
    alike, lengths = example[codes], ends - starts
    if (lengths == lengths[alike]).all():
        own = ranges(starts, lengths)
        if (points[own] == points[own + np.repeat(starts[alike] - starts, lengths)]).all():
            return codes, example
    codes, keys = pd.factorize(np.array(span_texts(points, starts, ends), object))  # different spans have one hash
    example = np.empty(len(keys), np.int64)
    example[codes] = np.arange(len(codes))
    return codes, example


def span_texts(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    text = points.tobytes().decode("utf-32-le")
    return [text[s:e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]


def word_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, for which no two words with the same hash are known."""
    codes, example = distinct_spans(points, starts, ends)
    return np.array([xxhash.xxh3_64_intdigest(w) for w in span_texts(points, starts[example], ends[example])], np.uint64)[codes]


class PieceMemo:
    """Integer lists per distinct text piece, kept between the batches of a Python worker.

    ``solve`` gets the distinct new pieces and returns one list for each. Beyond
    ``limit`` pieces the memo starts afresh, which bounds its memory and changes no result.
    """

    def __init__(self, solve: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 300_000):
        self.solve, self.limit = solve, limit
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.values, self.starts, self.lengths = np.zeros(1 << 16, np.int32), np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.used = 0

    def __call__(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each piece's list: ``self.starts[place]`` and ``self.lengths[place]`` in ``self.values``."""
        codes, example = distinct_spans(points, starts, ends)
        pieces = span_texts(points, starts[example], ends[example])
        if len(self.places) + len(pieces) > self.limit:
            self._clear()
        known = self.places
        places = np.array([known.get(p, -1) for p in pieces], np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            fresh = [pieces[i] for i in new.tolist()]
            values, lengths = self.solve(fresh)
            first = len(known)
            places[new] = np.arange(first, first + len(new))
            known.update(zip(fresh, places[new].tolist(), strict=True))
            self.values = _room(self.values, self.used + len(values))
            self.starts, self.lengths = (_room(x, len(known)) for x in (self.starts, self.lengths))
            self.values[self.used : self.used + len(values)] = values
            self.starts[first : len(known)] = self.used + np.cumsum(lengths) - lengths
            self.lengths[first : len(known)] = lengths
            self.used += len(values)
        return places[codes]

    def lists(self, places: np.ndarray) -> np.ndarray:
        """The lists at ``places``, one after another."""
        return self.values[ranges(self.starts[places], self.lengths[places])]


def _room(values: np.ndarray, n: int) -> np.ndarray:
    return values if n <= len(values) else np.concatenate((values, np.zeros(max(n, 2 * len(values)) - len(values), values.dtype)))


def contractions(points: np.ndarray, run_starts: np.ndarray, run_ends: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """For each run of one class: letters taken by 's 't 're 've 'm 'll 'd if the run is the apostrophe before them, else 0."""
    n = len(points)
    padded = np.concatenate((points, np.zeros(3, points.dtype)))
    quote = (run_ends - run_starts == 1) & (points[run_starts] == ord("'"))
    a, b = padded[run_starts + 1], padded[run_starts + 2]
    room = text_ends - run_ends
    one = np.isin(a, [ord(c) for c in "stmd"]) & (room >= 1)
    pairs = [(ord(x), ord(y)) for x, y in ("re", "ve", "ll")]
    two = np.logical_or.reduce([(a == x) & (b == y) for x, y in pairs]) & (room >= 2)
    return np.where(quote & one, 1, np.where(quote & two, 2, 0)) if n else np.zeros(0, np.int64)


def _class_cuts(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each code point, and where a new run of one class starts (always at the bounds of a text)."""
    kinds = char_classes()[points]
    cut = np.zeros(len(points) + 1, bool)
    cut[bounds] = True
    cut[1:-1] |= kinds[1:] != kinds[:-1]
    return kinds, cut


def _cut_contractions(points: np.ndarray, bounds: np.ndarray, cut: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
    """Moves the cut behind a lone apostrophe to behind the letters of its contraction."""
    text_ends = bounds[np.minimum(np.searchsorted(bounds, starts, "right"), len(bounds) - 1)]
    taken = contractions(points, starts, ends, text_ends) * cut[starts]
    found = taken > 0
    cut[ends[found]] = False
    cut[ends[found] + taken[found]] = True


def byte_bpe_pieces(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Start and end of every match of the split pattern of byte-level BPE, and each text's bounds in them.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    Its matches cover the text, so they follow from the runs of one character
    class: the last blank of white space goes to the run after it, and a lone
    apostrophe takes the letters of a contraction.
    """
    kinds, cut = _class_cuts(points, bounds)
    at = np.flatnonzero(cut)
    starts, ends = at[:-1], at[1:]
    edge = np.zeros(len(cut), bool)
    edge[bounds] = True
    # White space before a run of another class gives up its last character.
    last = ends[(kinds[starts] == SPACE) & ~edge[ends]] - 1
    cut[last] = True
    cut[last[points[last] == 32] + 1] = False
    _cut_contractions(points, bounds, cut, starts, ends)
    at = np.flatnonzero(cut)
    return at[:-1], at[1:], np.searchsorted(at[:-1], bounds)


def word_bpe_pieces(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""As ``byte_bpe_pieces`` for ``'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+``; white space is left out."""
    kinds, cut = _class_cuts(points, bounds)
    cut[:-1] |= kinds == NUMBER
    at = np.flatnonzero(cut)
    _cut_contractions(points, bounds, cut, at[:-1], at[1:])
    at = np.flatnonzero(cut)
    kept = kinds[at[:-1]] != SPACE
    starts = at[:-1][kept]
    return starts, at[1:][kept], np.searchsorted(starts, bounds)
