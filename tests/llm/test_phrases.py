"""Phrase mining against counting every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm import phrases


def brute_force(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[i:j]: 0 for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(inner[p[i:j]], a)
        kept = []
        for p, a in candidates.items():
            if 100 * inner.get(p, 0) < 80 * a:
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("shards", [1, 3, 5])
def test_phrases_equal_counting_all(spark, shards):
    rng = random.Random(shards)
    idioms = ["New york City hall", "é à b", "of the", "of the old town"]
    rows = []
    for i in range(400):
        words = [rng.choice(idioms) if rng.random() < 0.3 else rng.choice("abcdefgh") for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "de", None, "und"]), "".join(w + rng.choice([" ", " ", "\t ", ", ", "\n", ""]) for w in words)))
    rows += [("en", None), ("en", ""), (None, " ,. "), ("en", "a b " * 5000), ("xx", "rare words")]
    frame = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n int, phrase string").repartition(11)
    found = phrases.collocations(frame, least=8, top=40, shards=shards).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 8, 4, 40)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_blocks_leave_one_by_one_and_are_counted_together(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 100)
    texts = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 50, "text": ["over and over again"] * 100})
    blocks = list(phrases._blocks(iter([texts])))
    assert len(blocks) >= 19 and all(b.num_rows == 1 for b in blocks)
    assert sum(b["n"][0].as_py() for b in blocks) == 400

    class Blocks:
        """Runs a task's function in this process."""

        def select(self, *columns):
            return self

        def mapInArrow(self, function, schema):
            return list(function(b.select(["hashes", "codes"]) for b in blocks))

    none = SimpleNamespace(value=np.zeros(1 << (phrases.HASH_BITS - 6), np.uint64))
    counted = phrases._counted(Blocks(), 4, none, None)
    assert sorted(n for b in counted for n in b["n"].to_pylist()) == [50, 50, 50, 50, 100, 100]
