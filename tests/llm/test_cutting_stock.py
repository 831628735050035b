"""Packing without padding against the tokenizer library and its own rules. All texts are made up for the tests."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import cutting_stock
from fleetpulse.llm.token_prefixes import VOCABULARY


def test_the_best_pattern_beats_every_other():
    rng = random.Random(1)
    for _ in range(30):
        sizes = np.array(rng.sample(range(1, 12), 4))
        values = np.array([rng.random() - 0.2 for _ in sizes])
        found, pattern = cutting_stock.best_pattern(values, sizes, 15)
        every = (np.array(p) for p in itertools.product(range(16), repeat=4) if np.array(p) @ sizes <= 15)
        assert found == pytest.approx(max(float(p @ values) for p in every)) == pytest.approx(float(pattern @ values))
        assert pattern @ sizes <= 15


def test_the_linear_program_reaches_the_optimum():
    """Two documents of 6 and two of 4 fill two sequences of 10; those of 7 stay out."""
    solution = cutting_stock.solve_patterns(np.array([6, 4, 7]), np.array([2, 2, 5]), 10, 2)
    assert sum(float(p.sum()) * x for p, x in solution) == pytest.approx(4)


@pytest.mark.parametrize("seed", range(6))
def test_the_plan_places_every_token_once_and_pads_nothing(seed):
    rng = random.Random(seed)
    capacity = 64
    lengths = {rng.randint(1, capacity): rng.randint(1, 400) for _ in range(rng.choice((1, 2, 5, 40)))}
    layout = cutting_stock.planned_layout(lengths, capacity, step=4)
    filled: dict[int, list[tuple[int, int]]] = {}
    for size, count in lengths.items():
        for number in range(count):
            if number < layout.whole.get(size, 0):
                table = layout.places
                at = np.searchsorted(table["key"], (size << int(cutting_stock.KEY_SHIFT)) + number, "right") - 1
                own, per = number - table["first"][at], table["per"][at]
                filled.setdefault(int(table["sequence"][at] + own // per), []).append((int(table["offset"][at] + own % per * size), size))
            else:
                first = layout.line[size] + (number - layout.whole.get(size, 0)) * size
                for _, part, sequence, offset in cutting_stock.cut_at_gaps(layout.gaps, first, size):
                    filled.setdefault(sequence, []).append((offset, part))
    for parts in filled.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= capacity and end & (end - 1) == 0
    assert sum(s * n for s, n in lengths.items()) == sum(size for parts in filled.values() for _, size in parts)


def test_packed_ids_equal_the_library(spark):
    rng = random.Random(4)
    words = ["the", "Fleet", "İ", "é", "'re", "1", "Σ", "漢字", "driver", "!?"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(90))) for _ in range(150)]
    texts += ["long text " * 300, "a <|endoftext|> b", "", None, "same", "same"]
    rows = spark.createDataFrame([(i, t, 9, "clash") for i, t in enumerate(texts)], "doc_id long, text string, length int, row string")
    found = cutting_stock.packed_without_padding(rows.repartition(3), capacity=128).toPandas()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = found[found.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        for start, length, crc in zip(own.start, own.length, own.ids_crc32, strict=True):
            assert zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()) == crc
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        size = int(own.length.sum())
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and size <= 128 and size & (size - 1) == 0
    assert cutting_stock.packed_without_padding(rows.limit(0)).count() == 0
    assert cutting_stock.packed_without_padding(rows.limit(1)).count() >= 1
