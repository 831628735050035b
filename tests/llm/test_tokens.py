"""Token operators against the tokenizer libraries. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm import byte_bpe, packing, token_prefixes

PARTS = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "É", "1", "٣", "!", "'ve", "　", "x", "😀", "é", "the", "ing", "漢字", "İ", "Σ"]
FOLDER = os.environ["TOKENIZER_DIR"]


def made_up(n: int, parts=PARTS, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(n)] + ["", None]


def test_every_prefix_has_the_library_count():
    path = os.path.join(FOLDER, token_prefixes.VOCABULARY)
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = [t for t in made_up(400) if t]
    for text, counts in zip(texts, token_prefixes.prefix_counts(texts, path), strict=True):
        normal = token_prefixes.normalised(text)
        assert counts.tolist() == [count(normal[:i]) for i in range(len(normal) + 1)], text


def test_whole_texts_have_the_library_count():
    path = os.path.join(FOLDER, token_prefixes.VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = [*made_up(3000), "a" * 3000, "abcd" * 500 + "é" * 400, "interning internal internals intern inter"]
    for text, counts in zip(texts, token_prefixes.prefix_counts(texts, path, every=False), strict=True):
        assert counts[-1] == len(library.encode(text or "", add_special_tokens=False).ids), text


def test_words_that_begin_alike_are_encoded_together():
    class Watched(set):
        asked = 0

        def __contains__(self, token):
            self.asked += 1
            return super().__contains__(token)

    counter = token_prefixes.PrefixCounter(os.path.join(FOLDER, token_prefixes.VOCABULARY))
    counter.tokens = Watched(counter.tokens)
    words = ["counterrevolution" + a + b for a in "abcdefghij" for b in "klmnopqrst"]
    expected = [counter.counts(w)[-1] for w in words]
    alone, counter.tokens.asked = counter.tokens.asked, 0
    assert counter.solve_whole(words)[0].tolist() == expected
    assert counter.tokens.asked < alone / 5


def test_special_strings_and_budgets(spark):
    rows = spark.createDataFrame([(1, "one two three four"), (2, None), (3, "a <|endoftext|> b")], "id int, text string")
    prefixes = token_prefixes.prefix_tokens(F.col("text"))
    found = rows.select(token_prefixes.token_total(F.col("text")).alias("n"), token_prefixes.tokens_at(prefixes, 7).alias("cut"), token_prefixes.chars_within(prefixes, 2).alias("chars")).collect()
    assert [r.n for r in found] == [4, 0, 3]
    assert found[0].cut == 2 and found[0].chars == 8 and found[1].chars == 0


def test_byte_bpe_equals_the_library_and_round_trips():
    path = os.path.join(FOLDER, byte_bpe.RANKS)
    library = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = [*made_up(3000), "a" * 3000, "abcd" * 500 + "é" * 400, " " * 900]
    bpe = byte_bpe._worker(path)[0]
    for text, ids in zip(texts, byte_bpe.encode_texts(pa.array(texts), path), strict=True):
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert bpe.decode(ids).decode() == (text or "")


def thue_morse(letters: str, doublings: int = 10) -> str:
    """A word whose polynomial hashes modulo a power of two equal those of the same word with its letters swapped."""
    word = letters
    for _ in range(doublings - 1):
        word += word.translate(str.maketrans(letters, letters[::-1]))
    return word


def test_words_with_colliding_hashes_stay_apart():
    texts = [thue_morse("ab"), thue_morse("ba"), thue_morse("ab") + " end"]
    path = os.path.join(FOLDER, byte_bpe.RANKS)
    bpe = byte_bpe._worker(path)[0]
    assert [bpe.decode(ids).decode() for ids in byte_bpe.encode_texts(pa.array(texts), path)] == texts


def test_encoded_then_decoded_columns(spark):
    rows = spark.createDataFrame([("héllo wörld",), (None,)], "text string")
    back = rows.select(byte_bpe.decoded(byte_bpe.encoded(F.col("text"))).cast("string").alias("back")).collect()
    assert [r.back for r in back] == ["héllo wörld", ""]


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_document_once(seed):
    rng = random.Random(seed)
    lengths = {rng.randint(1, 64): rng.randint(1, 500) for _ in range(rng.choice((1, 5, 40)))}
    plan, used = packing.plan_sequences(lengths, 64), {}
    for chosen, times in plan:
        assert sum(chosen) <= 64 and times > 0
        for size in chosen:
            used[size] = used.get(size, 0) + times
    assert used == lengths
    assert sum(t for _, t in plan) <= 1.3 * sum(s * n for s, n in lengths.items()) / 64 + 1 or min(lengths) > 20


def fewest_sequences(items: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every way to place the items."""
    best = len(items)

    def place(at: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if at == len(items):
            best = min(best, len(rooms))
        elif len(rooms) < best:
            for room in {r for r in rooms if r >= items[at]}:
                i = rooms.index(room)
                place(at + 1, (*rooms[:i], room - items[at], *rooms[i + 1 :]))
            place(at + 1, (*rooms, capacity - items[at]))

    place(0, ())
    return best


def test_dominant_sequences_belong_to_a_best_plan():
    rng, sizes = random.Random(1), Counter()
    for _ in range(1500):
        capacity = rng.choice((10, 20, 30))
        least = rng.choice((1, capacity // 5, capacity // 4))
        items = sorted((rng.randint(least, capacity) for _ in range(rng.randint(0, 9))), reverse=True)
        left = Counter(items)
        fixed = packing.dominant_sequences(left, capacity)
        sizes.update(len(chosen) for chosen, _ in fixed)
        assert sum(times for _, times in fixed) + fewest_sequences(list(left.elements()), capacity) == fewest_sequences(items, capacity), items
        assert sum(times for _, times in packing.plan_sequences(Counter(items), capacity)) <= fewest_sequences(items, capacity) + 1
    assert sizes[1] and sizes[2] and sizes[3]


def test_packing_cuts_long_texts_and_leaves_no_gaps(spark):
    texts = [*made_up(150), "long text " * 300, "<|endoftext|>", "same", "same"]
    again = spark.createDataFrame([(7, "one id"), (7, "one id"), (7, "two texts"), (None, None)], "doc_id long, text string")
    assert packing.packed(again, capacity=8).groupBy("sequence_id", "offset").count().count() == 4
    rows = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    found = packing.packed(rows, capacity=128).toPandas()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR]
        own = found[found.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 128).all()
        for start, length, crc in zip(own.start, own.length, own.ids_crc32, strict=True):
            assert zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()) == crc
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 128
    assert packing.packed(rows.limit(0)).count() == 0
