"""Exact and near duplicates and fingerprints against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from fleetpulse.llm import exact_dedup, fingerprints, near_dedup


def test_exact_duplicates_of_odd_rows(spark):
    texts = ["A b", "a B", None, "", "É", "é", "x" * 200_000, "X" * 200_000, "alone"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(8, "alone", "clash")], "doc_id long, text string, keep_id string")
    found = sorted(exact_dedup.exact_duplicates(rows).select("doc_id", "keep_id", "group_size", "kept").collect())
    assert [tuple(r) for r in found][:8] == [(0, 1, 2, False), (1, 1, 2, True), (2, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True), (5, 5, 1, True), (6, 7, 2, False), (7, 7, 2, True)]
    assert sorted(r.kept for r in found[8:]) == [False, True]  # the row that was repeated
    assert exact_dedup.exact_duplicates(rows.limit(0)).count() == 0


def test_directory_splits_only_full_buckets():
    places = exact_dedup.directory({0: 60, 1: 60, 9: 5, 15: 5}, most=70, bits=4)
    assert len(places) == 16 and places[0] != places[1] and len(set(places[8:])) == 1


def near_texts() -> list[str]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(30):
        own = [word() for _ in range(80)]
        texts.append(" ".join(own))
        for changes in (0, 1, 2, 4):
            copy = list(own)
            for at in rng.sample(range(80), changes):
                copy[at] = word()
            texts.append(" ".join(copy).upper())
    return [*texts, "two words", "two  WORDS", "", " \n", "one"]


def test_near_duplicates_are_the_components_of_all_pairs(spark):
    texts = near_texts()
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets.append({tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, None])], "doc_id long, text string, component int")
    found = sorted(near_dedup.near_duplicates(rows, shingle_words=4).collect())
    assert [r.component_id for r in found] == [*component, len(texts)]
    assert [r.n_shingles for r in found] == [*map(len, sets), 0]
    assert near_dedup.near_duplicates(rows.limit(0)).count() == 0


def test_a_group_larger_than_a_region_is_one_component(spark):
    rng = random.Random(6)
    own = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(700):
        copy = list(own)
        copy[rng.randrange(120)] = f"x{i}"
        texts.append((i, " ".join(copy)))
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.filter("component_id != 0").count() == 0


def test_pages_of_a_template_are_linked_through_the_few_that_are_short(spark):
    """Pages with 12 words of their own reach 0.8 only with the two that have 8; all others have 9."""
    template = [f"t{i}" for i in range(80)]
    own = [9] * 3000 + [8] * 2 + [12] * 20
    rows = [(i, " ".join(template + [f"w{i}.{k}" for k in range(n)])) for i, n in enumerate(own)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    assert found.filter("component_id != 0").count() == 0


def test_a_sparse_chain_in_a_crowd_is_one_component(spark):
    """Each page is like the one before it and the one after it, and no other."""
    template = [f"t{i}" for i in range(80)]
    rows = [(i, " ".join(template + [f"w{10 * i + k}" for k in range(20)])) for i in range(4000)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    assert found.select("component_id").distinct().count() == 1


def test_winnowing_keeps_the_rightmost_least_hash_of_each_window(spark):
    rng = random.Random(2)
    texts = ["", "a", "a b c", None, *("".join(rng.choice("ab  é\n漢") for _ in range(rng.randrange(5, 300))) for _ in range(40))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    split = {i: re.findall(r"[一-鿿]|[^\s一-鿿]+", t or "") for i, t in enumerate(texts)}
    grams = sorted({tuple(w[j : j + 3]) for w in split.values() for j in range(max(1, len(w) - 2)) if w})
    words = F.transform("g", lambda w: F.xxhash64(w))
    hashed = spark.createDataFrame([(list(g),) for g in grams], "g array<string>").select("g", F.xxhash64(*(F.get(words, F.lit(k)) for k in range(3))).alias("h"))
    known = {tuple(r.g): r.h >> 31 for r in hashed.collect()}
    for row in rows.select("id", fingerprints.fingerprint(fingerprints.marked_positions(F.col("text"))).alias("found")).collect():
        own = split[row.id]
        values = [known[tuple(own[j : j + 3])] for j in range(max(1, len(own) - 2))] if own else []
        chosen = []
        for start in range(max(1, len(values) - 7)):
            window = values[start : start + 8]
            if window and (at := start + max(j for j, v in enumerate(window) if v == min(window))) not in chosen:
                chosen.append(at)
        assert row.found == ",".join(f"{values[p] & (1 << 33) - 1:x}@{p}" for p in chosen)


def test_copies_are_removed_by_row_and_not_by_id(spark):
    long = " ".join(f"w{i}" for i in range(100))
    texts = [(1, "again"), (1, "again"), (None, "no id"), (None, "no id"), (2, "copy"), (2, "only here"), (3, "COPY"), (4, long), (4, "also only here"), (5, long + " end"), (None, long + " END.")]
    docs = spark.createDataFrame([(*t, i) for i, t in enumerate(texts)], "doc_id long, text string, row_id long")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    left = [(1, "again"), (None, "no id"), (2, "only here"), (3, "COPY"), *texts[7:]]
    assert Counter((r.doc_id, r.text) for r in exact.collect()) == Counter(left)
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert near.columns == exact.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in near.collect()) == Counter(left[:-2])


def test_unbroken_texts_stay_alike_after_one_changed_letter(spark):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789é😀") for _ in range(n))
    long, other = letters(5000), letters(5000)
    pairs = [(long, long[:2500] + "#" + long[2501:]), (long, long[:2500] + long[2501:]), (long, other), ("word " + long, long), ("a" * 50_000, "a" * 40_000)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    marked = [fingerprints.hashes(fingerprints.marked_positions(F.col(c))) for c in "ab"]
    alike = [r.alike for r in rows.select("id", fingerprints.likeness(*marked).alias("alike")).orderBy("id").collect()]
    assert min(alike[0], alike[1], alike[3]) > 0.98 and alike[2] < 0.02 and alike[4] > 0.3
