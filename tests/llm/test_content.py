"""Chat formatting, personal data, toxicity and licences. Chat turns, numbers and addresses are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from fleetpulse.llm import chat, licenses, pii, toxicity


def test_chats_read_back_whatever_they_say(spark):
    rng = random.Random(2)
    parts = ["<", "|", "\\", "<|turn|>", "<|end|>\n", "\n", "a", "é😀", "<\\|", "<\\\\|", "assistant"]
    rows = [(c, t, rng.choice(["user", "assistant", "sys\ntem", "<|x", None]), rng.choice([None, "".join(rng.choice(parts) for _ in range(8))])) for c in range(80) for t in range(3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.formatted_chats(turns).select("conv_id", chat.read_back(F.col("formatted")).alias("read"), chat.learned_text(F.col("formatted"), F.col("turns")).alias("learned"))
    for found in chats.collect():
        own = [(r or "", x or "") for c, _, r, x in rows if c == found.conv_id]
        assert [tuple(t) for t in found.read] == own
        assert found.learned == "".join(x for r, x in own if r == "assistant")
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_attachments_keep_order_reference_and_tokens(spark):
    part = lambda kind, **own: (kind, *(own.get(k) for k in ("text", "ref", "width", "height", "seconds", "pages")))
    parts = [part("text", text="see <|image|> "), part("image", ref="a.png", width=100, height=60), part("audio", ref="b.wav", seconds=2.5), part("document", ref="c.pdf")]
    found = chat.formatted_chats(spark.createDataFrame([(1, 0, "user", None, parts)], f"conv_id int, turn int, role string, text string, parts {chat.PARTS}")).first()
    assert found.formatted == "<|turn|>user\nsee <\\|image|> <|image|><|audio|><|document|><|end|>\n"
    assert [tuple(a) for a in found.attachments] == [("image", "a.png", 12), ("audio", "b.wav", 63), ("document", "c.pdf", 1000)]
    assert found.expanded_tokens == 1075


def test_strict_spans_equal_the_plain_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda text: re.sub("[^0-9]", "", text)
    valid = (lambda m: True, lambda m: all(int(x) <= 255 for x in m.split(".")), lambda m: 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m)), lambda m: 8 <= len(digits(m)) <= 15)
    rng = random.Random(3)
    parts = ["1", "23", "0", "255", "300", ".", ".", "@", "a.b", "-", " ", "+", "(", ")", "com", "é", "4111111111111111", "4539 1488 0343 6467"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pii.base_spans(text) == [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid[k](m[0])], text


def test_other_spellings_are_added_and_redacted(spark):
    trees = pii.train(spark)
    texts = ["mail me: jo (at) host (dot) com", "call (212) 555-0199 now", "order 123456789012", "x@y.org 10.0.0.1", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(pii.redacted(F.col("text"), trees).alias("t")).collect()
    assert [r.t for r in rows] == ["mail me: [EMAIL]", "call [PHONE] now", "order 123456789012", "[EMAIL] [IP]", "", None]


def test_toxicity_is_learned_from_words(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("alder birch cedar elm fir hazel larch maple oak pine".split())
    rows = [(i, " ".join([word() for _ in range(20)] + (["bogus", word()] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", 0)], "doc_id long, text string, toxic int")
    weights = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = table.filter(toxicity.held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("toxic", toxicity.toxicity(F.col("text"), weights).alias("score")).collect()
    assert scored and all((r.score >= 0.5) == (r.toxic == 1) for r in scored)
    empty = toxicity.train(table.limit(0), table.limit(0))
    assert table.select(toxicity.toxicity(F.col("text"), empty).alias("s")).filter("s != 0.5").count() == 0


def test_licences_are_told_apart_from_talk_about_them(spark):
    model = licenses.train(["Plain words about nothing at all.", "More of the same, and then some."])
    texts = ["Intro.\nReleased under the MIT License.\nEnd.", "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0", "The driver showed a valid license to the officer.", "", None, "word " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", licenses.license_paragraphs(F.col("text"), model).alias("n")).orderBy("id").collect()
    assert [[(p.start, p.family) for p in r.n] for r in rows] == [[(7, "MIT")], [(0, "Apache-2.0")], [], [], [], []]


def test_short_lines_that_share_words_with_a_notice_are_no_licence(spark):
    model = licenses.train(["Plain words about nothing at all.", "More of the same, and then some."])
    texts = ["It and.", "Modify it.", "modify it and", "General public.", "Under the terms of the.", "You can.", "Source and binary.", "SPDX-License-Identifier: MIT", "Licensed under CC BY 4.0."]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", licenses.license_paragraphs(F.col("text"), model).alias("n")).orderBy("id").collect()
    assert [[p.family for p in r.n] for r in rows] == [[]] * 7 + [["MIT"], ["CC-BY"]]
    assert spark.createDataFrame([], "text string").select(licenses.license_paragraphs(F.col("text"), model)).collect() == []


def test_licences_within_a_long_line_are_found(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice("the of a house river they walked and slowly in old with green morning was to market".split()) for _ in range(n))
    model = licenses.train([prose(rng.randrange(5, 300)) for _ in range(300)])
    notices = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0.", "CC-BY-NC": licenses.NOTICES["CC-BY-NC"][1], "GPL": licenses.NOTICES["GPL"][2]}
    texts = [(f"{prose(before)} {notice} {prose(500 - before)}".strip(), [family]) for family, notice in notices.items() for before in (0, 251, 500)]
    texts += [(prose(500), []), (f"{notices['MIT']} {prose(300)} {notices['GPL']}", ["MIT", "GPL"])]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "id int, text string")
    found = rows.select("id", licenses.license_paragraphs(F.col("text"), model).alias("n")).orderBy("id").collect()
    assert [[p.family for p in r.n] for r in found] == [families for _, families in texts]
