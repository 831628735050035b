"""Licence notices in documents, by paragraph.

Word n-grams of a paragraph go into a sparse logistic regression over licence
families and an unknown class, which is trained here on cut and disturbed copies
of licence notices and on ordinary paragraphs. A family counts when its
probability passes the threshold that keeps ordinary paragraphs out, and when the
paragraph also shares enough word pairs with a notice of that family, at least one of
which no other family's notices have. A long paragraph in which that finds nothing is
read by overlapping windows of its words.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import corpus_table
from fleetpulse.llm.textarrays import SPACE, char_classes, chunks, code_points, lower_case, mix, span_hashes, words

#: Wording of licence notices by family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Distributed under the Apache 2.0 license",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL version 2 or later",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}
FAMILIES = (*NOTICES, "unknown")
#: Ordinary sentences that talk about licences and rights without granting any.
ORDINARY = (
    "The driver showed a valid license to the officer.",
    "All rights reserved. No part may be reproduced.",
    "The general public may visit the work in version two of the show.",
    "Free software for students, see the terms of the shop.",
    "The license fee of the television is due in March.",
    "Released in May, the film was a success with the public.",
)
#: Ordinary paragraphs of the corpus that the unknown class learns from, at most.
SAMPLE_PARAGRAPHS = 2000
#: Share of a paragraph's word pairs, or of a notice's, that the two must have in common.
LEAST_SHARED = 0.5
#: Fewer common word pairs than this, such as "it and" alone, confirm no notice.
LEAST_PAIRS = 3
#: Words of a window, for long notices and for short ones. Windows start a sixth of that apart.
SPANS = (36, 24, 12, 6)


class Model(NamedTuple):
    """Weights of known n-grams by class, the least probability of a family, each notice's word pairs, and which pairs a single family has."""

    keys: np.ndarray
    weights: np.ndarray
    least: float
    pairs: np.ndarray
    notice_pairs: np.ndarray
    notice_family: np.ndarray
    telling: np.ndarray


def paragraph_grams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hashes of words and word pairs with their paragraph, for each paragraph its text, start and number of n-grams, each hash's first word, and each word's start.

    A paragraph is a line. The second half of the hashes are those of the pairs.
    """
    points, bounds = code_points(texts)
    starts, ends, of_line = words(points, bounds, points != 10)
    kinds = char_classes()[points]
    cuts = np.unique(np.concatenate((starts, ends, bounds)))
    first, last, _ = words(points, cuts, (kinds < SPACE))
    own = span_hashes(lower_case()[points], first, last)
    line = np.searchsorted(starts, first, "right") - 1
    same = line[1:] == line[:-1]
    pairs = mix(own[:-1] * np.uint64(3) + own[1:])[same] | np.uint64(1)
    text = np.searchsorted(bounds, starts, "right") - 1
    text_starts = starts - bounds[text]
    hashes, lines = np.concatenate((own & ~np.uint64(1), pairs)), np.concatenate((line, line[1:][same]))
    places = np.concatenate((np.arange(len(own)), np.flatnonzero(same)))
    word_starts = first - bounds[text[line]]
    return hashes, lines, text, text_starts, np.bincount(lines, minlength=len(starts)), places, word_starts


def _disturbed(notice: str, rng: random.Random) -> str:
    """A notice with words lost, in other case, or with words around it."""
    own = notice.split()
    if len(own) > 8 and rng.random() < 0.5:
        start = rng.randrange(len(own) - 7)
        own = own[start : start + rng.randint(8, len(own))]
    own = [w for w in own if rng.random() > 0.05]
    around = ["".join(rng.choice("aeiounrstl") for _ in range(rng.randint(2, 9))) for _ in range(rng.choice((0, 0, 0, 2, 5, 7)))]
    text = " ".join(around + own if rng.random() < 0.5 else own + around)
    return text.upper() if rng.random() < 0.1 else text


def _inputs(texts: list[str], keys: np.ndarray) -> np.ndarray:
    """Share of each known n-gram in a paragraph, and of all unknown ones together."""
    hashes, lines, _, _, totals, *_ = paragraph_grams(pa.array([t.replace("\n", " ") or " " for t in texts], pa.large_string()))
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    rows = np.zeros((len(texts), len(keys) + 2))
    np.add.at(rows, (lines, np.where(keys[at] == hashes, at, len(keys))), 1)
    rows /= np.maximum(totals, 1)[:, None]
    rows[:, -1] = 1
    return rows


def train(ordinary: list[str], seed: int = 11, steps: int = 1200) -> Model:
    """Fits the classifier; a quarter of the examples sets the least probability of a family."""
    rng = random.Random(seed)
    made = [(_disturbed(rng.choice(notices), rng), i) for i, notices in enumerate(NOTICES.values()) for _ in range(120)]
    made += [(_disturbed(rng.choice(ORDINARY), rng), len(NOTICES)) for _ in range(120)] + [(t, len(NOTICES)) for t in ordinary if t.strip()]
    long = [own for t in ordinary if len(own := t.split()) > SPANS[-1]]
    made += [(" ".join(own[at : at + rng.choice(SPANS)]), len(NOTICES)) for own in long for at in [rng.randrange(len(own) - SPANS[-1] + 1)]]
    rng.shuffle(made)
    notices = [(n, i) for i, notices in enumerate(NOTICES.values()) for n in notices]
    hashes, lines, *_ = paragraph_grams(pa.array([n for n, _ in notices] + list(ORDINARY), pa.large_string()))
    keys = np.unique(hashes)
    rows, labels = _inputs([t for t, _ in made], keys), np.array([y for _, y in made])
    held = np.arange(len(made)) % 4 == 0
    target = np.eye(len(FAMILIES))[labels]
    weights = np.zeros((rows.shape[1], len(FAMILIES)))
    x, wanted = rows[~held], target[~held]
    for _ in range(steps):
        odds = np.exp(x @ weights)
        weights -= 40 * (x.T @ (odds / odds.sum(1, keepdims=True) - wanted) / len(x) + 1e-5 * weights)
    odds = np.exp(rows[held & (labels == len(NOTICES))] @ weights)
    mistaken = (odds / odds.sum(1, keepdims=True))[:, :-1].max(1, initial=0)
    least = max(0.5, float(np.quantile(mistaken, 0.995))) if len(mistaken) else 0.5
    own = (hashes & np.uint64(1)).astype(bool) & (lines < len(notices))
    pairs = np.unique(hashes[own])
    table = np.zeros((len(notices), len(pairs)), bool)
    table[lines[own], np.searchsorted(pairs, hashes[own])] = True
    family = np.array([i for _, i in notices])
    telling = sum(table[family == i].any(0).astype(int) for i in range(len(NOTICES))) == 1
    return Model(keys, weights, least, pairs, table, family, telling)


def _parts(hashes: np.ndarray, begin: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """The parts of its line that each hash is in: rows of place in ``hashes``, kind, first word and end.

    Kind 0 is the whole line, the others are windows by ``SPANS``. ``begin`` is a hash's first word in the line, ``n_words`` the line's length.
    """
    last = begin + (hashes & np.uint64(1)).astype(np.int64)
    every = np.arange(len(hashes))
    found = [np.stack((every, 0 * every, 0 * every, n_words))]
    for kind, span in enumerate(SPANS, 1):
        step = span // 6
        for back in range(6):
            start = (begin // step - back) * step
            own = np.flatnonzero((start >= 0) & (start + span > last) & (n_words > span) & (start - step + span < n_words))
            found.append(np.stack((own, np.full(len(own), kind), start[own], np.minimum(start + span, n_words)[own])))
    return np.concatenate(found, axis=1)


def _apart(hits: list[tuple]) -> list[tuple]:
    """The notices of a line from its ``(kind of part, -probability, first word, end, family, shared)``: the line as a whole, or else the longest and likeliest windows that don't overlap. Near ones of a family are one notice."""
    chosen: list[tuple] = []
    for hit in sorted(hits):
        if all(hit[3] <= c[2] or c[3] <= hit[2] for c in chosen):
            chosen.append(hit)
    result: list[tuple] = []
    for hit in sorted(chosen, key=lambda h: h[2]):
        if result and result[-1][4] == hit[4] and hit[2] - result[-1][3] < SPANS[-1]:
            last = result.pop()
            hit = (hit[0], min(last[1], hit[1]), last[2], hit[3], hit[4], max(last[5], hit[5]))
        result.append(hit)
    return result


def _found(chunk: pa.Array, model: Model, known: np.ndarray) -> Iterator[tuple[int, int, str, float, float]]:
    """Text, start, family, probability and shared word pairs of each notice. One within a long paragraph starts where its window does."""
    hashes, lines, text, starts, line_totals, places, word_starts = paragraph_grams(chunk)
    first_words = np.searchsorted(lines[: len(word_starts)], np.arange(len(starts)))
    near = np.flatnonzero(known[hashes >> np.uint64(44)])
    hashes, lines, places = hashes[near], lines[near], places[near]
    at = np.minimum(np.searchsorted(model.keys, hashes), len(model.keys) - 1)
    hit = model.keys[at] == hashes
    hashes, lines, places, at = hashes[hit], lines[hit], places[hit], at[hit]
    n_words = (line_totals + 1) // 2
    place, kind, begin, end = _parts(hashes, places - first_words[lines], n_words[lines])
    hashes, lines, at = hashes[place], lines[place], at[place]
    parts = (first_words[lines] + begin) * (len(SPANS) + 1) + kind
    # Parts without a known word pair can't be confirmed and needn't be scored.
    paired = np.unique(parts[(hashes & np.uint64(1)).astype(bool)])
    mine = np.flatnonzero(np.isin(parts, paired))
    _, one, row = np.unique(parts[mine], return_index=True, return_inverse=True)
    line, kind, begin, end = (of[mine[one]] for of in (lines, kind, begin, end))
    hashes, at = hashes[mine], at[mine]
    totals = 2 * (end - begin) - 1
    odds = np.zeros((len(paired), len(FAMILIES)))
    np.add.at(odds, row, model.weights[at])
    unknown = totals - np.bincount(row, minlength=len(paired))
    odds = (odds + unknown[:, None] * model.weights[-2]) / np.maximum(totals, 1)[:, None] + model.weights[-1]
    shares = np.exp(odds - odds.max(1, keepdims=True))
    shares /= shares.sum(1, keepdims=True)
    best = shares.argmax(1)
    hits: dict[int, list[tuple]] = {}
    for i in np.flatnonzero((best < len(NOTICES)) & (shares.max(1) >= model.least)).tolist():
        notices = model.notice_pairs[model.notice_family == best[i]]
        both = notices & np.isin(model.pairs, hashes[row == i])
        common = both.sum(1) * ((both.sum(1) >= LEAST_PAIRS) & (both & model.telling).any(1))
        n_pairs = max(1, int(totals[i]) // 2)
        shared = float(max(common.max() / n_pairs, (common / notices.sum(1)).max()))
        if shared >= LEAST_SHARED:
            hits.setdefault(int(line[i]), []).append((int(kind[i]), -float(shares[i, best[i]]), int(begin[i]), int(end[i]), FAMILIES[best[i]], min(1.0, shared)))
    for own, found in sorted(hits.items()):
        for _, negative, word, _, family, shared in _apart(found):
            yield int(text[own]), int(word_starts[first_words[own] + word] if word else starts[own]), family, -negative, shared


def license_paragraphs(text: Column, model: Model) -> Column:
    """The licence notices of a text in order: start in code points, family, probability, share of word pairs confirmed."""
    known = np.zeros(1 << 20, bool)
    known[model.keys >> np.uint64(44)] = True

    @F.arrow_udf("array<struct<start: long, family: string, probability: double, shared: double>>")
    def scanned(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = []
        for chunk in chunks(texts):
            own: list[list[dict]] = [[] for _ in range(len(chunk))]
            for i, *values in _found(chunk, model, known):
                own[i].append(dict(zip(("start", "family", "probability", "shared"), values, strict=True)))
            rows += own
        kind = pa.struct([("start", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("shared", pa.float64())])
        return pa.array(rows, pa.list_(kind))

    return scanned(text)


def ordinary_paragraphs(documents: DataFrame, most: int = SAMPLE_PARAGRAPHS) -> list[str]:
    """Paragraphs of about ``most`` documents, one each, that name no licence; chosen by a hash of the id."""
    share = min(1.0, most / max(documents.count(), 1))
    chosen = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    lines = chosen.select(F.substring(F.element_at(F.split("text", "\n"), -1), 1, 2000).alias("_line")).filter(~F.lower("_line").rlike("licen[sc]e|copyright"))
    return sorted(r["_line"] for r in lines.collect() if r["_line"])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its licence families in alphabetic order, how many notices, and the notices. Most documents have none."""
    documents = corpus_table(spark, data_dir, "documents")
    model = train(ordinary_paragraphs(documents))
    found = documents.select("doc_id", license_paragraphs(F.col("text"), model).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), F.size("notices").cast("long").alias("n_notices"), "notices")
