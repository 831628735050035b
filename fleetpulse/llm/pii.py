"""Personal data: exact formats, and further spans that boosted trees pick from wide proposals.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; what
they find always counts. Wider generators also propose spans in other spellings,
overlapping ones included. Gradient-boosted trees judge these by their format and
the words around them, and a threshold for each kind, set on examples kept out of
training, decides which are taken.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place in KINDS, start and end in code points

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT_OR_AT = re.compile(r"[0-9@]")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Wider proposals: spelled-out addresses and any long number with separators.
SPELLED_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,6}")
LONG_NUMBER = re.compile(r"(?<![\w.+])[(+]?[0-9](?:[ ()./-]{0,2}[0-9]){6,22}(?![\w])")

#: Words before a span that speak for its kind, or for a number of another sort.
CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|write|contact|reach|correo|schreib)"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|login from)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|tarjeta|karte|carte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp|telefon|llame|appelez)"),
    "other": re.compile(r"(?i)\b(?:order|invoice|version|isbn|doi|id|no|nr|serial|part|total|date|page|price|ref)\b"),
}
CONTEXT = 40


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """Strict matches by kind, then start. A match of the right form with wrong figures is dropped."""
    if not DIGIT_OR_AT.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data in some spelling. One span can be proposed for several kinds."""
    found = [(0, *m.span()) for m in SPELLED_EMAIL.finditer(text)] if "@" in text or "at)" in text or "at]" in text else []
    for m in LONG_NUMBER.finditer(text):
        digits = len(NOT_DIGITS.sub("", m[0]))
        found += [(2, *m.span())] if digits >= 13 else []
        found += [(3, *m.span())] if digits <= 15 else []
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span."""
    kind, start, end = span
    own, before = text[start:end], text[max(0, start - CONTEXT) : start]
    digits = NOT_DIGITS.sub("", own)
    groups = [len(g) for g in re.findall("[0-9]+", own)] or [0]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        len(own), len(digits), len(groups), max(groups), min(groups),
        own.count(" "), own.count("-"), own.count("."), own.count("/"), own.count("("),
        own.startswith("+"), own.startswith("0"), len(digits) > 1 and luhn(digits), "@" in own,
        *(bool(cue.search(before)) for cue in CUES.values()),
    ]


def examples(n: int = 6000, seed: int = 7) -> list[tuple[list[float], float, bool]]:
    """Made-up sentences with a number or address each: features, whether it is personal, and whether it is kept for the thresholds."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))

    def card() -> str:
        body = rng.choice("3456") + digits(14)
        body += next(d for d in "0123456789" if luhn(body + d))
        return rng.choice(("", " ", "-")).join(body[i : i + 4] for i in range(0, 16, 4))

    name = lambda: "".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(3, 9)))
    made = [
        (0, True, lambda: f"{name()}{rng.choice((' (at) ', '(at)', ' [at] ', ' @ '))}{name()}{rng.choice((' (dot) ', '.', ' [dot] '))}com", ("mail me: ", "contact ", "write to ", "")),
        (0, False, lambda: f"{digits(2)} @ {digits(2)}.{digits(2)}", ("price ", "total ", "order ", "")),
        (2, True, card, ("card ", "visa ", "credit card number ", "paid with ")),
        (2, False, lambda: digits(rng.randint(13, 19)), ("order ", "invoice no ", "serial ", "isbn ", "", "", "total ")),
        (3, True, lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", ("call ", "tel. ", "phone: ", "mobile ")),
        (3, True, lambda: f"0{digits(2)} {digits(3)} {digits(4)}", ("call ", "tel. ", "phone: ", "fax ")),
        (3, False, lambda: f"{rng.randint(1900, 2050)}-{digits(2)}-{digits(2)}", ("date ", "", "since ", "version ")),
        (3, False, lambda: digits(rng.randint(7, 15)), ("order ", "id ", "part ", "", "", "page ", "ref ")),
        (3, False, lambda: f"{digits(3)}.{digits(3)}.{digits(3)}", ("total ", "price ", "", "version ")),
    ]
    found = []
    for i in range(n):
        kind, personal, value, cues = made[i % len(made)]
        before = f"{name()} {name()} {rng.choice(cues)}"
        own = value()
        found.append(([float(x) for x in features(before + own + " " + name(), (kind, len(before), len(before) + len(own)))], float(personal), i // len(made) % 4 == 0))
    return found


class Trees:
    """Boosted trees as plain tuples, so that tasks can apply them to the few spans they find."""

    def __init__(self, model):
        self.weights = list(model.treeWeights)
        self.roots = [self._node(tree._call_java("rootNode")) for tree in model.trees]
        self.thresholds = np.ones(len(KINDS))

    def _node(self, node) -> tuple:
        if node.subtreeDepth() == 0:
            return (node.prediction(),)
        split = node.split()
        return split.featureIndex(), split.threshold(), self._node(node.leftChild()), self._node(node.rightChild())

    def score(self, row: list[float]) -> float:
        total = 0.0
        for weight, node in zip(self.weights, self.roots, strict=True):
            while len(node) > 1:
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += weight * node[0]
        return float(1 / (1 + np.exp(-2 * total)))

    def taken(self, text: str, base: list[Span]) -> list[Span]:
        """Proposed spans beyond ``base`` that reach their kind's threshold; of overlapping ones the likeliest."""
        if not DIGIT_OR_AT.search(text) and "at)" not in text and "at]" not in text:
            return []
        scored = sorted(((-self.score(features(text, span)), span) for span in proposals(text)))
        kept = sorted((s, e) for _, s, e in base)
        found = []
        for score, (kind, start, end) in scored:
            if -score >= self.thresholds[kind] and not any(s < end and start < e for s, e in kept):
                found.append((kind, start, end))
                kept.append((start, end))
        return found


def train(spark: SparkSession, precision: float = 0.99) -> Trees:
    """Boosts trees on made-up examples; thresholds reach ``precision`` on those kept out of training."""
    rows = examples()
    frame = spark.createDataFrame([(r, y) for r, y, held in rows if not held], "row array<double>, label double").repartition(1)
    model = GBTClassifier(maxIter=12, maxDepth=3, seed=1, stepSize=0.3).fit(frame.select(array_to_vector("row").alias("features"), "label"))
    trees = Trees(model)
    for kind in range(len(KINDS)):
        scored = sorted(((trees.score(r), y) for r, y, held in rows if held and r[kind]), reverse=True)
        right = 0.0
        for i, (score, label) in enumerate(scored, 1):
            right += label
            if score >= 0.5 and right >= precision * i:
                trees.thresholds[kind] = score
    return trees


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_spans(text: Column, trees: Trees) -> Column:
    """Per text (null: empty): strict matches of each kind, a digest of them, and all spans as ``kind:start:end``."""

    @F.arrow_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def found(texts: pa.Array) -> pa.Array:
        counts, digests, spans = np.zeros((len(texts), len(KINDS)), np.int64), [], []
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            base = base_spans(text)
            for kind, _, _ in base:
                counts[i, kind] += 1
            digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
            spans.append(_joined(base + trees.taken(text, base)))
        return pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), pa.array(digests, pa.string()), pa.array(spans, pa.string())], [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return found(text)


def redacted(text: Column, trees: Trees) -> Column:
    """The text with every span replaced by its kind in brackets; null stays null."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        result = []
        for text in texts:
            text = text.as_py()
            base = base_spans(text or "")
            parts, end = [], 0
            for start, stop, kind in sorted((s, e, k) for k, s, e in base + trees.taken(text or "", base)):
                if start >= end:
                    parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
                end = max(end, stop)
            result.append("".join(parts) + text[end:] if parts else text)
        return pa.array(result, pa.string())

    return replaced(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    trees = train(spark)
    return corpus_table(spark, data_dir, "documents").select("doc_id", personal_spans(F.col("text"), trees).alias("_found")).select("doc_id", "_found.*")
