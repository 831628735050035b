"""Document fingerprints by winnowing.

Every run of GRAM words is hashed, and of each WINDOW consecutive hashes the least
is kept, the rightmost one of equals. So two texts that share a passage of
WINDOW + GRAM - 1 words share a hash, and its positions say where. Scripts without
spaces count each character as a word. So do unbroken runs of over LONGEST_WORD
characters, such as encoded data, each character with the PIECE - 1 after it. All of it
is column expressions, whose cost grows with the text's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
#: A power of two.
WINDOW = 8
#: Characters of a word at most, and of the overlapping pieces that count as words in longer ones.
LONGEST_WORD, PIECE = 64, 4
#: Thai, Chinese and Japanese characters.
UNSPACED = "[\u0e00-\u0e7f\u2e80-\u9fff]"
#: A hash and its position share one long: 33 bits of hash, less a position of up to 31 bits.
POSITION_BITS = 31
LAST_POSITION = (1 << POSITION_BITS) - 1


def _word_hashes(own: Column) -> Column:
    """A hash for each word, or for each character of the overlong ones."""

    def pieces(characters: Column) -> Column:
        return F.transform(characters, lambda first, i: F.xxhash64(first, *(F.get(characters, i + k) for k in range(1, PIECE))))

    def parts(word: Column) -> Column:
        # A lambda names the array of characters, so that it is made once and not for each character.
        cut = F.element_at(F.transform(F.array(F.split(word, "")), pieces), 1)
        return F.when(F.length(word) > LONGEST_WORD, cut).otherwise(F.array(F.xxhash64(word)))

    overlong = F.exists(own, lambda word: F.length(word) > LONGEST_WORD)
    return F.when(overlong, F.flatten(F.transform(own, parts))).otherwise(F.transform(own, lambda word: F.xxhash64(word)))


def marked_positions(text: Column) -> Column:
    """The chosen hashes with their positions, in order of position, as longs to read by ``hashes`` and ``fingerprint``.

    A text without words, or a null one, has none. One with fewer than GRAM words
    has one hash of all of them, one with fewer than WINDOW hashes the least of them.
    """
    text = F.coalesce(text, F.lit(""))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    words = F.element_at(F.transform(F.array(F.regexp_extract_all(spaced, F.lit(r"\S+"), F.lit(0))), _word_hashes), 1)

    def grams(own: Column) -> Column:
        # Later positions count as less, so that the least value is the rightmost of equal hashes.
        packed = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(own) - GRAM + 1, F.lit(1))),
            # Past the end there are nulls, which a hash leaves out.
            lambda _, i: F.xxhash64(*(F.get(own, i + k) for k in range(GRAM))).bitwiseAND(F.lit(~LAST_POSITION)) - i,
        )
        return F.when(F.size(own) > 0, packed).otherwise(F.array().cast("array<long>"))

    # A lambda names the array of words, so that it is made once and not for each use.
    least = F.element_at(F.transform(F.array(words), grams), 1)
    step = 1
    while step < WINDOW:
        least = _with_later(least, step)
        step *= 2
    return F.array_distinct(least)


def _with_later(values: Column, step: int) -> Column:
    """The lesser of each value and the one ``step`` after it, as far as there are such pairs; of fewer values all their least."""

    def lesser(own: Column) -> Column:
        pairs = F.zip_with(F.slice(own, 1, F.size(own) - step), F.slice(own, step + 1, F.size(own)), lambda a, b: F.least(a, b))
        return F.when(F.size(own) > step, pairs).when(F.size(own) > 1, F.array(F.array_min(own))).otherwise(own)

    return F.element_at(F.transform(F.array(values), lesser), 1)


def _hash(value: Column) -> Column:
    return F.shiftrightunsigned(value + LAST_POSITION, POSITION_BITS)


def hashes(marked: Column) -> Column:
    """The distinct chosen hashes."""
    return F.array_distinct(F.transform(marked, _hash))


def fingerprint(marked: Column) -> Column:
    """The chosen hashes as text: ``hash@position``, in hexadecimal and in words from 0."""

    def shown(value: Column) -> Column:
        return F.concat(F.lower(F.hex(_hash(value))), F.lit("@"), F.negative(value).bitwiseAND(F.lit(LAST_POSITION)).cast("string"))

    return F.array_join(F.transform(marked, shown), ",")


def likeness(left: Column, right: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1; two empty ones are alike."""
    common = F.size(F.array_intersect(left, right))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(common / (F.size(left) + F.size(right) - common))


def compared_with_edits(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited texts, and how alike they are.

    ``rows`` has doc_id, text, edited_text, a column ``part`` that holds neighbouring
    ids together, and in the last row of each part ``text_after``, the text that
    follows. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited (likeness to the edited text) and near_next (to the next text).
    """
    marked = rows.select("*", marked_positions(F.col("text")).alias("_own"), marked_positions(F.col("edited_text")).alias("_edited"))
    sets = marked.select("*", hashes(F.col("_own")).alias("_hashes"), hashes(F.col("_edited")).alias("_edited_hashes"))
    following = F.lead("_hashes").over(Window.partitionBy("part").orderBy("doc_id"))
    after = F.when(F.col("text_after").isNotNull(), hashes(marked_positions(F.col("text_after"))))
    compared = sets.withColumn("_next", F.coalesce(following, after, F.array().cast("array<long>")))
    return compared.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint(F.col("_own")).alias("fingerprint"),
        fingerprint(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_hashes"), F.col("_edited_hashes")).alias("near_edited"),
        likeness(F.col("_hashes"), F.col("_next")).alias("near_next"),
    )
