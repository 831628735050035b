"""Numbers read from JSON text columns.

The fields of a document are read in one streaming pass, which skips the values it does
not need, such as long trip arrays. A JSON string that holds a number counts as that
number; a missing path, a non-number, or text that is not one valid JSON document gives
NULL. Trip prices are different: they are matched in the raw text, not parsed,
so truncated documents still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every trip price written in the raw calculation text: the key, optional
# white space, then a run of digits and dots.
TRIP_PRICE_PATTERN = r'"total_trip_price":\s*([0-9.]+)'


# A number as JSON writes it, and nothing else.
NUMBER_PATTERN = r"\A\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"
_END = "_end_of_document"


def document(text: Column, fields: str) -> Column:
    """The object in ``text`` as a struct of ``fields`` (DDL), or NULL unless all of the text is one valid JSON object.

    The parser ignores what follows a document. So the text is read as the first of two
    elements of an array; the second is a mark that anything after the document would shift.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), f"array<struct<{fields}, {_END}: boolean>>")
    return F.when((F.size(read) == 2) & F.get(read, F.lit(1))[_END], F.get(read, F.lit(0)))


def number(text: Column) -> Column:
    """A JSON value's text as a double, NULL when it is not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def with_top_level_numbers(df: DataFrame, text: str, fields: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Adds one double column per top-level JSON field of ``text``, read in one pass; ``fields`` maps output column to JSON key."""
    keep = keep if keep is not None else df.columns
    read = df.select(*keep, document(F.col(text), ", ".join(f"`{key}`: string" for key in fields.values())).alias("_document"))
    return read.select(*keep, *(number(F.col("_document")[key]).alias(name) for name, key in fields.items()))


def trip_price_total(text: Column) -> Column:
    """Sum of every trip price matched in the raw text, as a double.

    Prices are added as exact decimals, so the half-up rounding applied later
    does not depend on the order of additions. No match gives 0.0; a NULL
    text gives NULL; a matched run that is not a valid number (such as
    ``1.2.3``) makes the whole sum NULL. A number too long for a decimal is
    added as a double, with all others.
    """
    dec = "decimal(38,10)"
    written = F.regexp_extract_all(text, F.lit(TRIP_PRICE_PATTERN), F.lit(1))
    exact = F.aggregate(written, F.lit(0).cast(dec), lambda acc, x: (acc + x.try_cast(dec)).try_cast(dec))
    rough = F.aggregate(written, F.lit(0.0), lambda acc, x: acc + x.try_cast("double"))
    return F.coalesce(exact.cast("double"), rough)
