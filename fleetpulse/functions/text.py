"""Text clean-up for roster sheets and driver names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode space, tab, line break, no-break space or byte-order mark
# (Java regex class: ASCII \s plus the Unicode separator categories and U+FEFF).
WS = r"[\s\p{Z}\x{FEFF}]"


def strip_ws(col: Column) -> Column:
    """Removes leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col, rf"\A{WS}+|{WS}+\z", "")


def remove_ws(col: Column) -> Column:
    """Removes all white space."""
    return F.regexp_replace(col, f"{WS}+", "")


def unicode_pattern(pattern: str) -> str:
    """A pattern written with ``\\s`` made to match any Unicode white space."""
    return pattern.replace(r"\s", WS)


def strip_prefix(col: Column, pattern: str) -> Column:
    """Removes a leading, case-insensitive match of ``pattern``."""
    return F.regexp_replace(col, rf"(?i)\A(?:{unicode_pattern(pattern)})", "")


def is_ascii_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits 0-9 and nothing else."""
    return col.rlike(r"\A[0-9]+\z")


def person_name(first: Column, last: Column, display: Column) -> Column:
    """First and last name joined by one space (a NULL part left out), outer
    spaces trimmed; the display name when that is empty."""
    joined = F.trim(F.concat_ws(" ", first, last))
    return F.coalesce(F.nullif(joined, F.lit("")), display)
