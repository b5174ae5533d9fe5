"""Column expressions shared by the operators.

All helpers return built-in Spark column expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python counts as white space: Unicode spaces, tabs, line
# breaks and the ASCII separator controls.
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())

_DATE_TEXT = r"^(?!0000)[0-9]{8}$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL, inner spaces stay.

    Nearly all values begin and end with a visible ASCII character. They are
    returned as they are, as trimming a set of characters is slow.
    """
    v = col_of(c)
    bare = (v >= "!") & (v < "\x7f") & F.substring(v, -1, 1).between("!", "~")
    return F.when(bare, v).otherwise(F.btrim(v, F.lit(WHITESPACE)))


def date_of_trimmed(s: Column) -> Column:
    """Date from already-trimmed text of exactly eight digits naming a real day, else NULL."""
    parts = F.concat_ws("-", s.substr(1, 4), s.substr(5, 2), s.substr(7, 2))
    return F.when(s.rlike(_DATE_TEXT), parts.try_cast("date"))


def timestamp_of_trimmed(s: Column) -> Column:
    """Timestamp from already-trimmed text 'YYYY-MM-DD HH:MM:SS[.fraction]', else NULL."""
    return F.when(s.rlike(_TIMESTAMP_TEXT), F.try_to_timestamp(s))


def number_of_trimmed(s: Column) -> Column:
    """Double from already-trimmed decimal or scientific text, else NULL (may overflow to infinity)."""
    return F.when(s.rlike(_NUMBER_TEXT), s.try_cast("double"))


def parse_yyyymmdd(c: str | Column) -> Column:
    """Date from text of exactly eight digits naming a real day, else NULL."""
    return date_of_trimmed(strip_text(c))


def parse_timestamp(c: str | Column) -> Column:
    """Timestamp from text 'YYYY-MM-DD HH:MM:SS' with an optional fraction, else NULL."""
    return timestamp_of_trimmed(strip_text(c))


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a decimal or scientific-notation number."""
    return strip_text(c).rlike(_NUMBER_TEXT)


def parse_number(c: str | Column) -> Column:
    """Double from decimal or scientific text; other text, NaN and infinity give NULL."""
    s = strip_text(c)
    v = F.when(s.rlike(_NUMBER_TEXT), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL."""
    v = col_of(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either is NULL or den is zero."""
    return F.try_divide(col_of(num), col_of(den))


def div_or(num: str | Column, den: str | Column, default: float) -> Column:
    """num / den, or the default when the ratio is undefined."""
    return F.coalesce(div(num, den), F.lit(float(default)))


def one_if_missing(c: str | Column) -> Column:
    """Replace NULL or zero with 1, as the company page does for base figures."""
    v = col_of(c)
    return F.when(v.isNull() | (v == 0), F.lit(1.0)).otherwise(v)


def contains_any(c: Column, words: list[str]) -> Column:
    """True when the text contains any of the words (plain substrings)."""
    out = F.lit(False)
    for w in words:
        out = out | F.coalesce(c.contains(w), F.lit(False))
    return out


def ordered_phrase_regex(fragments: list[str]) -> str:
    """Regex matching the fragments in order, anywhere in the text."""
    import re

    return ".*".join(re.escape(f) for f in fragments)


def phrase_match(label: Column, phrases: list[list[str]]) -> Column:
    """Case-insensitive: the label holds one of the phrases (fragments in order)."""
    pattern = "(?is)" + "|".join("(" + ordered_phrase_regex(p) + ")" for p in phrases)
    return F.coalesce(label.rlike(pattern), F.lit(False))


def quarter_label(d: str | Column) -> Column:
    """Calendar quarter of a date as text like '2023Q3'."""
    v = col_of(d)
    return F.concat(F.year(v).cast("string"), F.lit("Q"), F.quarter(v).cast("string"))
