"""Text rules of the feed: optional-text cleaning, composed fields, integer and date coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a text, as Python's str.strip() sees it: Unicode white space plus
# the four information separators U+001C to U+001F.
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Digits with an optional sign and nothing else (\z: not even a final line break).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A date starts with yyyy-MM-dd, followed by nothing, a 'T' or a space (a time of day, dropped).
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_blank(c: Column) -> Column:
    """Absent, null or the empty string."""
    return c.isNull() | (c == "")


def strip_unicode(c: Column) -> Column:
    """Removes white space at both ends (Unicode-aware, like Python's str.strip())."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def clean_optional_text(c: Column) -> Column:
    """Blank becomes NULL; anything else is stripped, so a text of blanks becomes ''."""
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(strip_unicode(c))


def compose(first: Column, second: Column) -> Column:
    """First part as is, one space, second part stripped; an absent part is '' so the space stays."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), strip_unicode(F.coalesce(second, F.lit(""))))


def is_integer_text(c: Column) -> Column:
    return F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False))


def to_long(c: Column) -> Column:
    """Integer text as bigint; NULL unless it is digits with an optional sign and fits."""
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def to_int(c: Column) -> Column:
    return F.when(is_integer_text(c), c.try_cast("int"))


def to_date(c: Column) -> Column:
    """Text beginning with a real yyyy-MM-dd date as a date; the time of day is dropped."""
    shaped = c.rlike(DATE_PREFIX) & ((F.length(c) == 10) | F.substring(c, 11, 1).isin("T", " "))
    return F.when(F.coalesce(shaped, F.lit(False)), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
