"""Column expressions that clean text into numbers, labels and flags.

All of them are built-in Spark expressions and never leave the JVM.  Inside
array functions each use of an expression is evaluated anew, so patterns are
matched once where possible, and only on text that can match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number patterns used by the item parsers (Java regex syntax):
#   a whole-string range "a-b" or "a–b" (hyphen or en dash) with optional blanks,
#   a number directly followed by a percent sign, and a bare number
#   (optional minus, digits, optional fraction).
RANGE_PATTERN = r"^\s*(-?\d+(?:\.\d+)?)\s*[-–]\s*(-?\d+(?:\.\d+)?)\s*$"
PERCENT_PATTERN = r"(-?\d+(?:\.\d+)?)\s*%"
NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"
# A modifier tier: optional S or P in either case, then digits.
TIER_PATTERN = r"^\s*[SPsp]?(\d+)\s*$"
# A whole-string decimal with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Plain decimal text: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A whole-string integer.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def _extract(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def first_number(c: Column) -> Column:
    """First bare number in the text as a double, null when there is none."""
    return _extract(c, NUMBER_PATTERN, 0).try_cast("double")


def first_percent(c: Column) -> Column:
    """The first number followed by ``%``, null when there is none."""
    return F.when(c.contains("%"), _extract(c, PERCENT_PATTERN, 1).try_cast("double"))


def range_midpoint(c: Column) -> Column:
    """Midpoint when the whole text is a range, else null."""
    lo, hi = (_extract(c, RANGE_PATTERN, i).try_cast("double") for i in (1, 2))
    return F.when(c.contains("-") | c.contains("–"), (lo + hi) / 2.0)


def property_number(c: Column) -> Column:
    """Property mode: whole range midpoint, else first percent, else first
    number, else 0.  Commas are kept, so ``1,200`` reads as 1."""
    return F.coalesce(range_midpoint(c), first_percent(c), first_number(c),
                      F.lit(0.0))


def modifier_number(c: Column) -> Column:
    """Modifier mode: whole range midpoint, else first number, else 0."""
    return F.coalesce(range_midpoint(c), first_number(c), F.lit(0.0))


def decimal_or_null(c: Column) -> Column:
    """Text read as a decimal number (sign, fraction, exponent), else null."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def plain_decimal_or_null(c: Column) -> Column:
    """Plain decimal text (no exponent, no separators), else null."""
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.cast("double"))


def integer_or_null(c: Column) -> Column:
    """Whole-string integer text as an int, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def tier_number(c: Column) -> Column:
    """Digits of a tier such as ``P4``, ``s10`` or ``7``; null otherwise."""
    return _extract(c, TIER_PATTERN, 1).try_cast("int")


def normalize_label(c: Column) -> Column:
    """Drop ``[``, ``]`` and ``|``, collapse Unicode white space, trim, lower."""
    # Single blanks stay as they are, so most labels have nothing to replace.
    return F.lower(F.trim(F.regexp_replace(F.translate(c, "[]|", ""), r"(?U)\s{2,}|[^\S ]", " ")))


def strip_brackets(c: Column) -> Column:
    """Remove one enclosing pair of square brackets."""
    return F.regexp_replace(c, r"(?s)^\[(.*)\]$", "$1")


def slug(c: Column) -> Column:
    """Partition-safe name: ``%20`` to space, lower case, runs of
    non-alphanumerics to ``_``, edge ``_`` stripped."""
    s = F.lower(F.regexp_replace(c, "%20", " "))
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def bool01(c: Column) -> Column:
    """1.0 for true, else 0.0 (null counts as false)."""
    return F.when(c, F.lit(1.0)).otherwise(F.lit(0.0))
