"""Column expressions that clean text fields. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode white space (tabs, no-break spaces, ...).
WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE))


def number_text(c: Column) -> Column:
    """The text of ``c`` without surrounding white space when it is a decimal number, else NULL.

    Guarding the cast with a pattern keeps ``inf``, ``NaN``, ``1d`` and
    thousands separators out, all of which a bare cast would accept or misread.
    """
    t = strip_whitespace(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c).when(t.rlike(DECIMAL_NUMBER), t)


def shifted(number: Column) -> Column:
    """The whole part of an unsigned decimal number with an exponent, as text; NULL beyond 19 digits."""
    text = F.lower(number)
    digits = F.substring_index(text, "e", 1)
    whole = F.substring_index(digits, ".", 1)
    significant = F.ltrim(F.replace(digits, F.lit("."), F.lit("")), F.lit("0"))
    zeros = F.length(F.replace(digits, F.lit("."), F.lit(""))) - F.length(significant)
    # Digits before the point, once it has moved by the exponent; one beyond any integer type is as good as none.
    places = F.length(whole) - zeros + F.substring_index(text, "e", -1).try_cast("bigint")
    kept = F.when((significant == "") | (places <= 0), "0").when(places <= 19, F.rpad(significant, places.cast("int"), F.lit("0")))
    return F.coalesce(kept, F.when((significant == "") | text.contains("e-"), "0"))


def coerce_count(c: Column) -> Column:
    """Counter text to a non-negative bigint.

    Numbers truncate toward zero, after their exponent is applied; negatives, junk,
    NULL and values beyond 2^63-1 give 0. Every other integer is kept exactly.
    """
    text = strip_whitespace(c)
    # Most texts are digits only, and just the others are looked at again: for signs, fractions and white space, then for an exponent.
    digits = F.when(c.rlike(r"^[0-9]{1,18}\z"), c.try_cast("bigint"))
    plain = F.when(text.rlike(PLAIN_NUMBER), F.substring_index(text, ".", 1).try_cast("bigint"))
    # The lambda keeps this long and rare branch out of the code generated for every row: the JVM doesn't compile methods of such length.
    whole = F.get(F.transform(F.array(F.ltrim(text, F.lit("+"))), shifted), F.lit(0))
    moved = F.when(text.rlike("^[^-].*[eE]") & text.rlike(DECIMAL_NUMBER), whole.try_cast("bigint"))
    return F.greatest(F.coalesce(digits, plain, moved, F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))


def coerce_coordinate(c: Column) -> Column:
    """Coordinate text to decimal(9,6), rounded half away from zero.

    Junk, and magnitudes that round to 1000 or more, give NULL.
    """
    return number_text(c).try_cast("decimal(9,6)")


def null_if_token(c: Column, tokens: Iterable[str]) -> Column:
    """NULL where the whole field equals one of the missing-value tokens."""
    return F.when(~c.isin(list(tokens)), c)
