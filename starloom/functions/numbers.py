"""Numeric coercion: lenient (junk becomes zero) and strict (junk is detectable)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import _col, missing_to_null, strip_whitespace

# A plain decimal number: optional sign, digits, optional fraction.
# No exponent, currency sign or thousands separator.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A plain integer after trimming.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"

# Digits alone that fit 64 bits whatever they are.
SHORT_INTEGER = r"^[0-9]{1,18}\z"


def is_plain_number(c: Column | str) -> Column:
    """True when the whitespace-stripped, non-missing text is a plain decimal number."""
    t = strip_whitespace(missing_to_null(c))
    return F.coalesce(t.rlike(PLAIN_NUMBER), F.lit(False))


def parse_plain_double(c: Column | str) -> Column:
    """The value of a plain decimal number as a double, else null.

    Most numbers have no whitespace around them, so the text is read as written first.
    """
    c = _col(c)
    t = strip_whitespace(missing_to_null(c))
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double")).when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def lenient_double(c: Column | str) -> Column:
    """Plain decimal number as double; missing or junk gives 0.0."""
    return F.coalesce(parse_plain_double(c), F.lit(0.0))


def lenient_long(c: Column | str) -> Column:
    """Plain decimal number truncated toward zero as bigint; missing or junk gives 0."""
    return F.coalesce(parse_plain_double(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def lenient_int(c: Column | str) -> Column:
    """Plain decimal number truncated toward zero as int; missing or junk gives 0."""
    return F.coalesce(parse_plain_double(c).try_cast("int"), F.lit(0))


def money(c: Column | str, precision: int = 14, scale: int = 2) -> Column:
    """Round a double half away from zero to cents; null when it overflows the type."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def grain_number(c: Column | str) -> Column:
    """A grain part read as an integer after stripping whitespace (``010107`` is 10107).

    Missing or non-integer text gives null. The value is a bigint so that a
    32-bit range check can follow; integer text too long for 64 bits maps to
    the bigint sentinel ``-2**63``, which the range check also rejects.
    """
    c = _col(c)
    t = strip_whitespace(missing_to_null(c))
    as_long = t.try_cast("bigint")
    return F.when(c.rlike(SHORT_INTEGER), c.try_cast("bigint")).when(
        t.rlike(PLAIN_INTEGER), F.coalesce(as_long, F.lit(-(2**63)).cast("bigint"))
    )


def wide_integer(c: Column | str) -> Column:
    """The digits of an integer too long for 64 bits, without leading zeros or a plus sign; else null."""
    c = _col(c)
    t = strip_whitespace(missing_to_null(c))
    digits = F.regexp_replace(t, r"^(?:\+|(-))?0*", "$1")
    return F.when((F.length(c) > 18) & t.rlike(PLAIN_INTEGER) & t.try_cast("bigint").isNull(), digits)
