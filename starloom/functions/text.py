"""Text cleaning: null tokens, the two trimming forms and blank handling."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import NULL_TOKENS, UNKNOWN

# Every character that counts as whitespace when text is stripped: the
# characters for which Python's str.isspace() is true (tabs, line breaks, the
# information separators U+001C..U+001F, no-break and other Unicode spaces).
# All of them lie below U+3001.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


# Space characters removed by the strict trim: the Unicode space separators
# (general category Zs: space, no-break space, the U+2000..U+200A spaces,
# U+202F, U+205F, U+3000). Tabs and line breaks are not spaces and stay.
SPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if unicodedata.category(ch) == "Zs")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is null or exactly one of the null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """Null tokens (and null) become null; any other text is kept as written."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces, ...)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def fill_and_strip(c: Column | str, fill: str = UNKNOWN) -> Column:
    """Lenient text form: a missing value becomes ``fill``, then whitespace is stripped.

    The fill happens first, so a whitespace-only text becomes the empty string.
    """
    return strip_whitespace(F.coalesce(missing_to_null(c), F.lit(fill)))


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (Unicode spaces; tabs stay)."""
    return F.btrim(_col(c), F.lit(SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Strict text form: trim spaces only (tabs stay), then empty becomes null."""
    t = strip_spaces(c)
    return F.when(t != F.lit(""), t)
