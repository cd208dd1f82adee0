"""Column expressions used by the cleaning and loading jobs.

Everything here builds a ``Column`` from built-in Spark functions, so the
expressions stay inside whole-stage code generation.
"""

from starloom.functions.dates import (
    date_key,
    date_parts,
    lenient_timestamp,
    strict_timestamp,
)
from starloom.functions.numbers import (
    is_plain_number,
    lenient_double,
    lenient_int,
    money,
)
from starloom.functions.text import (
    blank_to_null,
    fill_and_strip,
    is_missing,
    missing_to_null,
    strip_whitespace,
)

__all__ = [
    "blank_to_null",
    "date_key",
    "date_parts",
    "fill_and_strip",
    "is_missing",
    "is_plain_number",
    "lenient_double",
    "lenient_int",
    "lenient_timestamp",
    "missing_to_null",
    "money",
    "strict_timestamp",
    "strip_whitespace",
]
