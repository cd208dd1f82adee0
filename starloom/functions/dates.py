"""Order-date parsing and calendar attributes.

Text that matches a pattern is put into ISO order and read as a timestamp
without time zone, so parsing does not depend on the session time zone and
impossible dates (2/30, 2022-02-29) give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import _col, missing_to_null, strip_spaces, strip_whitespace

# Accepted order-date forms.
# Month and day may be padded or not.
_US_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"  # M/d/yyyy H:mm
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"  # M/d/yyyy
_ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"  # yyyy-MM-dd
_ISO_DATETIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def _with_seconds(t: Column) -> Column:
    """Timestamp from the six parts of an ISO date and time; second 60 is the next minute."""
    parts = F.split(t, "[/: -]")
    return F.try_make_timestamp_ntz(*[parts.getItem(i).try_cast("int") for i in range(6)])


def _us_datetime(t: Column) -> Column:
    """Timestamp of text in the form M/d/yyyy H:mm, null where there is no such time."""
    return F.regexp_replace(t, _US_DATETIME, "$3-$1-$2 $4:$5:00").try_cast("timestamp_ntz")


def strict_form(t: Column) -> Column:
    """M/d/yyyy H:mm only, on already-trimmed text."""
    return F.when(t.rlike(_US_DATETIME), _us_datetime(t))


def lenient_timestamp(c: Column | str) -> Column:
    """Lenient order-date rule: strip whitespace, then the first matching form wins.

    Forms: ``M/d/yyyy H:mm``, ``M/d/yyyy``, ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``.
    Missing text, other forms and dates that do not exist give null. The usual
    form is tried on the text as written first, as stripping costs more than reading it.
    """
    c = _col(c)
    t = strip_whitespace(missing_to_null(c))
    return (
        F.when(c.rlike(_US_DATETIME), _us_datetime(c))
        .when(t.rlike(_US_DATETIME), _us_datetime(t))
        .when(t.rlike(_US_DATE), F.regexp_replace(t, _US_DATE, "$3-$1-$2").try_cast("timestamp_ntz"))
        .when(t.rlike(_ISO_DATE), t.try_cast("timestamp_ntz"))
        .when(t.rlike(_ISO_DATETIME), _with_seconds(t))
    )


def strict_timestamp(c: Column | str) -> Column:
    """Strict order-date rule: trim spaces, then only ``M/d/yyyy H:mm``; else null."""
    return strict_form(strip_spaces(c))


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column | str) -> list[Column]:
    """The nine date-dimension columns of a date, full English names, ISO weekday."""
    d = _col(d)
    return [
        date_key(d).alias("fecha_key"),
        d.alias("fecha"),
        F.year(d).alias("anio"),
        F.quarter(d).alias("trimestre"),
        F.month(d).alias("mes"),
        F.date_format(d, "MMMM").alias("nombre_mes"),
        F.dayofmonth(d).alias("dia"),
        (F.weekday(d) + 1).alias("dia_semana_num"),
        F.date_format(d, "EEEE").alias("nombre_dia_semana"),
    ]
