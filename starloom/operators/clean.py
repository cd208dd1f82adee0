"""Lenient cleaning of raw order lines.

The raw table carries every field as text. Cleaning keeps the first line of
each order line (the grain) in file order, drops lines whose order date cannot
be read, coerces numbers (junk becomes zero), fills missing text with UNKNOWN
and derives a customer key from name, city and country.

"First" needs an order: rows carry ``batch_id`` (the file) and ``line_no``
(the line in it), and file order is ``(batch_id, line_no)``. Exact repeated
lines share both and are identical, so either copy may survive.

Cleaning can run over the whole table (the first line per grain across all
files) or per file (``per_batch=True``), which is how the incremental load
sees each landed file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import lenient_timestamp
from starloom.functions.numbers import grain_number, lenient_double, lenient_int, wide_integer
from starloom.functions.text import fill_and_strip, missing_to_null
from starloom.schemas import CLEAN_COLUMNS, LENIENT_TEXT_COLUMNS, REQUIRED_COLUMNS

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names (``' ORDERNUMBER '`` becomes ``ordernumber``)."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def conform_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep exactly the fourteen required columns in order, as text.

    A required column absent from the input is added as null. ``keep`` names
    extra columns (such as ``batch_id`` and ``line_no``) carried in front.
    """
    present = set(df.columns)
    cols = [F.col(c) for c in keep]
    for name in REQUIRED_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def with_grain(df: DataFrame) -> DataFrame:
    """Add ``_on`` and ``_oln``: the grain parts read as whole numbers (nulls when missing).

    ``_wide`` tells parts apart that are too long for 64 bits.
    """
    return df.withColumns({
        "_on": grain_number("ordernumber"),
        "_oln": grain_number("orderlinenumber"),
        "_wide": F.struct(wide_integer("ordernumber").alias("on"), wide_integer("orderlinenumber").alias("oln")),
    })


def first_per_grain(df: DataFrame, per_batch: bool = False) -> DataFrame:
    """Keep the first row per grain in file order; null grain parts compare equal.

    Expects ``_on``, ``_oln`` and ``_wide`` from :func:`with_grain` and ``batch_id``/``line_no``.
    This is a window with ``row_number() == 1``, which Spark plans with a
    partial group limit before the shuffle, so each task ships at most one row
    per grain.
    """
    keys = ["_on", "_oln", "_wide"] + (["batch_id"] if per_batch else [])
    w = Window.partitionBy(*keys).orderBy("batch_id", "line_no")
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_wide")


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """First raw line per grain in file order: grain and that line's ``batch_id``, ``line_no``."""
    first = first_per_grain(with_grain(raw.select("batch_id", "line_no", "ordernumber", "orderlinenumber")))
    return first.select(
        F.col("_on").try_cast("int").alias("ordernumber"),
        F.col("_oln").try_cast("int").alias("orderlinenumber"),
        "batch_id",
        "line_no",
    )


def customer_key(name: Column, city: Column, country: Column) -> Column:
    """Upper-cased name, city and country joined by ``|`` (no escaping).

    ``|`` has no case, so upper-casing the joined text equals joining the
    upper-cased parts, at a third of the case-mapping cost.
    """
    return F.upper(F.concat_ws("|", name, city, country))


def coerce_columns(df: DataFrame) -> DataFrame:
    """Typed clean columns from text: the lenient coercions of every required field.

    The text fields are cleaned as one array, by one expression. Seven copies of it
    would make a method that the Java VM only interprets.
    """
    texts = F.transform(F.array(*LENIENT_TEXT_COLUMNS), lambda text: fill_and_strip(text))
    return df.withColumns(
        {
            "ordernumber": F.col("_on").try_cast("int"),
            "orderlinenumber": F.col("_oln").try_cast("int"),
            "orderdate": lenient_timestamp("orderdate"),
            "quantityordered": lenient_int("quantityordered"),
            "priceeach": lenient_double("priceeach"),
            "sales": lenient_double("sales"),
            "msrp": lenient_double("msrp"),
            "_texts": texts,
        }
    ).withColumns({c: F.col("_texts")[i] for i, c in enumerate(LENIENT_TEXT_COLUMNS)}).drop("_texts")


def clean_rows(raw: DataFrame, per_batch: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean order lines with their order columns and grain-range flag.

    Output: ``batch_id``, ``line_no``, the extra ``keep`` columns, the fifteen
    clean columns, and ``_grain_ok`` (both grain parts present and 32-bit).
    ``per_batch`` cleans each file alone, as the incremental load does.
    """
    base = conform_columns(normalize_headers(raw), keep=("batch_id", "line_no", *keep))
    # Typed values are shorter than their texts, so rows are coerced before they are sorted by grain.
    typed = first_per_grain(coerce_columns(with_grain(base)), per_batch=per_batch).where(F.col("orderdate").isNotNull())
    typed = typed.withColumn("customer_id", customer_key(F.col("customername"), F.col("city"), F.col("country")))
    grain_ok = (
        F.col("_on").isNotNull()
        & F.col("_oln").isNotNull()
        & F.col("_on").between(INT32_MIN, INT32_MAX)
        & F.col("_oln").between(INT32_MIN, INT32_MAX)
    )
    return typed.select(
        "batch_id",
        "line_no",
        *keep,
        *CLEAN_COLUMNS,
        F.when(F.col("_on").isNull() | F.col("_oln").isNull(), F.lit("missing_grain"))
        .when(~grain_ok, F.lit("grain_range"))
        .alias("_grain_issue"),
    )


def clean_sales(raw: DataFrame, per_batch: bool = False) -> DataFrame:
    """The clean sales table: one row per surviving grain, fifteen typed columns.

    Steps, in this order (the order matters): conform the fourteen required
    columns, keep the first line per grain in file order, drop lines whose
    order date is missing or invalid, coerce numbers (junk gives zero), fill
    missing text with UNKNOWN then strip it, and derive ``customer_id``.
    A grain whose first line has a bad date is lost even when a later line is
    valid. The input is not modified.
    """
    return clean_rows(raw, per_batch=per_batch).select(*CLEAN_COLUMNS)
