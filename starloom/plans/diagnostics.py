"""Profiles and diagnostics of the raw files: what cleaning and loading will do to them.

These jobs read the raw order lines (and, where noted, the staging sales
file) and explain the cleaning rules on the real data: how each date, number
and text is read, which order lines vanish or change, and where the source is
dirty. All are aggregates over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import lenient_timestamp, strict_timestamp
from starloom.functions.numbers import (
    is_plain_number,
    lenient_double,
    lenient_int,
    lenient_long,
    money,
    parse_plain_double,
)
from starloom.functions.text import blank_to_null, fill_and_strip, is_missing, missing_to_null, strip_whitespace
from starloom.operators.clean import clean_rows, with_grain
from starloom.operators.components import connected_components
from starloom.plans.lenient import lenient_step
from starloom.schemas import LENIENT_TEXT_COLUMNS, RAW_FIELDS
from starloom.sources.warehouse import stored

NUMERIC_FIELDS = ("quantityordered", "priceeach", "sales", "msrp")


def _distinct_texts(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct texts (nulls kept) over several columns, as one column ``raw_text``."""
    parts = [df.select(F.col(c).alias("raw_text")) for c in columns]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def order_date_parsing(raw: DataFrame, stg_ventas: DataFrame) -> DataFrame:
    """Each distinct order-date text read by the lenient rules and by the strict rule."""
    texts = (
        raw.select(F.col("orderdate"))
        .unionByName(stg_ventas.select("orderdate"))
        .where(F.col("orderdate").isNotNull())
        .distinct()
    )
    return texts.select(
        "orderdate",
        lenient_timestamp("orderdate").alias("lenient_ts"),
        strict_timestamp("orderdate").alias("strict_ts"),
        (strip_whitespace("orderdate") == F.lit("")).alias("blank"),
    )


def measure_coercion(raw: DataFrame) -> DataFrame:
    """Each distinct numeric text as a plain-number flag, an integer, a double and stored money."""
    texts = _distinct_texts(raw, NUMERIC_FIELDS).where(F.col("raw_text").isNotNull())
    value = lenient_double("raw_text")
    return texts.select(
        "raw_text",
        is_plain_number("raw_text").alias("is_number"),
        lenient_long("raw_text").alias("as_int"),
        value.alias("as_double"),
        money(value, 14, 2).alias("as_money"),
    )


def text_trim_forms(raw: DataFrame) -> DataFrame:
    """Each distinct text of the seven cleaned text fields in both cleaning forms."""
    texts = _distinct_texts(raw, LENIENT_TEXT_COLUMNS)
    return texts.select(
        "raw_text", fill_and_strip("raw_text").alias("lenient"), blank_to_null("raw_text").alias("strict")
    )


def grains_lost_to_bad_dates(raw: DataFrame) -> DataFrame:
    """Order lines dropped because their first raw line has a bad date though a later one is valid."""
    g = with_grain(raw.select("batch_id", "line_no", "ordernumber", "orderlinenumber", "orderdate"))
    g = g.withColumn("_valid", lenient_timestamp("orderdate").isNotNull())
    per = g.groupBy("_on", "_oln").agg(
        F.min(F.struct("batch_id", "line_no", "orderdate", "_valid")).alias("_first"),
        F.count_if("_valid").alias("valid_rows"),
    )
    return per.where(~F.col("_first._valid") & (F.col("valid_rows") > 0)).select(
        F.col("_on").try_cast("int").alias("ordernumber"),
        F.col("_oln").try_cast("int").alias("orderlinenumber"),
        F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("_first.orderdate").alias("first_date_text"),
        F.col("valid_rows").cast("bigint"),
    )


def product_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Product codes that arrive with more than one (line, list price) pair after cleaning."""
    clean = clean_rows(raw)
    pairs = clean.groupBy("productcode").agg(
        F.count_distinct(F.struct("productline", "msrp")).alias("variants"),
        F.min(F.struct("batch_id", "line_no", "productline", "msrp")).alias("_first"),
    )
    return pairs.where("variants > 1").select(
        "productcode",
        "variants",
        F.col("_first.productline").alias("first_productline"),
        F.col("_first.msrp").alias("first_msrp"),
    )


def _text_hashes(columns: tuple[str, ...]) -> dict[str, Column]:
    """128 bits, as two numbers, that tell rows with other texts in ``columns`` apart; null is a value of its own."""
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return {"_h1": F.xxhash64(*values), "_h2": F.xxhash64(F.lit("second"), *values)}


def _changes(*columns: str) -> Column:
    """Whether the group's rows differ in any of these hash ``columns``.

    A minimum and a maximum are combined on each task before the shuffle,
    which a count of distinct values is not.
    """
    return reduce(lambda a, b: a | b, [F.min(c) != F.max(c) for c in columns])


def resent_line_changes(raw: DataFrame) -> DataFrame:
    """Order lines re-sent in two or more files with different text in any field.

    Texts are compared by their hashes, so no text is sorted or shuffled.
    """
    texts = raw.withColumns({"_status": strip_whitespace("status"), "_quantity": strip_whitespace("quantityordered")})
    g = with_grain(texts).select("_on", "_oln", "batch_id", *[
        h.alias(f"{name}{k}")
        for name, columns in (("text", RAW_FIELDS), ("status", ("_status",)), ("quantity", ("_quantity",)))
        for k, h in _text_hashes(columns).items()
    ])
    per = g.groupBy("_on", "_oln").agg(
        F.size(F.collect_set("batch_id")).cast("bigint").alias("files"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        _changes("text_h1", "text_h2").alias("_texts"),
        _changes("status_h1", "status_h2").alias("status_changed"),
        _changes("quantity_h1", "quantity_h2").alias("quantity_changed"),
    )
    return per.where((F.col("files") >= 2) & F.col("_texts")).select(
        F.col("_on").try_cast("int").alias("ordernumber"),
        F.col("_oln").try_cast("int").alias("orderlinenumber"),
        "files",
        "first_batch_id",
        "last_batch_id",
        "status_changed",
        "quantity_changed",
    )


def order_line_history(raw: DataFrame) -> DataFrame:
    """Dated versions of each order line's status, quantity and amount across re-sent files.

    Rows follow each other by file and line. A row starts a version when one
    of its three cleaned values differs from the row before; the version holds
    until the next one starts. Rows with a bad date count too, rows without a
    32-bit order and line number don't.
    """
    lines = with_grain(
        raw.select("batch_id", "line_no", "landed_at", "ordernumber", "orderlinenumber", "status", "quantityordered", "sales")
    ).select(
        F.col("_on").try_cast("int").alias("ordernumber"),
        F.col("_oln").try_cast("int").alias("orderlinenumber"),
        "batch_id",
        "line_no",
        F.col("landed_at").cast("timestamp_ntz").alias("valid_from"),
        F.struct(
            fill_and_strip("status").alias("status"),
            lenient_int("quantityordered").alias("quantityordered"),
            lenient_double("sales").alias("sales"),
        ).alias("now"),
    ).where(F.col("ordernumber").isNotNull() & F.col("orderlinenumber").isNotNull())
    line = Window.partitionBy("ordernumber", "orderlinenumber").orderBy("batch_id", "line_no")
    starts = lines.withColumn("before", F.lag("now").over(line)).where(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select(
        "ordernumber", "orderlinenumber", F.row_number().over(line).alias("version"), "now.*", "batch_id", "valid_from",
        F.lead("valid_from").over(line).alias("valid_to"),
    )


def country_case_variants(raw: DataFrame) -> DataFrame:
    """Cleaned country texts that differ only by case, grouped by their upper-cased form."""
    clean = clean_rows(raw)
    per = clean.groupBy(F.upper("country").alias("country_upper")).agg(
        F.sort_array(F.collect_set("country")).alias("variants"), F.count(F.lit(1)).alias("rows")
    )
    return per.where(F.size("variants") >= 2)


# -- raw profiles ----------------------------------------------------------------


def raw_eda_summary(raw: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells, duplicate rows and the sales sum of the raw fields.

    Duplicates compare the fields as written with every missing cell equal:
    the rows are grouped by a hash of their fields (missing as null), so a task
    holds a few numbers per distinct row and not its 25 texts.
    """
    normalized = raw.select(*[missing_to_null(c).alias(c) for c in RAW_FIELDS])
    missing_cells = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in RAW_FIELDS])
    rows = normalized.select(
        *[h.alias(k) for k, h in _text_hashes(RAW_FIELDS).items()],
        missing_cells.alias("_missing"), lenient_double("sales").alias("_sales"),
    )
    groups = rows.groupBy("_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_missing").alias("_missing"), F.max("_sales").alias("_sales")
    )
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(RAW_FIELDS)).alias("columns"),
        F.coalesce(F.sum(F.col("_missing") * F.col("_n")), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.col("_sales") * F.col("_n")), F.lit(0.0)).alias("sales_sum"),
    )


def raw_sales_by_productline(raw: DataFrame) -> DataFrame:
    """Raw sales per product line as written (missing lines form one null group), largest first."""
    out = raw.groupBy(missing_to_null("productline").alias("productline")).agg(
        F.coalesce(F.sum(lenient_double("sales")), F.lit(0.0)).alias("total_sales")
    )
    return out.orderBy(F.desc("total_sales"))


def raw_sales_totals(raw: DataFrame) -> DataFrame:
    """Rows and total sales read as plain text; any non-numeric sales text fails the job.

    A null or empty sales counts 0; other text must be a decimal number
    (surrounding whitespace allowed). The sum is exact, shown to two decimals.
    """
    text = strip_whitespace("sales")
    empty = F.col("sales").isNull() | (F.col("sales") == "")
    bad = ~empty & ~F.coalesce(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.lit(False))
    value = F.when(empty, F.lit(0)).when(
        bad, F.raise_error(F.concat(F.lit("sales is not a number: "), F.col("sales")))
    ).otherwise(text.cast("decimal(38,6)"))
    return raw.agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(24,2)").alias("total_sales"),
    )


def raw_rows_by_country(raw: DataFrame) -> DataFrame:
    """Raw rows per country exactly as written; null or empty counts as UNKNOWN."""
    c = F.col("country")
    key = F.when(c.isNull() | (c == ""), F.lit("UNKNOWN")).otherwise(c)
    return raw.groupBy(key.alias("country")).agg(F.count(F.lit(1)).alias("rows"))


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per raw field: rows, missing cells, blank-after-trim cells and distinct non-missing texts."""
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in RAW_FIELDS])
        ).alias("x")
    ).select("x.column_name", "x.v")
    miss = is_missing("v")
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(miss).alias("null_cells"),
        F.count_if(~miss & (strip_whitespace("v") == "")).alias("blank_after_trim"),
        F.count_distinct(F.when(~miss, F.col("v"))).alias("distinct_values"),
    )


def sales_reconciliation(raw: DataFrame) -> DataFrame:
    """Rows and sales at each stage: raw, clean, loaded, rejected and skipped."""
    step = lenient_step(raw)
    clean = step.clean.select("batch_id", "ordernumber", "orderlinenumber", money("sales", 14, 2).alias("s"))
    rejected_ids = step.violations.select("batch_id").distinct()
    rejected = clean.join(rejected_ids, "batch_id", "left_semi")
    accepted = clean.join(rejected_ids, "batch_id", "left_anti")
    loaded = step.new.fact_ventas.select("ordernumber", "orderlinenumber", "batch_id", F.col("sales").alias("s"))
    skipped = accepted.join(loaded, ["ordernumber", "orderlinenumber", "batch_id"], "left_anti")

    def stage(name: str, df: DataFrame, col: Column) -> DataFrame:
        return df.agg(
            F.lit(name).alias("stage"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(col), F.lit(0)).cast("double").alias("total_sales"),
        )

    parts = [
        stage("raw", raw, lenient_double("sales")),
        stage("clean", clean, F.col("s")),
        stage("loaded", loaded, F.col("s")),
        stage("rejected", rejected, F.col("s")),
        stage("skipped", skipped, F.col("s")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def late_arrival_report(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per order month: lines, late lines, the largest and the lower-median landing lag in days.

    The median is exact and scalable: lags are whole days, so each month is
    reduced to a histogram of lag values, and a running count over that small
    histogram finds the middle value.
    """
    lines = raw.select("batch_id", "line_no", "orderdate", "landed_at").dropDuplicates(["batch_id", "line_no"])
    ts = lenient_timestamp("orderdate")
    micros = F.expr("timestampdiff(MICROSECOND, _ts, _landed)")
    dated = lines.select(ts.alias("_ts"), F.col("landed_at").cast("timestamp_ntz").alias("_landed")).where(
        F.col("_ts").isNotNull()
    )
    lag = dated.select(
        F.year("_ts").alias("anio"),
        F.month("_ts").alias("mes"),
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("lag"),
    )
    hist = lag.groupBy("anio", "mes", "lag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("anio", "mes").orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("anio", "mes")
    h = hist.select(
        "*", F.sum("n").over(w).alias("_cum"), F.sum("n").over(total).alias("_total")
    )
    median = (
        h.where(F.col("_cum") * 2 >= F.col("_total"))
        .groupBy("anio", "mes")
        .agg(F.min("lag").alias("median_lag_days"))
    )
    stats = hist.groupBy("anio", "mes").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("lag") > late_days, F.col("n"))), F.lit(0)).cast("bigint").alias("late_lines"),
        F.max("lag").alias("max_lag_days"),
    )
    return stats.join(median, ["anio", "mes"]).select(
        F.col("anio").cast("int"), F.col("mes").cast("int"), "lines", "late_lines",
        F.col("max_lag_days").cast("int"), F.col("median_lag_days").cast("int"),
    )


def customer_variant_groups(raw: DataFrame) -> DataFrame:
    """Customer keys linked by a shared phone, directly or through a chain (connected components).

    Every customer of a phone is linked to the smallest customer key of that
    phone, which keeps the edge list as long as the customer-phone list.
    """
    clean = clean_rows(raw, keep=("phone",))
    phone = strip_whitespace(missing_to_null("phone"))
    pairs = stored(clean.select("customer_id", phone.alias("phone")).distinct(), "customer-phones")
    owned = pairs.where(F.col("phone") != "")
    first = owned.groupBy("phone").agg(F.min("customer_id").alias("_first"))
    groups = connected_components(owned.join(first, "phone"), "customer_id", "_first")
    labels = (
        pairs.select("customer_id").distinct()
        .join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
