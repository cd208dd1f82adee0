"""Cleaning rules on small hand-built raw lines (odd rows included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from starloom.functions.dates import lenient_timestamp
from starloom.functions.numbers import grain_number, lenient_double, wide_integer
from starloom.operators.clean import clean_rows, clean_sales, dedup_keep_first
from starloom.schemas import RAW_FIELDS

COLS = ("batch_id", "line_no", "source_file", "landed_at") + RAW_FIELDS


def raw_rows(spark, rows):
    """Raw lines from dicts; absent fields are null."""
    landed = dt.datetime(2024, 1, 1)
    data = [tuple(r.get(c, landed if c == "landed_at" else None) for c in COLS) for r in rows]
    schema = "batch_id bigint, line_no bigint, source_file string, landed_at timestamp_ntz, " + ", ".join(
        f"{c} string" for c in RAW_FIELDS
    )
    return spark.createDataFrame(data, schema)


def test_clean_sales_rules(spark):
    # Invented order lines for the test.
    rows = [
        dict(batch_id=1, line_no=2, ordernumber="1", orderlinenumber="1", orderdate="2/23/2003 0:00",
             quantityordered="2", priceeach="10.00", sales="20.00", status="Shipped", productline="Cars",
             msrp="12", productcode="P1", customername="Acme", city="Málaga", country="Spain"),
        dict(batch_id=1, line_no=3, ordernumber="001", orderlinenumber="1", orderdate="2/23/2003 0:00",
             quantityordered="9", sales="90.00", productcode="P1"),
        dict(batch_id=1, line_no=4, ordernumber="1", orderlinenumber="2", orderdate=" 2/23/2003 13:30\t",
             quantityordered="3.9", priceeach="abc", sales="30.005", status=" Shipped ", productline="Boats",
             msrp="15", productcode="P1", customername="ACME", city="málaga", country="SPAIN"),
        dict(batch_id=1, line_no=5, ordernumber="2", orderlinenumber="1", orderdate="not a date", sales="5"),
        dict(batch_id=2, line_no=2, ordernumber="2", orderlinenumber="1", orderdate="5/7/2003 0:00", sales="5"),
        dict(batch_id=2, line_no=3, ordernumber="3", orderlinenumber="1", orderdate="2004-12-31",
             quantityordered="x", priceeach="7.50", sales="NA", customername="Gamma, Inc.", city=" ", country="NA"),
        dict(batch_id=2, line_no=4, ordernumber="4", orderlinenumber="1", orderdate="2/30/2023 0:00", sales="1"),
        dict(batch_id=2, line_no=5, ordernumber="5 ", orderlinenumber="1", orderdate="2024-02-29 10:11:12",
             quantityordered="-2.7", sales="-8"),
    ]
    out = {(r.ordernumber, r.orderlinenumber): r for r in clean_sales(raw_rows(spark, rows)).collect()}
    assert set(out) == {(1, 1), (1, 2), (3, 1), (5, 1)}  # order 2 is lost: its first line has a bad date
    a = out[(1, 1)]
    assert (a.quantityordered, a.sales, a.customer_id) == (2, 20.0, "ACME|MÁLAGA|SPAIN")
    b = out[(1, 2)]
    assert (b.quantityordered, b.priceeach, b.sales, b.status) == (3, 0.0, 30.005, "Shipped")
    assert b.orderdate == dt.datetime(2003, 2, 23, 13, 30)
    c = out[(3, 1)]
    assert (c.quantityordered, c.sales, c.city, c.country, c.dealsize) == (0, 0.0, "", "UNKNOWN", "UNKNOWN")
    assert c.customer_id == "GAMMA, INC.||UNKNOWN"
    assert out[(5, 1)].quantityordered == -2


def test_dedup_keeps_first_line_in_file_order(spark):
    # Invented order lines for the test.
    rows = [
        dict(batch_id=2, line_no=2, ordernumber="7", orderlinenumber="1"),
        dict(batch_id=1, line_no=9, ordernumber=" 007", orderlinenumber="1"),
        dict(batch_id=1, line_no=3, ordernumber=None, orderlinenumber=None),
        dict(batch_id=1, line_no=4, ordernumber="NA", orderlinenumber=""),
    ]
    got = {tuple(r) for r in dedup_keep_first(raw_rows(spark, rows)).collect()}
    assert got == {(7, 1, 1, 9), (None, None, 1, 3)}


def test_each_order_date_is_read_once(spark):
    raw = spark.range(3).select(F.col("id").alias("batch_id"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("orderdate"))
    plan = clean_rows(raw, per_batch=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_make_timestamp_ntz") == 1


def test_dates_and_numbers_with_and_without_whitespace(spark):
    # Made-up texts; each is read alone and between white space.
    dates = {
        "2/29/2024 7:05": "2024-02-29 07:05:00", "2/29/2023 7:05": None, "12/31/2023": "2023-12-31 00:00:00",
        "2023-1-5": "2023-01-05 00:00:00", "2023-1-5 1:02:60": "2023-01-05 01:03:00", "13/1/2023 1:00": None, "NA": None,
    }
    numbers = {"+1.50": 1.5, ".5": 0.5, "1e5": 0.0, "NaN": 0.0, "7.": 7.0}
    pads = ("", " ", "\t", "\u00a0")
    for texts, read in ((dates, lambda c: lenient_timestamp(c).cast("string")), (numbers, lenient_double)):
        rows = [(a + t + b, want) for t, want in texts.items() for a in pads for b in pads]
        df = spark.createDataFrame(rows, f"t string, want {'string' if texts is dates else 'double'}")
        assert df.select("t", "want", read("t").alias("got")).where("NOT (want <=> got)").collect() == []


def test_grains_of_64_bits_and_more(spark):
    # Made-up order numbers around the largest 64-bit one.
    texts = {
        "007": (7, None), "-7": (-7, None), "9223372036854775807": (2**63 - 1, None), "9223372036854775808": (-(2**63), "9223372036854775808"),
        " +00000000000000000000012 ": (12, None), "1.0": (None, None),
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", grain_number("t"), wide_integer("t"))
    assert {r[0]: (r[1], r[2]) for r in df.collect()} == texts
