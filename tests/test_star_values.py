"""Dimension rows of the star, worked out by hand from a few made-up order lines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starloom.operators import star

LINES = [
    # batch, line, order date, product, line of products, list price, customer, name, city, country
    (2, 1, "2004-02-29", "S10", "Trains", 9.0, "ACME_OSLO", "ACME", "OSLO", "NORWAY"),
    (1, 7, "2004-02-29", "S10", "Planes", 10.005, "ACME_OSLO", "Acme", "Oslo", "Norway"),
    (1, 9, "2005-12-31", "S12", "Ships", 3.0, "BOLT_PARIS", "Bolt", "Paris", "Norway"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        LINES,
        "batch_id long, line_no long, orderdate string, productcode string, productline string, msrp double, "
        "customer_id string, customername string, city string, country string",
    )


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_date_rows(spark):
    days = [date(2004, 2, 29), date(2005, 12, 31), date(2007, 1, 1)]
    rows = star.dim_date_rows(spark.createDataFrame([(d,) for d in days], "fecha date"))
    assert found(rows, "*") == [
        (20040229, days[0], 2004, 1, 2, "February", 29, 7, "Sunday"),
        (20051231, days[1], 2005, 4, 12, "December", 31, 6, "Saturday"),
        (20070101, days[2], 2007, 1, 1, "January", 1, 1, "Monday"),
    ]


def test_each_date_comes_from_the_first_load_that_has_it(lines):
    assert found(star.date_candidates(lines), "fecha", "batch_id") == [(date(2004, 2, 29), 1), (date(2005, 12, 31), 1)]


def test_products_keep_their_first_line_and_price(lines):
    assert found(star.product_candidates(lines), "productcode", "productline", "msrp") == [
        ("S10", "Planes", Decimal("10.01")), ("S12", "Ships", Decimal("3.00")),
    ]


def test_customers_keep_their_first_spelling(lines):
    assert found(star.customer_candidates(lines), "cliente_id", "nombre", "ciudad", "pais") == [
        ("ACME_OSLO", "Acme", "Oslo", "Norway"), ("BOLT_PARIS", "Bolt", "Paris", "Norway"),
    ]


def test_countries_differ_by_case_and_have_placeholders(lines):
    got = found(
        star.country_candidates(lines), "country_normalized", "capital", "region", "subregion", "currency",
        "country_code2", "country_code3", "batch_id",
    )
    unknown = ("UNKNOWN",) * 4 + ("UN", "UNK")
    assert got == [("NORWAY", *unknown, 2), ("Norway", *unknown, 1)]
