"""Star reports and integrity checks on a small star whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from starloom.operators.checks import check_foreign_keys, star_integrity_report
from starloom.operators.star import Star
from starloom.plans import reports
from starloom.schemas import STAR_SCHEMAS
from starloom.sources.warehouse import stored


def star_of(spark, **tables) -> Star:
    """A star from tuples; missing trailing columns are null, and nulls are allowed everywhere."""
    frames = {}
    for name, schema in STAR_SCHEMAS.items():
        loose = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
        data = [row + (None,) * (len(loose) - len(row)) for row in tables.get(name, [])]
        frames[name] = spark.createDataFrame(data, loose).coalesce(1)
    return Star(**frames)


def fact(order, line, day, product, customer, country, quantity, sales, status, size):
    amount = None if sales is None else D(sales)
    return (order * 10 + line, order, line, day, product, customer, country, quantity, None, amount, status, size)


@pytest.fixture(scope="module")
def star(spark):
    # Invented sales for the test.
    return star_of(
        spark,
        dim_producto=[(1, "P1", "Cars"), (2, "P2", "Boats"), (3, "UNKNOWN", "Cars")],
        dim_pais_region=[(1, "Spain"), (2, "SPAIN")],
        fact_ventas=[
            fact(1, 1, 20230101, 1, "A", 1, 2, "10.00", "Shipped", "Small"),
            fact(1, 2, 20230101, 2, "A", 1, 1, "20.00", "Shipped", "Medium"),
            fact(2, 1, 20230210, 1, "B", 2, 3, "56.00", "Resolved", "Small"),
            fact(3, 1, 20240105, 1, "A", 1, -1, "-5.00", "Cancelled", "Small"),
            fact(3, 2, 20240105, 3, "A", 1, 1, None, "Shipped", "UNKNOWN"),
            fact(4, 1, 20231231, 2, "C", 1, 4, "40.00", "Shipped", "Large"),
            fact(5, 1, 20221231, 2, "C", 1, 1, "1.00", "Shipped", "Large"),
        ],
    )


def got(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_totals_and_period_bounds(star):
    assert [tuple(r) for r in reports.productline_report(star).collect()] == [("Boats", 3, D(61)), ("Cars", 4, D(61))]
    assert got(reports.sales_kpis(star)) == {(D(122), 5, 7, 24.4)}
    assert got(reports.filtered_sales_kpis(star)) == {(D(126), 3, 4, 42.0)}
    assert got(reports.rank_lines_by_sales(star, n=1)) == {("Boats", D(61), 1), ("Cars", D(61), 1)}


def test_months(star):
    assert [tuple(r) for r in reports.monthly_sales(star).collect()] == [
        (2022, 12, D(1), 1, 1), (2023, 1, D(30), 2, 1), (2023, 2, D(56), 1, 1), (2023, 12, D(40), 1, 1), (2024, 1, D(-5), 2, 1),
    ]
    growth = {(r.anio, r.mes): (r.prior_year_sales, r.growth) for r in reports.monthly_sales_yoy(star).collect()}
    assert growth[(2023, 12)] == (D(1), 39.0) and growth[(2023, 1)] == (None, None)
    assert growth[(2024, 1)] == (D(30), pytest.approx(-35 / 30))
    assert {r.customers_est for r in reports.approx_distinct_customers_by_month(star).collect()} == {1}


def test_countries_keep_their_exact_text(star):
    assert got(reports.sales_by_country(star)) == {("Spain", D(66), 6, 4), ("SPAIN", D(56), 1, 1)}
    assert got(reports.country_month_rollup(star)) == {
        ("month", "Spain", 2022, 12, D(1), 1), ("month", "Spain", 2023, 1, D(30), 2), ("month", "Spain", 2023, 12, D(40), 1),
        ("month", "Spain", 2024, 1, D(-5), 2), ("month", "SPAIN", 2023, 2, D(56), 1),
        ("country", "Spain", None, None, D(66), 6), ("country", "SPAIN", None, None, D(56), 1),
        ("total", None, None, None, D(122), 7),
    }
    assert got(reports.customer_sales_ranking(star, k=1)) == {("Spain", "C", D(41), 1), ("SPAIN", "B", D(56), 1)}


def test_shares(star):
    assert got(reports.dealsize_distribution(star)) == {
        ("Small", 3, D(61)), ("Medium", 1, D(20)), ("UNKNOWN", 1, D(0)), ("Large", 2, D(41)),
    }
    shares = {r.status: tuple(r)[1:] for r in reports.status_share(star).collect()}
    assert shares["Shipped"] == (5, D(71), pytest.approx(5 / 7), pytest.approx(71 / 122))


def test_customers_and_orders(star):
    day = dt.date
    assert got(reports.customer_order_history(star)) == {
        ("A", day(2023, 1, 1), day(2024, 1, 5), 2, 4, D(25)), ("B", day(2023, 2, 10), day(2023, 2, 10), 1, 1, D(56)),
        ("C", day(2022, 12, 31), day(2023, 12, 31), 2, 2, D(41)),
    }
    orders = {r.ordernumber: tuple(r)[1:] for r in reports.order_summary(star).collect()}
    assert orders[3] == (day(2024, 1, 5), 2, 0, D(-5), 1, ["Cancelled", "Shipped"])
    assert got(reports.customer_retention(star)) == {
        (2022, 12, 0, 1, 1, 1.0, D(1)), (2022, 12, 12, 1, 1, 1.0, D(40)), (2023, 1, 0, 1, 1, 1.0, D(30)),
        (2023, 1, 12, 1, 1, 1.0, D(-5)), (2023, 2, 0, 1, 1, 1.0, D(56)),
    }


def test_products(star):
    months = got(reports.product_monthly_sales(star))
    assert len(months) == 7 and ("UNKNOWN", 2024, 1, "Cars", 1, D(0), 1) in months
    assert got(reports.products_bought_together(star)) == {("P1", "P2", 1, 3, 3, 5 / 9)}
    assert got(reports.top_products(star, share=0.3)) == {("P1", 3), ("P2", 3)}
    quantiles = {r.productline: tuple(r)[1:] for r in reports.approx_sales_quantiles(star).collect()}
    assert quantiles["Boats"] == (3, 1.0, 20.0, 40.0, 40.0, 40.0)


def test_reports_of_an_empty_star(spark):
    empty = star_of(spark)
    assert got(reports.sales_kpis(empty)) == {(D(0), 0, 0, None)}
    assert got(reports.customer_retention(empty)) == got(reports.products_bought_together(empty)) == set()


def test_integrity_report_counts_each_broken_rule(spark):
    # Each table of this invented star breaks one rule.
    day = dt.date(2023, 1, 1)
    broken = star_of(
        spark,
        dim_fecha=[(20230101, day, 2023, 1, 13, "January", 1, 7, "Sunday")],
        dim_producto=[(1, "P1"), (2, "P1")],
        dim_cliente=[("A", None)],
        dim_pais_region=[(1, "Spain", None, None, None, None, "ESP", "ESP")],
        fact_ventas=[fact(1, 1, 20230102, 1, "A", 1, 1, "1.00", "Shipped", "Small")],
    )
    found = {(r.tabla, r.check) for r in star_integrity_report(broken).collect() if r.violations == 1}
    assert found == {
        ("dim_fecha", "range"), ("dim_producto", "unique"), ("dim_cliente", "not_null"), ("dim_pais_region", "bounds"),
        ("fact_ventas", "foreign_key"),
    }


def test_facts_meet_only_absent_keys(spark):
    # In this invented star one fact has no product and another no customer key.
    day = dt.date(2023, 1, 1)
    star = star_of(
        spark,
        dim_fecha=[(20230101, day, 2023, 1, 1, "January", 1, 7, "Sunday")],
        dim_producto=[(1, "P1")],
        dim_cliente=[("A", "A")],
        dim_pais_region=[(1, "Spain", None, None, None, None, "ES", "ESP")],
        fact_ventas=[fact(n, 1, 20230101, p, c, 1, 1, "1.00", "Shipped", "Small") for n, p, c in ((1, 1, "A"), (2, 2, "A"), (3, 1, None))],
    )
    tables = {name: stored(table, f"keys-{name}") for name, table in star.tables().items()}
    found = check_foreign_keys(Star(**tables))
    assert found.first().violations == 2
    dimensions = {file for name, table in tables.items() if name != "fact_ventas" for file in table.inputFiles()}
    assert not dimensions & set(found.inputFiles())
