"""Lenient star reports against independent reference SQL."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans import lenient_sql

from .helpers import duck, rows, same_bag


@pytest.mark.parametrize(
    "name, sql",
    [
        ("productline_report", lenient_sql.PRODUCTLINE_REPORT_SQL),
        ("sales_kpis", lenient_sql.SALES_KPIS_SQL),
        ("monthly_sales", lenient_sql.MONTHLY_SALES_SQL),
        ("dim_product", lenient_sql.DIM_PRODUCT_SQL),
    ],
)
def test_report_matches_sql(spark, small, name, sql):
    got = rows(getattr(jobs, name)(spark, small))
    expected = duck(sql, small, ["ventas_raw"])
    assert same_bag(got, expected)


def test_flagship_order_and_total(spark, small):
    out = rows(jobs.productline_report(spark, small))
    totals = [r[2] for r in out]
    assert totals == sorted(totals, reverse=True)
    kpis = rows(jobs.sales_kpis(spark, small))[0]
    assert sum(totals) == kpis[0]
