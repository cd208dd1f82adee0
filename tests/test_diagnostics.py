"""Profiles of raw files, line history and stage copies on a few raw lines, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException

from starloom.plans import diagnostics, etl
from starloom.schemas import RAW_FIELDS

from .test_clean import raw_rows

# Invented order lines for the test; the last but one is sent twice.
BASE = dict(orderlinenumber="1", city="X", country="Spain", productline="Cars", productcode="P1", msrp="5")
LINES = [
    dict(BASE, batch_id=1, line_no=2, ordernumber="1", orderdate="2/30/2023 0:00", status="Shipped",
         quantityordered="1", sales="10", customername="Ann", phone="111"),
    dict(BASE, batch_id=2, line_no=2, ordernumber=" 001", orderdate="1/5/2023 0:00", status="Resolved",
         quantityordered="1", sales="10", customername="Ann", phone="111"),
    dict(BASE, batch_id=2, line_no=3, ordernumber="2", orderdate="1/6/2023 0:00", quantityordered="3.9",
         sales="30.005", country="SPAIN", productcode="P2", productline="Boats", customername="Anna", phone=" 111"),
    *[dict(BASE, batch_id=2, line_no=4, ordernumber="3", orderdate="1/7/2023 0:00", quantityordered="abc", sales="--",
           productcode="P2", customername="Bob")] * 2,
    dict(BASE, batch_id=2, line_no=5, ordernumber="4", orderdate="1/8/2023 0:00", sales="5", customername="Ann", phone="111"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_rows(spark, LINES).coalesce(1)


def got(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_how_values_are_read(spark, raw):
    prepared = spark.createDataFrame([("2022-02-28",)], "orderdate string")
    dates = {r.orderdate: r for r in diagnostics.order_date_parsing(raw, prepared).collect()}
    assert dates["2/30/2023 0:00"].lenient_ts is None and dates["2/30/2023 0:00"].strict_ts is None
    assert dates["1/5/2023 0:00"].lenient_ts == dates["1/5/2023 0:00"].strict_ts == dt.datetime(2023, 1, 5)
    assert dates["2022-02-28"].lenient_ts is not None and dates["2022-02-28"].strict_ts is None
    numbers = {r.raw_text: tuple(r)[1:] for r in diagnostics.measure_coercion(raw).collect()}
    assert numbers["3.9"] == (True, 3, 3.9, D("3.90")) and numbers["--"] == (False, 0, 0.0, D(0))
    assert numbers["30.005"][3] == D("30.01")
    texts = {r.raw_text: (r.lenient, r.strict) for r in diagnostics.text_trim_forms(raw).collect()}
    assert texts[None] == ("UNKNOWN", None) and texts["Ann"] == ("Ann", "Ann")


def test_lines_sent_again(raw):
    assert got(diagnostics.grains_lost_to_bad_dates(raw)) == {(1, 1, 1, 2, "2/30/2023 0:00", 1)}
    assert got(diagnostics.resent_line_changes(raw)) == {(1, 1, 2, 1, 2, True, False)}
    assert got(diagnostics.late_arrival_report(raw)) == {(2023, 1, 4, 4, 361, 359)}
    landed = dt.datetime(2024, 1, 1)
    assert got(diagnostics.order_line_history(raw)) == {
        (1, 1, 1, "Shipped", 1, 10.0, 1, landed, landed), (1, 1, 2, "Resolved", 1, 10.0, 2, landed, None),
        (2, 1, 1, "UNKNOWN", 3, 30.005, 2, landed, None), (3, 1, 1, "UNKNOWN", 0, 0.0, 2, landed, None),
        (4, 1, 1, "UNKNOWN", 0, 5.0, 2, landed, None),
    }


def test_variants(raw):
    assert got(diagnostics.product_attribute_conflicts(raw)) == {("P2", 2, "Boats", 5.0)}
    assert [tuple(r) for r in diagnostics.country_case_variants(raw).collect()] == [("SPAIN", ["SPAIN", "Spain"], 3)]
    assert got(diagnostics.customer_variant_groups(raw)) == {
        ("ANN|X|SPAIN", "ANNA|X|SPAIN", 2), ("ANNA|X|SPAIN", "ANNA|X|SPAIN", 2), ("BOB|X|SPAIN", "BOB|X|SPAIN", 1),
    }


def test_raw_profiles(raw):
    missing = sum(line.get(c) is None for line in LINES for c in RAW_FIELDS)
    assert tuple(diagnostics.raw_eda_summary(raw).first()) == (6, len(RAW_FIELDS), missing, 1, pytest.approx(55.005))
    lines = [(r.productline, r.total_sales) for r in diagnostics.raw_sales_by_productline(raw).collect()]
    assert lines == [("Boats", 30.005), ("Cars", 25.0)]
    assert got(diagnostics.raw_rows_by_country(raw)) == {("Spain", 5), ("SPAIN", 1)}
    profile = {r.column_name: tuple(r)[1:] for r in diagnostics.raw_null_profile(raw).collect()}
    assert profile["phone"] == (6, 2, 0, 2)
    assert got(diagnostics.raw_sales_totals(raw.where("sales <> '--'"))) == {(4, D("55.01"))}
    with pytest.raises(PySparkException, match="not a number"):
        diagnostics.raw_sales_totals(raw).collect()


def test_reconciliation(raw):
    stages = {r.stage: (r.rows, r.total_sales) for r in diagnostics.sales_reconciliation(raw).collect()}
    assert stages == {
        "raw": (6, pytest.approx(55.005)), "clean": (4, 45.01), "loaded": (4, 45.01), "rejected": (0, 0.0), "skipped": (0, 0.0),
    }


def test_stage_copies_survive_a_rerun_and_runs_without_clean_rows(raw, tmp_path):
    spark, root = raw.sparkSession, str(tmp_path)
    first = {("batch-1", "raw", 1), ("batch-1", "transformed", 0)}
    assert got(etl.run_stages(spark, raw.where("batch_id = 1"), root)) == first
    both = first | {("batch-2", "raw", 5), ("batch-2", "transformed", 4)}
    assert got(etl.run_stages(spark, raw, root)) == both
    assert got(etl.run_stages(spark, raw, root)) == both
    counts = {r.tabla: r.filas for r in etl.end_to_end(spark, raw, f"{root}/whole").collect()}
    assert counts == {"dim_fecha": 4, "dim_producto": 2, "dim_cliente": 3, "dim_pais_region": 2, "fact_ventas": 4}
    again = {r.tabla: r.filas for r in etl.end_to_end(spark, raw, f"{root}/whole").collect()}
    assert again == counts


@pytest.mark.parametrize("report", [diagnostics.raw_eda_summary, diagnostics.resent_line_changes])
def test_lines_are_grouped_without_their_texts(spark, report):
    plan = report(raw_rows(spark, LINES))._jdf.queryExecution().optimizedPlan().toString()
    groups = [step for step in plan.splitlines() if "Aggregate" in step]
    assert groups and not any("productline" in step for step in groups)
