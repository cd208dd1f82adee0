"""Strict checks and reports against values worked out by hand. All customers, countries and sales are made up for the test."""

from __future__ import annotations

from starloom.plans import staged
from starloom.schemas import STG_CLIENTES_FIELDS, STG_REGIONES_FIELDS, STG_VENTAS_FIELDS

from .helpers import rows
from .test_staged import frame


def sale(delivery, line, order, **other):
    base = dict(orderlinenumber="1", orderdate="2/23/2003 0:00", productcode="P1", productline="Cars", msrp="9", sales="1")
    return base | dict(delivery_id=delivery, line_no=line, ordernumber=str(order)) | other


def country(revision, line, name, **other):
    return dict(revision=revision, line_no=line, country_normalized=name, region="Europe") | other


def countries(spark):
    return frame(spark, "revision", STG_REGIONES_FIELDS, [
        country(1, 2, "Spain", subregion="South", capital="Old"), country(1, 3, "Norway", subregion="North"), country(1, 4, " "),
        country(2, 2, "Spain"), country(2, 3, " Spain "),
        country(3, 2, "Spain", subregion="South"), country(3, 3, "Chad", region="Africa"),
        country(4, 2, "Spain", country_code2="ESP"),
    ])


def test_country_revisions(spark):
    regiones = countries(spark)
    assert set(rows(staged.region_revision_outcomes(regiones))) == {
        (1, True, 2, 0, 1), (2, False, 0, 0, 0), (3, True, 1, 1, 0), (4, False, 0, 0, 0),
    }
    dimension = staged.country_dimension(staged.country_log(regiones)).select("country_normalized", "capital", "region", "subregion")
    assert set(rows(dimension)) == {
        ("Spain", None, "Europe", "South"), ("Norway", None, "Europe", "North"), ("Chad", None, "Africa", None),
        ("UNKNOWN", None, None, None),
    }


def test_reports_of_the_strict_star(spark):
    ventas = frame(spark, "delivery_id", STG_VENTAS_FIELDS, [
        sale(1, 2, 1, country_normalized="Spain", sales="10"),
        sale(1, 3, 2, country_normalized="Atlantis", sales="", productcode="P2", productline=""),
        sale(1, 4, 3, country_normalized=" ", productcode=" ", orderdate="11/1/2004 0:00"),
        sale(2, 2, 4, country_normalized="Norway", sales="5.5"),
        sale(2, 3, 5, country_normalized="Atlantis ", sales="-1"),
    ])
    star = staged.staged_star(ventas, frame(spark, "delivery_id", STG_CLIENTES_FIELDS, []), countries(spark)).star
    totals = [(r[0], r[1], str(r[2])) for r in staged.productline_totals(star).collect()]
    assert totals == [("Cars", 3, "14.50"), (None, 1, "0.00")]
    regions = {(r[0], r[1], r[2], str(r[3]), r[4]) for r in staged.sales_by_region(star).collect()}
    assert regions == {("Europe", "South", 1, "10.00", 1), ("Europe", "North", 1, "5.50", 1), (None, None, 2, "-1.00", 1)}
    assert set(rows(staged.unmatched_countries(ventas, countries(spark)))) == {("Atlantis", 2, 2), (None, 1, 1)}
    dates = {r.fecha_key: (r.anio, r.trimestre, r.mes, r.nombre_mes, r.dia, r.dia_semana_num, r.nombre_dia_semana) for r in star.dim_fecha.collect()}
    assert dates == {
        20030223: (2003, 1, 2, "February", 23, 7, "Sunday"), 20041101: (2004, 4, 11, "November", 1, 1, "Monday"),
    }


def test_each_delivery_check(spark):
    clientes = frame(spark, "delivery_id", STG_CLIENTES_FIELDS, [
        dict(delivery_id=1, line_no=2, cliente_id="x1", nombre="A"),
        dict(delivery_id=2, line_no=2, cliente_id="5", nombre="A"), dict(delivery_id=2, line_no=3, cliente_id=" 05", nombre="B"),
        dict(delivery_id=9, line_no=2, cliente_id="5", nombre="A"), dict(delivery_id=9, line_no=3, cliente_id="", nombre="B"),
    ])
    ventas = frame(spark, "delivery_id", STG_VENTAS_FIELDS, [
        sale(3, 2, 1, msrp="1"), sale(3, 3, 2, msrp="2"),
        sale(4, 2, 1, orderdate="2003-02-23"),
        sale(5, 2, 1, sales="1,5"),
        sale(6, 2, 1, quantityordered="2147483648"),
        sale(7, 2, 1, cliente_id="2147483648"),
        # Not loadable for lack of a product or grain, so their numbers are not checked; equal prices may differ as text.
        sale(8, 2, 1, sales="1,5", productcode=""), sale(8, 3, "", sales="x"), sale(8, 4, 3, msrp="9.0"), sale(8, 5, 4, msrp="9.00"),
    ])
    outcome = staged.delivery_checks(ventas, clientes)
    assert set(rows(outcome.checks)) == {
        (1, "id_not_integer"), (2, "id_repeated"), (3, "product_conflict"), (4, "bad_date"), (5, "bad_number"), (6, "bad_number"),
        (7, "id_not_integer"),
    }
    assert {r[0] for r in outcome.accepted.collect()} == {8, 9}
    assert rows(staged.customer_id_collisions(clientes)) == [(2, "5", [" 05", "5"], 2)]
