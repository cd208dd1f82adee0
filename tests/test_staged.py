"""Strict loader on a small hand-built delivery set."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.plans import staged
from starloom.schemas import STG_CLIENTES_FIELDS, STG_REGIONES_FIELDS, STG_VENTAS_FIELDS
from starloom.sources.warehouse import new_work_dir

from .helpers import rows, same_bag


def frame(spark, key, fields, rows):
    data = [tuple(r.get(c) for c in (key, "line_no") + fields) for r in rows]
    schema = f"{key} bigint, line_no bigint, " + ", ".join(f"{c} string" for c in fields)
    return spark.createDataFrame(data, schema)


def test_strict_load_golden(spark):
    # Invented customers, countries and sales for the test.
    clientes = frame(spark, "delivery_id", STG_CLIENTES_FIELDS, [
        dict(delivery_id=1, line_no=2, cliente_id="7", nombre="Old", ciudad="Madrid", pais="Spain"),
        dict(delivery_id=2, line_no=2, cliente_id="007", nombre=" Acme ", ciudad="", pais="Spain"),
        dict(delivery_id=2, line_no=3, cliente_id="8", nombre="Beta", ciudad="Lyon", pais="France"),
        dict(delivery_id=2, line_no=4, cliente_id="", nombre="Nobody", ciudad="X", pais="Y"),
        dict(delivery_id=3, line_no=2, cliente_id="9", nombre="", ciudad="Rome", pais="Italy"),
    ])
    regiones = frame(spark, "revision", STG_REGIONES_FIELDS, [
        dict(revision=1, line_no=2, country_normalized="Spain", capital="Madrid", region="Europe",
             subregion="Southern Europe", currency="EUR", country_code2="ES", country_code3="ESP"),
        dict(revision=1, line_no=3, country_normalized=" ", capital="X"),
    ])
    base = dict(orderdate="2/23/2003 0:00", productcode="P1", productline="Cars", msrp="12")
    ventas = frame(spark, "delivery_id", STG_VENTAS_FIELDS, [
        dict(delivery_id=2, line_no=2, ordernumber="10", orderlinenumber="1", sales="20.005",
             country_normalized="Spain", cliente_id="7", **base),
        dict(delivery_id=2, line_no=3, ordernumber="10", orderlinenumber="1", sales="99",
             country_normalized="Spain", cliente_id="7", **base),
        dict(delivery_id=2, line_no=4, ordernumber="11", orderlinenumber="1", sales="",
             country_normalized="Atlantis", cliente_id="", **{**base, "orderdate": "5/7/2003 0:00"}),
        dict(delivery_id=2, line_no=5, ordernumber="12", orderlinenumber="1", sales="5",
             country_normalized="Spain", cliente_id="8", orderdate="6/1/2003 0:00"),
        dict(delivery_id=2, line_no=6, ordernumber="13", orderlinenumber="1", sales="5",
             country_normalized="Spain", cliente_id="8", productcode="P2", productline="Boats", msrp="15"),
        dict(delivery_id=3, line_no=2, ordernumber="14", orderlinenumber="1", sales="1",
             cliente_id="9", **base),
        dict(delivery_id=4, line_no=2, ordernumber="15", orderlinenumber="1", sales="1",
             cliente_id="9", **base),
    ])
    out = staged.staged_star(ventas, clientes, regiones)
    checks = {(r.delivery_id, r.check) for r in out.outcome.checks.collect()}
    assert checks == {(3, "name_missing"), (4, "unknown_customer")}
    counts = {r.tabla: r.filas for r in out.star.row_counts().collect()}
    assert counts == {"dim_fecha": 3, "dim_producto": 2, "dim_cliente": 3, "dim_pais_region": 2, "fact_ventas": 2}
    customers = {r.cliente_id: tuple(r)[1:] for r in out.star.dim_cliente.collect()}
    assert customers["7"] == ("Acme", None, "Spain")
    facts = {r.ordernumber: r for r in staged.staged_fact_rows(out.star).collect()}
    assert str(facts[10].sales) == "20.01"
    assert (facts[11].sales, facts[11].country_normalized, facts[11].cliente_id) == (None, "UNKNOWN", "-1")
    summary = {r.delivery_id: r for r in staged.delivery_summary(out).collect()}
    assert (summary[2].facts_new, summary[2].facts_skipped, summary[2].customers_updated) == (2, 1, 1)
    assert not summary[3].accepted and not summary[4].accepted
    changes = {(r.cliente_id, r.delivery_id): r for r in staged.customer_attribute_changes(out).collect()}
    assert set(changes) == {("7", 2)}
    assert changes[("7", 2)].old_ciudad == "Madrid" and changes[("7", 2)].new_ciudad is None


def test_long_name_without_an_id_fails_the_delivery(spark):
    # Invented customer for the test.
    clientes = frame(spark, "delivery_id", STG_CLIENTES_FIELDS, [dict(delivery_id=1, line_no=2, cliente_id=" ", nombre="x" * 201)])
    ventas = frame(spark, "delivery_id", STG_VENTAS_FIELDS, [])
    assert [tuple(r) for r in staged.delivery_checks(ventas, clientes).checks.collect()] == [(1, "too_long")]


def test_two_runs_store_the_star_of_one_run(spark):
    # Invented customers and sales for the test. Delivery 2 relies on a customer of delivery 1,
    # delivery 3 on one that only the rejected delivery 4 lists.
    base = dict(orderdate="2/23/2003 0:00", productcode="P1", productline="Cars", country_normalized="Spain")
    clientes = frame(spark, "delivery_id", STG_CLIENTES_FIELDS, [
        dict(delivery_id=1, line_no=2, cliente_id="7", nombre="Acme", ciudad="Madrid"),
        dict(delivery_id=2, line_no=2, cliente_id="8", nombre="Beta", ciudad="Lyon"),
        dict(delivery_id=4, line_no=2, cliente_id="9", nombre="", ciudad="Rome"),
        dict(delivery_id=5, line_no=2, cliente_id="7", nombre="Acme", ciudad="Vigo"),
    ])
    ventas = frame(spark, "delivery_id", STG_VENTAS_FIELDS, [
        dict(delivery_id=1, line_no=2, ordernumber="1", orderlinenumber="1", sales="1", msrp="5", cliente_id="7", **base),
        dict(delivery_id=2, line_no=2, ordernumber="1", orderlinenumber="1", sales="2", msrp="6", cliente_id="7", **base),
        dict(delivery_id=2, line_no=3, ordernumber="2", orderlinenumber="1", sales="3", msrp="6", cliente_id="7", **base),
        dict(delivery_id=3, line_no=2, ordernumber="3", orderlinenumber="1", sales="4", msrp="7", cliente_id="9", **base),
    ])
    regiones = frame(spark, "revision", STG_REGIONES_FIELDS, [dict(revision=1, line_no=2, country_normalized="Spain")])
    once = staged.staged_star(ventas, clientes, regiones)
    path = new_work_dir(spark, "strict-test")
    first = "delivery_id <= 1"
    staged.StrictWarehouse(spark, path).load(ventas.where(first), clientes.where(first), regiones)
    store = staged.StrictWarehouse(spark, path)
    # A load that stopped before its ledger entry: its rows stay invisible.
    left = store.staged().star.fact_ventas.withColumn("ordernumber", F.lit(2))
    left.write.parquet(f"{path}/fact_ventas/load=stopped")
    for _ in range(2):  # loading again adds nothing
        store.load(ventas, clientes, regiones)
        twice = store.staged()
        for name, table in once.star.tables().items():
            assert same_bag(rows(table), rows(twice.star.table(name))), name
        assert same_bag(rows(once.outcome.checks), rows(twice.outcome.checks))
    assert {tuple(r) for r in once.outcome.checks.collect()} == {(3, "unknown_customer"), (4, "name_missing")}
    facts = {r.ordernumber: r for r in staged.described_facts(twice.star).collect()}
    assert {k: (r.delivery_id, str(r.sales), str(r.msrp), r.ciudad) for k, r in facts.items()} == {
        1: (1, "1.00", "6.00", "Vigo"), 2: (2, "3.00", "6.00", "Vigo")
    }


def test_late_deliveries_and_revisions_keep_stored_facts(spark):
    # Invented sales for the test. Delivery 1 and revision 1 arrive after delivery 2 and revision 2.
    def sale(delivery, order, date, msrp):
        return dict(delivery_id=delivery, line_no=2, ordernumber=order, orderlinenumber="1", sales="1", orderdate=date,
                    productcode="P1", productline="Cars", msrp=msrp, country_normalized="Spain")

    ventas = frame(spark, "delivery_id", STG_VENTAS_FIELDS, [sale(1, "1", "1/5/2003 0:00", "5"), sale(2, "2", "2/5/2003 0:00", "6")])
    clientes = frame(spark, "delivery_id", STG_CLIENTES_FIELDS, [])
    regiones = frame(spark, "revision", STG_REGIONES_FIELDS, [
        dict(revision=r, line_no=2, country_normalized="Spain", capital=str(r)) for r in (1, 2)
    ])
    store = staged.StrictWarehouse(spark, new_work_dir(spark, "strict-late"))
    for n in (2, 1):
        store.load(ventas.where(F.col("delivery_id") == n), clientes, regiones.where(F.col("revision") == n))
    facts = {r.ordernumber: (r.productcode, r.country_normalized) for r in staged.staged_fact_rows(store.staged().star).collect()}
    assert facts == {1: ("P1", "Spain"), 2: ("P1", "Spain")}
    assert [str(r.msrp) for r in store.staged().star.dim_producto.collect()] == ["6.00"]


def test_facts_show_the_values_of_their_date(spark):
    # Invented deliveries for the test: (delivery, order, date, price, customer), then (delivery, customer, city).
    sales = [(1, 1, "1/10/2003", "5", "7"), (2, 2, "1/5/2003", "6", "7"), (3, 3, "2/1/2003", "7", "7"), (4, 4, "1/20/2003", "8", ""),
             (5, 5, "3/1/2003", "", "7"), (6, 6, "1/1/2003", "9", "8")]
    ventas = frame(spark, "delivery_id", STG_VENTAS_FIELDS, [
        dict(delivery_id=d, line_no=2, ordernumber=str(o), orderlinenumber="1", orderdate=f"{date} 0:00", productcode="P", msrp=p, cliente_id=c)
        for d, o, date, p, c in sales
    ])
    clientes = frame(spark, "delivery_id", STG_CLIENTES_FIELDS, [
        dict(delivery_id=d, line_no=2, cliente_id=c, nombre="N", ciudad=city) for d, c, city in [(1, "7", "A"), (3, "7", "B"), (6, "8", "C")]
    ])
    store = staged.StrictWarehouse(spark, new_work_dir(spark, "strict-dated"))
    store.load(ventas, clientes, frame(spark, "revision", STG_REGIONES_FIELDS, []))
    got = {r.ordernumber: (r.msrp and str(r.msrp), str(r.msrp_now), r.nombre, r.ciudad)
           for r in staged.facts_as_of_order_date(store.staged(), *store.history()).collect()}
    # Deliveries 1 and 2 hold from 10 January, 3 and 4 from 1 February, 5 and 6 from 1 March.
    assert got == {
        1: ("6.00", "9.00", "N", "A"), 2: ("5.00", "9.00", "N", "A"), 3: ("8.00", "9.00", "N", "B"),
        4: ("6.00", "9.00", "UNKNOWN", None), 5: ("9.00", "9.00", "N", "B"), 6: ("5.00", "9.00", "N", "C"),
    }


def test_middle_delivery_belongs_to_the_first_half(spark):
    ids = spark.range(1, 6).withColumnRenamed("id", "delivery_id")
    assert staged.middle_delivery(ids, ids) == 3
    assert staged.middle_delivery(ids.where("delivery_id > 1"), ids.limit(0)) == 3
    assert staged.middle_delivery(ids.limit(0), ids.limit(0)) is None


def test_only_names_from_other_deliveries_are_followed(spark, monkeypatch):
    # Invented: delivery 3 names a customer nobody lists, and delivery 4 one that only delivery 3 lists.
    clientes = frame(spark, "delivery_id", STG_CLIENTES_FIELDS, [
        dict(delivery_id=d, line_no=2, cliente_id=str(d), nombre="N", ciudad="C", pais="P") for d in (1, 2, 3)
    ])
    sales = [(1, 1), (2, 2), (2, 1), (3, 9), (4, 3)]
    ventas = frame(spark, "delivery_id", STG_VENTAS_FIELDS, [
        dict(delivery_id=d, line_no=n, ordernumber=str(n), orderlinenumber="1", orderdate="2/23/2003 0:00", productcode="P1", cliente_id=str(c))
        for n, (d, c) in enumerate(sales, 2)
    ])
    followed, unknown_refs = [], staged._unknown_refs
    monkeypatch.setattr(staged, "_unknown_refs", lambda refs, *known: followed.append(refs.count()) or unknown_refs(refs, *known))
    checks = staged.delivery_checks(ventas, clientes).checks
    assert {tuple(r) for r in checks.collect()} == {(3, "unknown_customer"), (4, "unknown_customer")}
    assert set(followed) == {3}
