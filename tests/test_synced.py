"""A star that follows its files equals one loaded from empty, and only changed files are read again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.checks import star_integrity_report
from starloom.plans import reports
from starloom.plans.lenient import batch_load_audit, largest_file, lenient_star, stored_fact_rows
from starloom.plans.synced import SyncedWarehouse
from starloom.sources import warehouse as wh

from .helpers import rows, same_bag
from .test_clean import raw_rows


def line(batch_id, line_no, order, **values):
    """An order line invented for the test."""
    base = dict(orderdate="1/1/2005 0:00", sales="4", quantityordered="2", productcode="P1", productline="Cars", msrp="9",
                customername="Delta", city="Oslo", country="Norway", orderlinenumber="1")
    return {**base, "batch_id": batch_id, "line_no": line_no, "ordernumber": str(order), **values}


FIRST = {
    2: [line(2, 2, 1), line(2, 3, 2, productcode="P2", country="Peru")],
    3: [line(3, 2, 1, sales="7"), line(3, 3, 3, productline="Ships")],
    4: [line(4, 2, 4, productcode="X" * 51)],
    5: [line(5, 2, 5, productcode="P3", orderdate="2/1/2005 0:00"), line(5, 3, 2, country="Chile")],
}
SECOND = {
    1: [line(1, 2, 5, productcode="P1", productline="Planes"), line(1, 3, 6)],  # comes last, but counts first
    3: FIRST[3],
    4: [line(4, 2, 4)],  # corrected
    5: [line(5, 2, 5, productcode="P3", sales="99"), line(5, 3, 2, country="Chile")],
}


def table(spark, files):
    return raw_rows(spark, [row for lines in files.values() for row in lines])


def check(store, raw):
    star = store.star()
    assert same_bag(rows(stored_fact_rows(star)), rows(stored_fact_rows(lenient_star(raw))))
    assert same_bag(rows(star.row_counts()), rows(lenient_star(raw).row_counts()))
    assert same_bag(rows(store.ledger().drop("attempt")), rows(batch_load_audit(raw)))
    assert all(r.violations == 0 for r in star_integrity_report(star).collect())
    report = reports.productline_report(star).select("productline", "order_lines", "total_sales")
    assert rows(store.productline_report()) == rows(report)


def keys(star):
    return {r.productcode: r.producto_key for r in star.dim_producto.collect()}


def test_star_follows_new_changed_and_deleted_files(spark, monkeypatch):
    first, second = table(spark, FIRST), table(spark, SECOND)
    store = SyncedWarehouse(spark, wh.new_work_dir(spark, "synced"))
    assert store.sync(first)
    check(store, first)
    assert {r.batch_id for r in store.quarantine().collect()} == {4}
    before = keys(store.star())

    assert store.sync(second)
    check(store, second)
    after = keys(store.star())
    assert after.keys() == {"P1", "P3"} and all(after[p] == before[p] for p in after)
    assert store.quarantine().count() == 0
    read = store.spark.read.parquet(f"{store.path}/_clean").groupBy("load").agg(F.sort_array(F.collect_set("batch_id")).alias("files"))
    assert sorted(r.files for r in read.collect()) == [[1, 4, 5], [2, 3, 4, 5]]  # file 3 was not read again

    assert not store.sync(second)
    assert same_bag(rows(stored_fact_rows(store.star(step=1))), rows(stored_fact_rows(lenient_star(first))))


def test_a_sync_that_stopped_is_completed(spark, monkeypatch):
    first, second = table(spark, FIRST), table(spark, SECOND)
    path = wh.new_work_dir(spark, "synced-stopped")
    SyncedWarehouse(spark, path).sync(first)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SyncedWarehouse, "_log_figures", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        SyncedWarehouse(spark, path).sync(second)
    store = SyncedWarehouse(spark, path)
    assert same_bag(rows(stored_fact_rows(store.star())), rows(stored_fact_rows(lenient_star(first))))
    store.sync(second)
    check(store, second)


def test_withdrawn_file_stays_out_and_every_change_is_logged(spark, small):
    raw = spark.read.parquet(f"{small}/ventas_raw.parquet")
    store = SyncedWarehouse(spark, wh.new_work_dir(spark, "synced-withdrawn"))
    store.sync(raw)
    gone = largest_file(store.ledger())
    assert store.withdraw(gone) and not store.withdraw(gone) and not store.sync(raw)
    check(store, raw.where(F.col("batch_id") != gone))

    changes = store.productline_report_changes().collect()
    order = [r.batch_id for r in store.files().where("accepted").orderBy("batch_id").collect()]
    for step in range(1, len(order) + 2):  # the report after each file, counted anew
        files = sorted({*order, gone})[:step] if step <= len(order) + 1 else order
        want = {r.productline: (r.order_lines, r.total_sales) for r in reports.productline_report(lenient_star(raw.where(F.col("batch_id").isin(files)))).collect()}
        last = {}
        for r in sorted((r for r in changes if r.step <= step), key=lambda r: r.step):
            last[r.productline] = (r.order_lines, r.total_sales)
        assert {k: v for k, v in last.items() if v[0]} == want
    assert {(r.batch_id, r.action) for r in changes if r.step == len(order) + 2} == {(gone, "withdraw")}


def test_empty_source(spark):
    store = SyncedWarehouse(spark, wh.new_work_dir(spark, "synced-empty"))
    assert not store.sync(table(spark, FIRST).limit(0), "state")
    assert store.star().fact_ventas.count() == store.ledger().count() == store.productline_report_changes().count() == 0
