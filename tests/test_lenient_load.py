"""Incremental lenient loads: step splitting, replay, rejection and integrity."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starloom.operators.checks import star_integrity_report
from starloom.plans.lenient import (
    LenientWarehouse,
    facts_with_attempt,
    largest_file,
    lenient_star,
    stored_fact_rows,
    surrogate_key_rows,
)

from .helpers import rows, same_bag
from .test_clean import raw_rows


def fresh(spark, name):
    return LenientWarehouse(spark, tempfile.mkdtemp(prefix=f"starloom-{name}-"))


def test_split_load_equals_one_load_and_replay_adds_nothing(spark, small):
    raw = spark.read.parquet(f"{small}/ventas_raw.parquet")
    one = fresh(spark, "one")
    one.load(raw)
    two = fresh(spark, "two")
    two.load(raw.where(F.col("batch_id") <= 3))
    two.load(raw, batches_per_step=2)
    two.load(raw)  # replay: nothing new
    assert same_bag(rows(stored_fact_rows(one.star())), rows(stored_fact_rows(two.star())))
    assert same_bag(rows(surrogate_key_rows(one.star())), rows(surrogate_key_rows(two.star())))
    lazy = lenient_star(raw)
    assert same_bag(rows(stored_fact_rows(lazy)), rows(stored_fact_rows(one.star())))
    assert all(r.violations == 0 for r in star_integrity_report(one.star()).collect())


def test_rejected_file_writes_nothing_and_is_quarantined(spark):
    # Invented order lines for the test; file 2 has a product code over 50 characters.
    good = dict(orderdate="1/1/2005 0:00", sales="4", productcode="P4", customername="Delta", country="Norway")
    data = [
        dict(batch_id=1, line_no=2, ordernumber="1", orderlinenumber="1", **good),
        dict(batch_id=2, line_no=2, ordernumber="2", orderlinenumber="1", **{**good, "productcode": "X" * 51}),
        dict(batch_id=2, line_no=3, ordernumber="3", orderlinenumber="1", **good),
        dict(batch_id=3, line_no=2, ordernumber="4", orderlinenumber="1", **{**good, "priceeach": "10000000000"}),
    ]
    store = fresh(spark, "reject")
    store.load(raw_rows(spark, data))
    facts = {(r.ordernumber, r.batch_id) for r in stored_fact_rows(store.star()).collect()}
    assert facts == {(1, 1)}
    ledger = {r.batch_id: r.accepted for r in store.ledger().collect()}
    assert ledger == {1: True, 2: False, 3: False}
    q = {(r.batch_id, r.line_no): r.reasons for r in store.quarantine().collect()}
    assert q == {(2, 2): ["too_long"], (2, 3): ["too_long"], (3, 2): ["money_overflow"]}


def test_corrected_files_load_after_first_attempts_and_leave_the_quarantine(spark):
    # Invented order lines for the test; files 1 and 3 are faulty at first, file 3 also when sent again.
    good = dict(orderdate="1/1/2005 0:00", sales="4", customername="Delta", country="Norway", productcode="P1")
    bad = {**good, "productcode": "X" * 51}
    first = raw_rows(spark, [
        dict(batch_id=1, line_no=2, ordernumber="1", orderlinenumber="1", **bad),
        dict(batch_id=2, line_no=2, ordernumber="1", orderlinenumber="1", productline="Old", **good),
        dict(batch_id=3, line_no=2, ordernumber="3", orderlinenumber="1", **bad),
    ]).withColumn("attempt", F.lit(1).cast("bigint"))
    again = raw_rows(spark, [
        dict(batch_id=1, line_no=2, ordernumber="1", orderlinenumber="1", productline="New", **good),
        dict(batch_id=1, line_no=3, ordernumber="2", orderlinenumber="1", productline="New", **good),
        dict(batch_id=2, line_no=2, ordernumber="9", orderlinenumber="1", **good),  # the file had loaded: ignored
        dict(batch_id=3, line_no=2, ordernumber="3", orderlinenumber="1", **bad),
    ]).withColumn("attempt", F.lit(2).cast("bigint"))
    store = fresh(spark, "replay")
    store.load(first)
    assert {r.batch_id for r in store.quarantine().collect()} == {1, 3}
    for _ in range(2):  # the second replay adds nothing
        store.load(first.unionByName(again))
        facts = sorted((r.ordernumber, r.productline, r.batch_id, r.attempt) for r in facts_with_attempt(store).collect())
        assert facts == [(1, "Old", 2, 1), (2, "Old", 1, 2)]
        assert {(r.batch_id, r.attempt) for r in store.quarantine().collect()} == {(3, 1), (3, 2)}


def test_withdrawn_file_leaves_the_star_as_if_never_loaded(spark, small):
    raw = spark.read.parquet(f"{small}/ventas_raw.parquet")
    store = fresh(spark, "withdraw")
    store.load(raw)
    keys = {(r.tabla, r.natural_key): r.surrogate_key for r in surrogate_key_rows(store.star()).collect()}
    batch_id = largest_file(store.ledger())
    without = fresh(spark, "without")
    without.load(raw.where(F.col("batch_id") != batch_id))
    natural = ["dim_fecha", "dim_cliente"]
    for _ in range(2):  # withdrawing again changes nothing
        store.withdraw(raw, batch_id)
        assert same_bag(rows(stored_fact_rows(store.star())), rows(stored_fact_rows(without.star())))
        for name in natural:
            assert same_bag(rows(store.star().table(name)), rows(without.star().table(name)))
        assert store.star().dim_producto.count() == without.star().dim_producto.count()
        assert all(r.violations == 0 for r in star_integrity_report(store.star()).collect())
    after = {(r.tabla, r.natural_key): r.surrogate_key for r in surrogate_key_rows(store.star()).collect()}
    assert all(keys[k] == v for k, v in after.items() if k[0] != "fact_ventas" and k in keys)
    before = store.star().fact_ventas.count()
    store.load(raw)
    assert store.star().fact_ventas.count() == before
