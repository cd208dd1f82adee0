"""Jobs that were stopped between two writes finish with the rows of an undisturbed run."""

from __future__ import annotations

import pytest

from starloom.operators.checks import star_integrity_report
from starloom.plans import etl
from starloom.plans.lenient import LenientWarehouse, lenient_star, stored_fact_rows
from starloom.sources import warehouse as wh

from .helpers import rows, same_bag
from .test_clean import raw_rows


class Stopped(Exception):
    """Stands for a lost session in these tests."""


def stop_at(monkeypatch, owner, name, call):
    """Make the given call of ``owner.name`` raise; the calls before it work."""
    real, seen = getattr(owner, name), []

    def counted(*args, **kwargs):
        seen.append(1)
        if len(seen) == call:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, name, counted)


@pytest.fixture(scope="module")
def raw(spark):
    # Invented order lines for the test; file 2 is rejected and line 2 of file 3 has a bad date.
    good = dict(orderdate="1/1/2005 0:00", sales="4", customername="Delta", country="Norway", productcode="P1")
    return raw_rows(spark, [
        dict(batch_id=1, line_no=2, ordernumber="1", orderlinenumber="1", **good),
        dict(batch_id=2, line_no=2, ordernumber="2", orderlinenumber="1", **{**good, "productcode": "X" * 51}),
        dict(batch_id=3, line_no=2, ordernumber="3", orderlinenumber="1", **{**good, "orderdate": "TBD"}),
        dict(batch_id=3, line_no=3, ordernumber="4", orderlinenumber="1", **{**good, "productcode": "P2"}),
    ])


def test_stopped_lenient_load_is_completed(spark, raw, monkeypatch):
    path = wh.new_work_dir(spark, "resume")
    for call in (3, 7):  # before the second dimension, then before the ledger
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_at(patch, wh, "append", call)
            LenientWarehouse(spark, path).load(raw)
    store = LenientWarehouse(spark, path)
    store.load(raw)
    assert same_bag(rows(stored_fact_rows(store.star())), rows(stored_fact_rows(lenient_star(raw))))
    assert {(r.batch_id, r.accepted, r.new_facts) for r in store.ledger().collect()} == {(1, True, 1), (2, False, 0), (3, True, 1)}
    assert store.quarantine().count() == 1
    assert all(r.violations == 0 for r in star_integrity_report(store.star()).collect())


def test_stopped_stage_copies_are_completed(spark, raw, monkeypatch):
    path = wh.new_work_dir(spark, "resume-runs")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, etl, "write_stage", 2)
        etl.run_stages(spark, raw, path)
    expected = {("batch-1", "raw", 1), ("batch-2", "raw", 1), ("batch-3", "raw", 2),
                ("batch-1", "transformed", 1), ("batch-2", "transformed", 1), ("batch-3", "transformed", 1)}
    for _ in range(2):
        assert sorted(rows(etl.run_stages(spark, raw, path))) == sorted(expected)
