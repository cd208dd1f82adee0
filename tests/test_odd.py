"""Every table-reading job runs on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from starloom import jobs

NAMES = [
    "clean_sales", "lenient_star_load", "batch_load_audit", "star_integrity_report", "staged_star_load",
    "staged_delivery_summary", "order_date_parsing", "measure_coercion", "text_trim_forms",
    "raw_null_profile", "raw_eda_summary", "sales_reconciliation", "late_arrival_report",
    "customer_variant_groups", "resent_line_changes",
]


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_odd_rows(spark, odd, name):
    getattr(jobs, name)(spark, odd).collect()


def test_odd_star_has_no_violations(spark, odd):
    report = jobs.star_integrity_report(spark, odd).collect()
    assert all(r.violations == 0 for r in report)
