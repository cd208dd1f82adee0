"""Raw files loaded into the strict star by way of prepared deliveries. All sales and customers are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.lenient import lenient_star, stored_fact_rows
from starloom.sources.warehouse import new_work_dir

from .helpers import rows, same_bag

MEASURES = ("ordernumber", "orderlinenumber", "fecha", "productcode", "quantityordered", "priceeach", "sales", "status", "dealsize")


def sale(batch, line, order, **other):
    base = dict(
        orderlinenumber="1", orderdate="2023-02-03", quantityordered="2", priceeach="1.005", sales="2.5", msrp="9", productcode="P",
        productline="Cars", customername="Acme", city="Lyon", country="france", status="Shipped", dealsize="Small",
    )
    return base | dict(batch_id=batch, line_no=line, ordernumber=str(order)) | other


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_equal_those_of_the_lenient_load(spark, data_root, folder):
    facts = jobs.raw_to_strict_star(spark, f"{data_root}/{folder}")
    lenient = stored_fact_rows(lenient_star(jobs.raw_sales(spark, f"{data_root}/{folder}"))).select(
        *[F.when(F.col(c) == "", "UNKNOWN").otherwise(F.col(c)).alias(c) if c in ("productcode", "status", "dealsize") else c for c in MEASURES],
        "batch_id",
    )
    assert facts.isEmpty() == (folder == "odd")  # every file there breaks a rule
    assert same_bag(rows(facts.select(*MEASURES, "delivery_id")), rows(lenient))
