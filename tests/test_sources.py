"""CSV files, grains, dates and the database sink on small rows made for the test."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import strict_timestamp
from starloom.operators.clean import dedup_keep_first
from starloom.plans.enrich import enrich_sales
from starloom.schemas import RAW_FIELDS, STG_VENTAS_FIELDS


def test_long_order_numbers_stay_apart(spark):
    numbers = ["12345678901234567890", "12345678901234567891", "012345678901234567890", "7", " 07"]
    raw = spark.createDataFrame(
        [(1, i, n, "1") for i, n in enumerate(numbers)], "batch_id long, line_no long, ordernumber string, orderlinenumber string"
    )
    assert sorted(r["line_no"] for r in dedup_keep_first(raw).collect()) == [0, 1, 3]


def test_strict_date_ends_with_its_text(spark):
    texts = spark.createDataFrame([("1/2/2003 0:00",), ("1/2/2003 0:00\n",)], "t string")
    assert texts.where(strict_timestamp("t").isNotNull()).count() == 1


def test_enriched_lines(spark):
    raw = spark.createDataFrame(
        [(1, 2, "Acme", "Town", " norvania "), (1, 3, "ACME ", "town", "Elsewhere"), (1, 4, None, None, None)],
        "batch_id long, line_no long, customername string, city string, country string",
    )
    raw = raw.select("*", *[F.lit(None).cast("string").alias(c) for c in RAW_FIELDS if c not in raw.columns])
    regions = spark.createDataFrame(
        [(1, 2, "Norvania", "Old"), (2, 2, "Norvania ", "New")], "revision long, line_no long, country_normalized string, capital string"
    )
    regions = regions.select("*", *[F.lit("r").alias(c) for c in ("region", "subregion", "currency", "country_code2", "country_code3")])
    customers = spark.createDataFrame(
        [("009", "Acme", "Town", "Norvania"), ("8", "acme", "Town", "Norvania"), ("x", "Acme", "Town", "Elsewhere")],
        "cliente_id string, nombre string, ciudad string, pais string",
    )
    got = enrich_sales(raw, regions, customers)
    assert got.columns == ["batch_id", "line_no", *STG_VENTAS_FIELDS]
    rows = {r["line_no"]: (r["region_match"], r["capital"], r["cliente_match"], r["cliente_id"]) for r in got.collect()}
    assert rows == {2: ("True", "New", "True", "8"), 3: ("False", None, "False", None), 4: ("False", None, "False", None)}


def test_customers_are_found_without_sorting_raw_lines(spark, small):
    tables = [spark.read.parquet(f"{small}/{name}.parquet") for name in ("ventas_raw", "stg_regiones", "stg_clientes")]
    assert "ShuffledHashJoin" in enrich_sales(*tables)._jdf.queryExecution().executedPlan().toString()
