"""Star-schema tables and their builders.

A warehouse is five DataFrames: the date, product, customer and country
dimensions around the sales fact table. Builders turn cleaned order lines
into dimension and fact candidates; the loaders decide which of them are new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_parts
from starloom.functions.numbers import money
from starloom.operators.merge import first_by_order, origin_key
from starloom.schemas import STAR_TABLES, UNKNOWN


@dataclass
class Star:
    """The five star tables; each may carry a lineage column (the load that stored the row)."""

    dim_fecha: DataFrame
    dim_producto: DataFrame
    dim_cliente: DataFrame
    dim_pais_region: DataFrame
    fact_ventas: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    def row_counts(self) -> DataFrame:
        """``tabla, filas``: row count of each of the five tables (one union of counts)."""
        parts = [
            df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
            for name, df in self.tables().items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def dim_date_rows(dates: DataFrame, date_col: str = "fecha") -> DataFrame:
    """The nine date-dimension columns for each row's date (observed dates only)."""
    return dates.select(*date_parts(F.col(date_col)), *[c for c in dates.columns if c != date_col])


def date_candidates(clean: DataFrame, lineage: str = "batch_id") -> DataFrame:
    """Each distinct order date of the cleaned rows with the first load that saw it."""
    return (
        clean.select(F.to_date("orderdate").alias("fecha"), F.col(lineage))
        .groupBy("fecha")
        .agg(F.min(lineage).alias(lineage))
    )


def product_candidates(clean: DataFrame) -> DataFrame:
    """One row per product code: line and list price of its first row in load order."""
    first = first_by_order(
        clean, "productcode", ["batch_id", "line_no"], ["productline", "msrp"]
    )
    return first.select(
        origin_key("batch_id", "line_no").alias("producto_key"),
        "productcode",
        "productline",
        money("msrp", 12, 2).alias("msrp"),
        "batch_id",
    )


def customer_candidates(clean: DataFrame) -> DataFrame:
    """One row per derived customer key: the spelling of its first row in load order."""
    first = first_by_order(
        clean, "customer_id", ["batch_id", "line_no"], ["customername", "city", "country"]
    )
    return first.select(
        F.col("customer_id").alias("cliente_id"),
        F.col("customername").alias("nombre"),
        F.col("city").alias("ciudad"),
        F.col("country").alias("pais"),
        "batch_id",
    )


def country_candidates(clean: DataFrame) -> DataFrame:
    """One row per exact country text (case-sensitive) with placeholder attributes."""
    first = first_by_order(clean, "country", ["batch_id", "line_no"], [])
    return first.select(
        origin_key("batch_id", "line_no").alias("pais_key"),
        F.col("country").alias("country_normalized"),
        F.lit(UNKNOWN).alias("capital"),
        F.lit(UNKNOWN).alias("region"),
        F.lit(UNKNOWN).alias("subregion"),
        F.lit(UNKNOWN).alias("currency"),
        F.lit("UN").alias("country_code2"),
        F.lit("UNK").alias("country_code3"),
        "batch_id",
    )


def fact_candidates(clean: DataFrame) -> DataFrame:
    """One row per grain: the first cleaned row in load order, with typed measures.

    Measures are rounded half away from zero to cents; ``sales`` is copied from
    the line, never recomputed.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("ordernumber", "orderlinenumber").orderBy("batch_id", "line_no")
    first = clean.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return first.select(
        origin_key("batch_id", "line_no").alias("venta_key"),
        "ordernumber",
        "orderlinenumber",
        date_key(F.to_date("orderdate")).alias("fecha_key"),
        "productcode",
        F.col("customer_id").alias("cliente_id"),
        F.col("country").alias("country_normalized"),
        "quantityordered",
        money("priceeach", 12, 2).alias("priceeach"),
        money("sales", 14, 2).alias("sales"),
        "status",
        "dealsize",
        F.lit(None).cast("int").alias("qtr_id"),
        F.lit(None).cast("int").alias("month_id"),
        F.lit(None).cast("int").alias("year_id"),
        "batch_id",
    )
