"""The prepared sales file: raw order lines with their country's attributes and the customer's id.

The result has the 36 fields that the strict loader reads, so a raw file can be
turned into a delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import blank_to_null
from starloom.schemas import STG_REGIONES_FIELDS, STG_VENTAS_FIELDS


def _name(c: str) -> Column:
    """A name as compared: trimmed, any case."""
    return F.upper(blank_to_null(c))


def enrich_sales(raw: DataFrame, regions: DataFrame, customers: DataFrame) -> DataFrame:
    """Every raw line once, as text in the fields of a prepared sales file, after ``batch_id`` and ``line_no``.

    ``region_match`` says whether the country is in the reference; its latest
    revision gives the attributes. ``cliente_match`` says whether a customer
    with the line's name, city and country is on file; of several ids the
    smallest is taken. Without a match the added fields are null.
    """
    latest = (
        regions.withColumn("_country", _name("country_normalized")).where(F.isnotnull("_country"))
        .groupBy("_country")
        .agg(F.max(F.struct("revision", "line_no", *[blank_to_null(c).alias(c) for c in STG_REGIONES_FIELDS])).alias("_region"))
    )
    known = (
        customers.select(
            _name("nombre").alias("_nombre"), _name("ciudad").alias("_ciudad"), _name("pais").alias("_pais"),
            blank_to_null("cliente_id").try_cast("bigint").alias("_id"),
            *[blank_to_null(c).alias(c) for c in ("nombre", "ciudad", "pais")],
        )
        .where("_nombre IS NOT NULL AND _ciudad IS NOT NULL AND _pais IS NOT NULL AND _id IS NOT NULL")
        .groupBy("_nombre", "_ciudad", "_pais")
        .agg(F.min(F.struct("_id", "nombre", "ciudad", "pais")).alias("_customer"))
    )
    joined = (
        raw.withColumns({"_country": _name("country"), "_nombre": _name("customername"), "_ciudad": _name("city")})
        .withColumn("_pais", F.col("_country"))
        .join(latest, "_country", "left")
        # Hashing the customers spares sorting the far wider and more numerous raw lines.
        .join(known.hint("shuffle_hash"), ["_nombre", "_ciudad", "_pais"], "left")
    )
    added = {c: F.col("_region")[c] for c in STG_REGIONES_FIELDS}
    added["country_normalized"] = F.coalesce(F.col("_region")["country_normalized"], blank_to_null("country"))
    added["region_match"] = F.when(F.isnotnull("_region"), "True").otherwise("False")
    added["cliente_id"] = F.col("_customer")["_id"].cast("string")
    added |= {c: F.col("_customer")[c] for c in ("nombre", "ciudad", "pais")}
    added["pais_normalized"] = F.col("_customer")["pais"]
    added["cliente_match"] = F.when(F.isnotnull("_customer"), "True").otherwise("False")
    return joined.select("batch_id", "line_no", *[added.get(c, F.col(c)).alias(c) for c in STG_VENTAS_FIELDS])
