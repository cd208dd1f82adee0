"""Column lists, null tokens, length limits and star-schema types.

These are the data contract shared by every job in the package: the raw
order-line layout as it lands, the fourteen columns the lenient cleaner keeps,
the prepared staging layouts read by position, and the five warehouse tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Texts that a CSV reader in the lenient path treats as a missing value
# (the pandas default NA tokens; the empty field is included).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 25 text fields of a raw order-line file, in file order.
RAW_FIELDS = (
    "ordernumber",
    "quantityordered",
    "priceeach",
    "orderlinenumber",
    "sales",
    "orderdate",
    "status",
    "qtr_id",
    "month_id",
    "year_id",
    "productline",
    "msrp",
    "productcode",
    "customername",
    "phone",
    "addressline1",
    "addressline2",
    "city",
    "state",
    "postalcode",
    "country",
    "territory",
    "contactlastname",
    "contactfirstname",
    "dealsize",
)

# Landing metadata carried next to the raw fields.
RAW_META = ("batch_id", "line_no", "source_file", "landed_at")

# The fourteen columns the lenient cleaner keeps, in output order.
REQUIRED_COLUMNS = (
    "ordernumber",
    "orderlinenumber",
    "orderdate",
    "quantityordered",
    "priceeach",
    "sales",
    "status",
    "productline",
    "msrp",
    "productcode",
    "customername",
    "city",
    "country",
    "dealsize",
)

# Text columns the lenient cleaner fills with UNKNOWN and strips.
LENIENT_TEXT_COLUMNS = (
    "status",
    "productline",
    "productcode",
    "customername",
    "city",
    "country",
    "dealsize",
)

UNKNOWN = "UNKNOWN"

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("ordernumber", T.IntegerType()),
        T.StructField("orderlinenumber", T.IntegerType()),
        T.StructField("orderdate", T.TimestampNTZType()),
        T.StructField("quantityordered", T.IntegerType()),
        T.StructField("priceeach", T.DoubleType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("productline", T.StringType()),
        T.StructField("msrp", T.DoubleType()),
        T.StructField("productcode", T.StringType()),
        T.StructField("customername", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("dealsize", T.StringType()),
        T.StructField("customer_id", T.StringType()),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# Prepared staging files, read by position.
STG_CLIENTES_FIELDS = ("cliente_id", "nombre", "ciudad", "pais")
STG_REGIONES_FIELDS = (
    "country_normalized",
    "capital",
    "region",
    "subregion",
    "currency",
    "country_code2",
    "country_code3",
)
STG_VENTAS_FIELDS = (
    "ordernumber",
    "quantityordered",
    "priceeach",
    "orderlinenumber",
    "sales",
    "orderdate",
    "status",
    "qtr_id",
    "month_id",
    "year_id",
    "productline",
    "msrp",
    "productcode",
    "customername",
    "phone",
    "addressline1",
    "city",
    "postalcode",
    "country",
    "contactlastname",
    "contactfirstname",
    "dealsize",
    "country_normalized",
    "capital",
    "region",
    "subregion",
    "currency",
    "country_code2",
    "country_code3",
    "region_match",
    "cliente_id",
    "nombre",
    "ciudad",
    "pais",
    "pais_normalized",
    "cliente_match",
)

# Maximum text lengths of the warehouse columns (VARCHAR(n) in the star DDL).
TEXT_LIMITS = {
    "dim_fecha": {"nombre_mes": 20, "nombre_dia_semana": 20},
    "dim_producto": {"productcode": 50, "productline": 100},
    "dim_cliente": {"nombre": 200, "ciudad": 120, "pais": 120},
    "dim_pais_region": {
        "country_normalized": 120,
        "capital": 120,
        "region": 80,
        "subregion": 120,
        "currency": 120,
        "country_code2": 2,
        "country_code3": 3,
    },
    "fact_ventas": {"status": 50, "dealsize": 30},
}

# Lengths checked on a lenient batch, by cleaned column (a batch breaking one is rejected).
LENIENT_TEXT_LIMITS = {
    "productcode": 50,
    "productline": 100,
    "customername": 200,
    "city": 120,
    "country": 120,
    "status": 50,
    "dealsize": 30,
}

# Money columns: (precision, scale) of the stored decimal.
MONEY_TYPES = {"priceeach": (12, 2), "msrp": (12, 2), "sales": (14, 2)}

# Sums of money are reported as decimal(24,2).
SUM_TYPE = T.DecimalType(24, 2)

STAR_TABLES = ("dim_fecha", "dim_producto", "dim_cliente", "dim_pais_region", "fact_ventas")

DIM_FECHA_SCHEMA = T.StructType(
    [
        T.StructField("fecha_key", T.IntegerType(), False),
        T.StructField("fecha", T.DateType(), False),
        T.StructField("anio", T.IntegerType(), False),
        T.StructField("trimestre", T.IntegerType(), False),
        T.StructField("mes", T.IntegerType(), False),
        T.StructField("nombre_mes", T.StringType(), False),
        T.StructField("dia", T.IntegerType(), False),
        T.StructField("dia_semana_num", T.IntegerType(), False),
        T.StructField("nombre_dia_semana", T.StringType(), False),
    ]
)
DIM_PRODUCTO_SCHEMA = T.StructType(
    [
        T.StructField("producto_key", T.LongType(), False),
        T.StructField("productcode", T.StringType(), False),
        T.StructField("productline", T.StringType()),
        T.StructField("msrp", T.DecimalType(12, 2)),
    ]
)
DIM_CLIENTE_SCHEMA = T.StructType(
    [
        T.StructField("cliente_id", T.StringType(), False),
        T.StructField("nombre", T.StringType(), False),
        T.StructField("ciudad", T.StringType()),
        T.StructField("pais", T.StringType()),
    ]
)
DIM_PAIS_REGION_SCHEMA = T.StructType(
    [
        T.StructField("pais_key", T.LongType(), False),
        T.StructField("country_normalized", T.StringType(), False),
        T.StructField("capital", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("subregion", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("country_code2", T.StringType()),
        T.StructField("country_code3", T.StringType()),
    ]
)
FACT_VENTAS_SCHEMA = T.StructType(
    [
        T.StructField("venta_key", T.LongType(), False),
        T.StructField("ordernumber", T.IntegerType(), False),
        T.StructField("orderlinenumber", T.IntegerType(), False),
        T.StructField("fecha_key", T.IntegerType(), False),
        T.StructField("producto_key", T.LongType(), False),
        T.StructField("cliente_id", T.StringType(), False),
        T.StructField("pais_key", T.LongType(), False),
        T.StructField("quantityordered", T.IntegerType()),
        T.StructField("priceeach", T.DecimalType(12, 2)),
        T.StructField("sales", T.DecimalType(14, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("dealsize", T.StringType()),
        T.StructField("qtr_id", T.IntegerType()),
        T.StructField("month_id", T.IntegerType()),
        T.StructField("year_id", T.IntegerType()),
    ]
)

STAR_SCHEMAS = {
    "dim_fecha": DIM_FECHA_SCHEMA,
    "dim_producto": DIM_PRODUCTO_SCHEMA,
    "dim_cliente": DIM_CLIENTE_SCHEMA,
    "dim_pais_region": DIM_PAIS_REGION_SCHEMA,
    "fact_ventas": FACT_VENTAS_SCHEMA,
}

# Primary and natural keys of the star tables.
STAR_KEYS = {
    "dim_fecha": [("fecha_key",), ("fecha",)],
    "dim_producto": [("producto_key",), ("productcode",)],
    "dim_cliente": [("cliente_id",)],
    "dim_pais_region": [("pais_key",), ("country_normalized",)],
    "fact_ventas": [("venta_key",), ("ordernumber", "orderlinenumber")],
}

# Columns that may not be null, per star table.
STAR_REQUIRED = {
    name: tuple(f.name for f in schema.fields if not f.nullable)
    for name, schema in STAR_SCHEMAS.items()
}
