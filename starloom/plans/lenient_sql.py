"""Reference SQL (DuckDB dialect) for the lenient-load results, used to test the Spark jobs.

Each constant is one query over the source tables registered as views under
their names (``ventas_raw``). They restate the rules independently of the
Spark code: per-file cleaning, whole-file rejection, first stored row wins.
"""

from __future__ import annotations

from starloom.functions.text import WHITESPACE_CHARS
from starloom.schemas import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = "'" + WHITESPACE_CHARS + "'"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _text(c: str) -> str:
    return f"{_strip(f'CASE WHEN {_missing(c)} THEN {chr(39)}UNKNOWN{chr(39)} ELSE {c} END')}"


def _num(c: str) -> str:
    s = _strip(c)
    return (
        f"COALESCE(CASE WHEN NOT {_missing(c)} AND regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({s} AS DOUBLE) END, 0.0)"
    )


def _grain(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN NOT {_missing(c)} AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def _date(c: str) -> str:
    s = f"(CASE WHEN {_missing(c)} THEN NULL ELSE {_strip(c)} END)"
    forms = [
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}", "%m/%d/%Y %H:%M"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
        ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
        ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    ]
    parts = [f"CASE WHEN regexp_full_match({s}, '{rx}') THEN try_strptime({s}, '{fmt}') END" for rx, fmt in forms]
    return "COALESCE(" + ", ".join(parts) + ")"


def _money(c: str, p: int) -> str:
    # Round half away from zero on the shortest decimal text of the double.
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},2))"


# Cleaned rows of each file, cleaned alone (first line per grain within the file).
_CLEAN_PER_FILE = f"""
base AS (
  SELECT batch_id, line_no,
         {_grain('ordernumber')} AS o, {_grain('orderlinenumber')} AS l,
         orderdate, quantityordered, priceeach, sales, msrp,
         status, productline, productcode, customername, city, country, dealsize
  FROM ventas_raw
),
firsts AS (
  SELECT * FROM base
  QUALIFY row_number() OVER (PARTITION BY batch_id, o, l ORDER BY line_no) = 1
),
clean AS (
  SELECT batch_id, line_no, o, l,
         {_date('orderdate')} AS orderdate,
         {_num('sales')} AS sales, {_num('priceeach')} AS priceeach, {_num('msrp')} AS msrp,
         {_text('productcode')} AS productcode, {_text('productline')} AS productline,
         {_text('customername')} AS customername, {_text('city')} AS city, {_text('country')} AS country,
         {_text('status')} AS status, {_text('dealsize')} AS dealsize
  FROM firsts
),
dated AS (SELECT * FROM clean WHERE orderdate IS NOT NULL),
rejected AS (
  SELECT DISTINCT batch_id FROM dated
  WHERE o IS NULL OR l IS NULL
     OR o NOT BETWEEN -2147483648 AND 2147483647 OR l NOT BETWEEN -2147483648 AND 2147483647
     OR length(productcode) > 50 OR length(productline) > 100 OR length(customername) > 200
     OR length(city) > 120 OR length(country) > 120 OR length(status) > 50 OR length(dealsize) > 30
     OR abs({_money('priceeach', 38)}) >= 1e10 OR abs({_money('msrp', 38)}) >= 1e10
     OR abs({_money('sales', 38)}) >= 1e12
),
accepted AS (SELECT * FROM dated WHERE batch_id NOT IN (SELECT batch_id FROM rejected)),
facts AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY o, l ORDER BY batch_id, line_no) = 1
),
products AS (
  SELECT productcode, productline, {_money('msrp', 12)} AS msrp FROM accepted
  QUALIFY row_number() OVER (PARTITION BY productcode ORDER BY batch_id, line_no) = 1
)
"""

PRODUCTLINE_REPORT_SQL = f"""
WITH {_CLEAN_PER_FILE}
SELECT p.productline,
       CAST(count(*) AS BIGINT) AS order_lines,
       CAST(COALESCE(sum({_money('f.sales', 14)}), 0) AS DECIMAL(24,2)) AS total_sales
FROM facts f JOIN products p USING (productcode)
GROUP BY p.productline
ORDER BY total_sales DESC, p.productline
"""

SALES_KPIS_SQL = f"""
WITH {_CLEAN_PER_FILE}
SELECT CAST(COALESCE(sum({_money('sales', 14)}), 0) AS DECIMAL(24,2)) AS total_sales,
       CAST(count(DISTINCT o) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS order_lines,
       CASE WHEN count(DISTINCT o) > 0
            THEN CAST(COALESCE(sum({_money('sales', 14)}), 0) AS DOUBLE) / count(DISTINCT o) END AS avg_ticket
FROM facts
"""

MONTHLY_SALES_SQL = f"""
WITH {_CLEAN_PER_FILE}
SELECT CAST(year(orderdate) AS INTEGER) AS anio, CAST(month(orderdate) AS INTEGER) AS mes,
       CAST(COALESCE(sum({_money('sales', 14)}), 0) AS DECIMAL(24,2)) AS total_sales,
       CAST(count(*) AS BIGINT) AS order_lines,
       CAST(count(DISTINCT o) AS BIGINT) AS orders
FROM facts GROUP BY 1, 2 ORDER BY 1, 2
"""

DIM_PRODUCT_SQL = f"""
WITH {_CLEAN_PER_FILE}
SELECT productcode, productline, msrp FROM products
"""
