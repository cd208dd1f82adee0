"""Strict (staged) star load from prepared delivery files.

Inputs are all-text tables read by position: ``stg_regiones`` (country
reference revisions), and per delivery ``stg_clientes`` and ``stg_ventas``.
Trimming removes spaces only and a blank value is null.

Semantics. Revisions apply in order, each whole or not at all, and upsert the
country dimension. Deliveries then apply in ascending ``delivery_id``, each
atomically and only when it passes every check (``delivery_checks``). An
accepted delivery upserts its customers and products (its values overwrite
the stored ones, nulls included), adds absent dates, and adds a fact for each
grain not stored yet; unknown countries map to ``UNKNOWN`` and blank customer
ids to ``-1``. Both members are seeded.

Plan. Upserts are kept as append-only logs of accepted rows; the current
dimension is "last row per key" over the log. A surrogate key is the packed
position of the row that first stored the value; all later rows of the log
repeat it, so it never changes. ``StrictWarehouse``
stores these logs, the dates and the facts, and applies only deliveries and
revisions that it has not applied before. All checks are
per-delivery aggregates except ``unknown_customer``, which depends on the
customers of earlier accepted deliveries; it is solved as a fixed point over
delivery-level tables, starting from the deliveries that pass every other
check and removing those whose references are unresolved until nothing
changes. A delivery's fate depends only on earlier ones, so the fixed point
is unique and equals applying deliveries one by one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_parts, strict_timestamp
from starloom.functions.text import blank_to_null
from starloom.operators.merge import first_by_order, insert_if_absent, last_by_order, origin_in_range, origin_key
from starloom.operators.star import Star
from starloom.schemas import (
    DIM_FECHA_SCHEMA,
    FACT_VENTAS_SCHEMA,
    STG_CLIENTES_FIELDS,
    STG_REGIONES_FIELDS,
    SUM_TYPE,
    TEXT_LIMITS,
    UNKNOWN,
)
from starloom.sources import warehouse as wh

UNKNOWN_CUSTOMER = "-1"
DELIVERY_CHECKS = (
    "id_not_integer",
    "id_repeated",
    "name_missing",
    "too_long",
    "product_conflict",
    "bad_date",
    "bad_number",
    "unknown_customer",
)
_INT_FIELDS = ("ordernumber", "orderlinenumber", "quantityordered", "qtr_id", "month_id", "year_id")
_DEC_FIELDS = {"priceeach": 12, "sales": 14, "msrp": 12}


def _longer(c: str, n: int) -> Column:
    return F.coalesce(F.length(F.col(c)) > n, F.lit(False))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


# ---------------------------------------------------------------------------
# Country reference revisions


def region_rows(regiones: DataFrame) -> DataFrame:
    """Trimmed revision rows: ``revision, line_no`` and the seven attributes (blank is null)."""
    return regiones.select(
        "revision", "line_no", *[blank_to_null(c).alias(c) for c in STG_REGIONES_FIELDS]
    )


def revision_checks(rows: DataFrame) -> DataFrame:
    """Per revision: ``accepted`` (no country twice, no value over its length) and ignored rows."""
    limits = TEXT_LIMITS["dim_pais_region"]
    listed = rows.where(F.col("country_normalized").isNotNull())
    dup = (
        listed.groupBy("revision", "country_normalized").count().where("count > 1")
        .select("revision").distinct().withColumn("_dup", F.lit(True))
    )
    per = rows.groupBy("revision").agg(
        F.count_if(F.col("country_normalized").isNull()).alias("ignored_rows"),
        F.count_if(F.col("country_normalized").isNotNull() & _any([_longer(c, n) for c, n in limits.items()])).alias(
            "_long"
        ),
    )
    out = per.join(dup, "revision", "left")
    return out.select(
        "revision",
        (F.col("_dup").isNull() & (F.col("_long") == 0)).alias("accepted"),
        F.col("ignored_rows").cast("bigint"),
    )


def keyed_log(log: DataFrame, stored: DataFrame | None, natural: str, key: str, order: list[str]) -> DataFrame:
    """``log`` with the surrogate ``key`` of each ``natural`` key: the stored one, or else the place of its first row here.

    A key is thus given once, when a value is first stored, whatever arrives later.
    """
    keys = first_by_order(log, natural, order, []).select(natural, origin_key(*order).alias(key))
    if stored is not None:
        known = stored.groupBy(natural).agg(F.min(key).alias("_known"))
        keys = keys.join(known, natural, "left").select(natural, F.coalesce("_known", key).alias(key))
    return log.join(keys, natural)


def country_log(regiones: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Accepted revision rows with a country: the upsert log of the country dimension, beside the ``stored`` one."""
    rows = region_rows(regiones)
    ok = revision_checks(rows).where("accepted").select("revision")
    listed = rows.where(F.col("country_normalized").isNotNull()).join(ok, "revision", "left_semi")
    return keyed_log(listed, stored, "country_normalized", "pais_key", ["revision", "line_no"])


def country_dimension(log: DataFrame) -> DataFrame:
    """Current countries: the last accepted row per country, plus the UNKNOWN member (key 0)."""
    attrs = [c for c in STG_REGIONES_FIELDS if c != "country_normalized"]
    seed = log.sparkSession.createDataFrame(
        [(0, 0, 0, UNKNOWN) + (None,) * len(attrs)],
        "revision bigint, line_no bigint, pais_key bigint, country_normalized string, "
        + ", ".join(f"{a} string" for a in attrs),
    )
    full = seed.unionByName(log.select("revision", "line_no", "pais_key", "country_normalized", *attrs))
    last = last_by_order(full, "country_normalized", ["revision", "line_no"], ["pais_key", *attrs])
    key = F.when(F.col("country_normalized") == UNKNOWN, F.lit(0).cast("bigint")).otherwise(F.col("pais_key"))
    return last.select(key.alias("pais_key"), "country_normalized", *attrs)


def region_revision_outcomes(regiones: DataFrame) -> DataFrame:
    """Per revision: accepted, countries inserted and overwritten, rows ignored for a blank country."""
    rows = region_rows(regiones)
    checks = revision_checks(rows)
    log = rows.where(F.col("country_normalized").isNotNull()).join(
        checks.where("accepted").select("revision"), "revision", "left_semi"
    )
    first = log.groupBy("country_normalized").agg(F.min("revision").alias("_first"))
    listed = log.select("revision", "country_normalized").distinct().join(first, "country_normalized")
    is_new = (F.col("revision") == F.col("_first")) & (F.col("country_normalized") != F.lit(UNKNOWN))
    counts = listed.groupBy("revision").agg(
        F.count_if(is_new).alias("inserted"), F.count_if(~is_new).alias("updated")
    )
    out = checks.join(counts, "revision", "left")
    return out.select(
        "revision",
        "accepted",
        F.when(F.col("accepted"), F.coalesce("inserted", F.lit(0))).otherwise(0).cast("bigint").alias("inserted"),
        F.when(F.col("accepted"), F.coalesce("updated", F.lit(0))).otherwise(0).cast("bigint").alias("updated"),
        "ignored_rows",
    )


# ---------------------------------------------------------------------------
# Deliveries


def customer_rows(clientes: DataFrame) -> DataFrame:
    """Trimmed customer rows with the integer id (``_id``; null when blank or not a 32-bit integer)."""
    t = clientes.select(
        "delivery_id", "line_no", F.col("cliente_id").alias("_raw_id"),
        *[blank_to_null(c).alias(c) for c in STG_CLIENTES_FIELDS],
    )
    return t.withColumn("_id", F.col("cliente_id").try_cast("int"))


def sales_rows(ventas: DataFrame) -> DataFrame:
    """Trimmed sales rows with parsed values and the ``_loadable`` flag.

    A row is loadable when its grain, order date and product code are non-blank.
    """
    fields = [c for c in ventas.columns if c not in ("delivery_id", "line_no")]
    t = ventas.select("delivery_id", "line_no", *[blank_to_null(c).alias(c) for c in fields])
    parsed = {f"_{c}": F.col(c).try_cast("int") for c in _INT_FIELDS}
    parsed.update({f"_{c}": F.col(c).try_cast(f"decimal({p},2)") for c, p in _DEC_FIELDS.items()})
    parsed["_ts"] = strict_timestamp("orderdate")
    parsed["_id"] = F.col("cliente_id").try_cast("int")
    t = t.withColumns(parsed)
    loadable = (
        F.col("ordernumber").isNotNull()
        & F.col("orderlinenumber").isNotNull()
        & F.col("orderdate").isNotNull()
        & F.col("productcode").isNotNull()
    )
    return t.withColumn("_loadable", loadable)


def stateless_checks(cust: DataFrame, sales: DataFrame) -> DataFrame:
    """``delivery_id, check`` for every check that does not depend on earlier deliveries."""
    cl = TEXT_LIMITS["dim_cliente"]
    c_flags = cust.groupBy("delivery_id").agg(
        F.count_if(F.col("cliente_id").isNotNull() & F.col("_id").isNull()).alias("id_not_integer"),
        F.count_if(F.col("cliente_id").isNotNull() & F.col("nombre").isNull()).alias("name_missing"),
        F.count_if(_any([_longer(c, n) for c, n in cl.items()])).alias("too_long"),
    )
    repeated = (
        cust.where(F.col("_id").isNotNull()).groupBy("delivery_id", "_id").count().where("count > 1")
        .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("id_repeated"))
    )
    s_long = {"productcode": 50, "productline": 100, "status": 50, "dealsize": 30}
    bad_number = _any(
        [F.col(c).isNotNull() & F.col(f"_{c}").isNull() for c in (*_INT_FIELDS, *_DEC_FIELDS)]
    )
    s_flags = sales.groupBy("delivery_id").agg(
        F.count_if(F.col("cliente_id").isNotNull() & F.col("_id").isNull()).alias("id_not_integer"),
        F.count_if(_any([_longer(c, n) for c, n in s_long.items()])).alias("too_long"),
        F.count_if(F.col("orderdate").isNotNull() & F.col("_ts").isNull()).alias("bad_date"),
        F.count_if(F.col("_loadable") & bad_number).alias("bad_number"),
    )
    pairs = (
        sales.where(F.col("productcode").isNotNull())
        .select("delivery_id", "productcode", "productline", F.coalesce(F.col("_msrp").cast("string"), F.col("msrp")).alias("m"))
        .distinct()
        .groupBy("delivery_id", "productcode").count().where("count > 1")
        .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("product_conflict"))
    )

    def stack(df: DataFrame, checks: list[str]) -> DataFrame:
        parts = [df.where(F.col(c) > 0).select("delivery_id", F.lit(c).alias("check")) for c in checks]
        return reduce(lambda a, b: a.unionByName(b), parts)

    return (
        stack(c_flags, ["id_not_integer", "name_missing", "too_long"])
        .unionByName(stack(repeated, ["id_repeated"]))
        .unionByName(stack(s_flags, ["id_not_integer", "too_long", "bad_date", "bad_number"]))
        .unionByName(stack(pairs, ["product_conflict"]))
        .distinct()
    )


def _unknown_refs(refs: DataFrame, first_listing: DataFrame) -> DataFrame:
    """Deliveries with a sale naming an id of ``refs`` that no earlier accepted delivery lists."""
    r = refs.join(first_listing, "_id", "left")
    return r.where(F.col("_first").isNull() | (F.col("_first") >= F.col("delivery_id"))).select("delivery_id").distinct()


@dataclass
class DeliveryOutcome:
    checks: DataFrame  # delivery_id, check (failing checks only)
    accepted: DataFrame  # delivery_id of accepted deliveries


def delivery_checks(ventas: DataFrame, clientes: DataFrame, stored_ids: DataFrame | None = None) -> DeliveryOutcome:
    """Decide which deliveries load and name every check each one fails.

    ``stored_ids`` holds integer customer ids (``_id``) already stored before
    these deliveries (the ``-1`` member is always stored).
    """
    return check_rows(customer_rows(clientes), sales_rows(ventas), stored_ids)


def check_rows(cust: DataFrame, sales: DataFrame, stored_ids: DataFrame | None = None) -> DeliveryOutcome:
    """:func:`delivery_checks` on rows already parsed by :func:`customer_rows` and :func:`sales_rows`."""
    spark = sales.sparkSession
    fails = _materialize(stateless_checks(cust, sales))
    ids = _materialize(
        sales.select("delivery_id").unionByName(cust.select("delivery_id")).distinct()
    )
    own = _materialize(cust.where(F.col("_id").isNotNull()).select("delivery_id", "_id").distinct())
    refs = _materialize(
        sales.where(F.col("_loadable") & F.col("_id").isNotNull()).select("delivery_id", "_id").distinct()
    )
    base = spark.createDataFrame([(-1,)], "_id int")
    if stored_ids is not None:
        base = base.unionByName(stored_ids.select(F.col("_id").cast("int")))
    base = base.distinct().select("_id", F.lit(-(2**62)).cast("bigint").alias("_first"))
    # Ids that the sale's own delivery lists are known whatever else loads. Only the others, and who lists
    # them, are looked at again each time a delivery is rejected.
    refs = _materialize(refs.join(own, ["delivery_id", "_id"], "left_anti"))
    named = refs.select("_id").distinct()
    own = _materialize(own.join(named, "_id", "left_semi"))
    base = _materialize(base.join(named, "_id", "left_semi"))

    candidates = ids.join(fails.select("delivery_id").distinct(), "delivery_id", "left_anti")
    candidates = _materialize(candidates)
    while True:
        listing = own.join(candidates, "delivery_id", "left_semi").groupBy("_id").agg(F.min("delivery_id").alias("_first"))
        first_listing = base.unionByName(listing).groupBy("_id").agg(F.min("_first").alias("_first"))
        unknown = _unknown_refs(refs, first_listing).join(candidates, "delivery_id", "left_semi")
        unknown = _materialize(unknown)
        if unknown.isEmpty():
            break
        candidates = _materialize(candidates.join(unknown, "delivery_id", "left_anti"))

    listing = own.join(candidates, "delivery_id", "left_semi").groupBy("_id").agg(F.min("delivery_id").alias("_first"))
    first_listing = base.unionByName(listing).groupBy("_id").agg(F.min("_first").alias("_first"))
    unknown_all = _unknown_refs(refs, first_listing).select("delivery_id", F.lit("unknown_customer").alias("check"))
    checks = fails.unionByName(unknown_all).distinct()
    return DeliveryOutcome(checks=checks, accepted=candidates)


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small delivery-level table (reliable checkpoint in the shared folder)."""
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------
# What accepted deliveries add to the star


CUSTOMER_LOG_DDL = "cliente_id string, nombre string, ciudad string, pais string, delivery_id bigint, line_no bigint"
PRODUCT_LOG_DDL = (
    "producto_key bigint, delivery_id bigint, productcode string, line_no bigint, productline string, msrp decimal(12,2)"
)
COUNTRY_LOG_DDL = "pais_key bigint, revision bigint, line_no bigint, " + ", ".join(f"{c} string" for c in STG_REGIONES_FIELDS)


def _seeded(customer_log: DataFrame) -> DataFrame:
    """The customer log led by the member for sales without a customer."""
    seed = [(UNKNOWN_CUSTOMER, UNKNOWN, None, None, 0, 0)]
    return customer_log.sparkSession.createDataFrame(seed, CUSTOMER_LOG_DDL).unionByName(customer_log)


def customer_log(cust: DataFrame) -> DataFrame:
    """Customer rows with an id, as the customer dimension stores them."""
    return cust.where(F.col("_id").isNotNull()).select(
        F.col("_id").cast("string").alias("cliente_id"), "nombre", "ciudad", "pais", "delivery_id", "line_no"
    )


def customer_dimension(log: DataFrame) -> DataFrame:
    """Current customers: the last accepted row per id, plus the ``-1`` member."""
    attrs = ["nombre", "ciudad", "pais"]
    return last_by_order(_seeded(log), "cliente_id", ["delivery_id", "line_no"], attrs).select("cliente_id", *attrs)


def product_log(sales: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per delivery and product code (accepted deliveries give a code one line and list price)."""
    coded = sales.where(F.col("productcode").isNotNull()).withColumn("msrp", F.col("_msrp"))
    log = first_by_order(coded, ["delivery_id", "productcode"], ["line_no"], ["productline", "msrp"])
    return keyed_log(log, stored, "productcode", "producto_key", ["delivery_id", "line_no"])


def product_dimension(log: DataFrame) -> DataFrame:
    """Current products: the last accepted line and list price per code."""
    values = ["producto_key", "productline", "msrp"]
    current = last_by_order(log, "productcode", ["delivery_id", "line_no"], values)
    return current.select("producto_key", "productcode", "productline", "msrp")


def observed_dates(sales: DataFrame) -> DataFrame:
    """The date dimension's rows for the order dates of ``sales``, with the first delivery that has each."""
    dates = sales.where(F.col("_ts").isNotNull()).groupBy(F.to_date("_ts").alias("fecha"))
    return dates.agg(F.min("delivery_id").alias("delivery_id")).select(*date_parts(F.col("fecha")), "delivery_id")


def new_facts(sales: DataFrame, products: DataFrame, countries: DataFrame, existing: DataFrame) -> DataFrame:
    """The first loadable row of each grain that ``existing`` facts lack, with its dimension keys."""
    w = Window.partitionBy("_ordernumber", "_orderlinenumber").orderBy("delivery_id", "line_no")
    firsts = sales.where("_loadable").withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    stored_grains = existing.select(
        F.col("ordernumber").alias("_ordernumber"), F.col("orderlinenumber").alias("_orderlinenumber")
    )
    firsts = firsts.join(stored_grains, ["_ordernumber", "_orderlinenumber"], "left_anti")
    known = countries.select(F.col("country_normalized").alias("_country"), "pais_key")
    facts = firsts.join(known, F.col("country_normalized") == F.col("_country"), "left")
    return facts.join(products.select("productcode", "producto_key"), "productcode").select(
        origin_key("delivery_id", "line_no").alias("venta_key"),
        F.col("_ordernumber").alias("ordernumber"),
        F.col("_orderlinenumber").alias("orderlinenumber"),
        date_key(F.to_date("_ts")).alias("fecha_key"),
        "producto_key",
        F.coalesce(F.col("_id").cast("string"), F.lit(UNKNOWN_CUSTOMER)).alias("cliente_id"),
        F.coalesce(F.col("pais_key"), F.lit(0).cast("bigint")).alias("pais_key"),
        F.col("_quantityordered").alias("quantityordered"),
        F.col("_priceeach").alias("priceeach"),
        F.col("_sales").alias("sales"),
        "status",
        "dealsize",
        F.col("_qtr_id").alias("qtr_id"),
        F.col("_month_id").alias("month_id"),
        F.col("_year_id").alias("year_id"),
        "delivery_id",
    )


def source_states(ventas: DataFrame, clientes: DataFrame, regiones: DataFrame) -> DataFrame:
    """``source, id, state``: a fingerprint of the lines of each delivery and revision."""
    parts = [
        wh.fingerprints(rows, key).select(F.lit(source).alias("source"), F.col(key).alias("id"), F.concat(F.lit(name), "state").alias("state"))
        for name, source, key, rows in (
            ("v", "delivery", "delivery_id", ventas), ("c", "delivery", "delivery_id", clientes), ("r", "revision", "revision", regiones)
        )
    ]
    both = reduce(DataFrame.unionByName, parts).groupBy("source", "id")
    return both.agg(F.array_join(F.sort_array(F.collect_list("state")), " ").alias("state"))


# ---------------------------------------------------------------------------
# Persistent, restartable load into a warehouse folder


@dataclass
class StagedStar:
    star: Star
    customer_log: DataFrame  # cliente_id, nombre, ciudad, pais, delivery_id, line_no (accepted rows)
    product_log: DataFrame  # productcode, productline, msrp, delivery_id, line_no (one per code and delivery)
    deliveries: DataFrame  # delivery_id, accepted, loadable_rows, latest (order date)
    outcome: DeliveryOutcome


class StrictWarehouse:
    """A strict star stored as Parquet under ``path``.

    ``load`` applies the revisions and deliveries that the ledger does not list
    yet. It writes the logs of the upserted dimensions, the dates and then the
    facts, each into a part of its own table named for this load, and last the
    ledger, in one file. Readers see only parts that the ledger names: a load
    that stops midway leaves nothing visible, and running it again starts at
    the first unapplied delivery.

    A delivery that arrives after one with a larger id adds what is absent, but
    doesn't overwrite the values of the later one. Surrogate keys are stored when
    a value first comes, so facts keep their products and countries whatever
    arrives later. One load at a time may write.
    """

    TABLES = {
        "dim_pais_region": COUNTRY_LOG_DDL,
        "dim_cliente": CUSTOMER_LOG_DDL,
        "dim_producto": PRODUCT_LOG_DDL,
        "dim_fecha": wh.with_lineage(DIM_FECHA_SCHEMA, "delivery_id"),
        "fact_ventas": wh.with_lineage(FACT_VENTAS_SCHEMA, "delivery_id"),
        "_failed_checks": "delivery_id bigint, check string",
    }
    LEDGER_DDL = "source string, id bigint, accepted boolean, loadable_rows bigint, latest date, state string, load string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = wh.table_path(self.path, "_applied")

    def create(self) -> None:
        """Create the tables and the ledger where absent."""
        for name, schema in self.TABLES.items():
            wh.ensure_table(self.spark, self._part(name, "none"), schema)
        wh.ensure_table(self.spark, self.ledger_path, self.LEDGER_DDL)
        wh.ensure_table(self.spark, f"{self.path}/_sources", "stamp string")

    def follow(self, ventas: DataFrame, clientes: DataFrame, regiones: DataFrame, stamp: str) -> bool:
        """Load what is new in a source whose state as a whole is ``stamp``.

        Returns False, and loads nothing, where a delivery or revision that was
        applied has since been changed or deleted: later values build on it, so
        the source then needs a star of its own.
        """
        self.create()
        seen = wh.read_table(self.spark, f"{self.path}/_sources", "stamp string")
        if not seen.where(F.col("stamp") == stamp).isEmpty():
            return True
        applied = wh.read_table(self.spark, self.ledger_path, self.LEDGER_DDL)
        if not applied.join(source_states(ventas, clientes, regiones), ["source", "id", "state"], "left_anti").isEmpty():
            return False
        self.load(ventas, clientes, regiones)
        wh.append(self.spark.createDataFrame([(stamp,)], "stamp string"), f"{self.path}/_sources")
        return True

    def _part(self, name: str, load: str) -> str:
        return f"{wh.table_path(self.path, name)}/load={load}"

    def _ledger(self, source: str) -> DataFrame:
        return wh.read_table(self.spark, self.ledger_path, self.LEDGER_DDL).where(F.col("source") == source)

    def _table(self, name: str, load: str | None = None) -> DataFrame:
        """Rows of finished loads, and of the running one if given."""
        empty = self.spark.createDataFrame([], self.TABLES[name])
        rows = self.spark.read.schema(empty.withColumn("load", F.lit("")).schema).parquet(wh.table_path(self.path, name))
        finished = wh.read_table(self.spark, self.ledger_path, self.LEDGER_DDL).select("load").distinct()
        if load is not None:
            finished = finished.unionByName(self.spark.createDataFrame([(load,)], "load string"))
        return rows.join(finished, "load", "left_semi").select(*empty.columns)

    def load(self, ventas: DataFrame, clientes: DataFrame, regiones: DataFrame) -> None:
        """Apply new revisions in order, then new deliveries in ascending ``delivery_id``."""
        self.create()
        load = uuid.uuid4().hex
        revisions = regiones.join(self._ledger("revision").select(F.col("id").alias("revision")), "revision", "left_anti")
        done = self._ledger("delivery").select(F.col("id").alias("delivery_id"))
        # Parse every new line once: all checks and tables are derived from these stored rows.
        cust = wh.stored(customer_rows(clientes.join(done, "delivery_id", "left_anti")), "strict-customer-rows")
        sales = wh.stored(sales_rows(ventas.join(done, "delivery_id", "left_anti")), "strict-sales-rows")
        if revisions.isEmpty() and cust.isEmpty() and sales.isEmpty():
            return
        if not sales.where(~origin_in_range("delivery_id", "line_no")).isEmpty():
            raise ValueError("delivery_id must lie in [0, 2^31) and line_no in [0, 2^32) to key stored rows")

        known_ids = self._table("dim_cliente").select(F.col("cliente_id").cast("int").alias("_id")).distinct()
        outcome = check_rows(cust, sales, known_ids)
        good_cust = cust.join(outcome.accepted, "delivery_id", "left_semi")
        good_sales = sales.join(outcome.accepted, "delivery_id", "left_semi")

        def write(name: str, rows: DataFrame) -> None:
            rows.select(*self.spark.createDataFrame([], self.TABLES[name]).columns).write.parquet(self._part(name, load))

        write("_failed_checks", outcome.checks)
        write("dim_pais_region", country_log(revisions, self._table("dim_pais_region")))
        write("dim_cliente", customer_log(good_cust))
        write("dim_producto", product_log(good_sales, self._table("dim_producto")))
        write("dim_fecha", insert_if_absent(observed_dates(good_sales), self._table("dim_fecha"), ["fecha_key"]))
        # Facts join the current dimensions as stored tables: Spark knows their real size, so it broadcasts
        # what fits instead of shuffling facts by a country that may hold many.
        products = wh.stored(product_dimension(self._table("dim_producto", load)), "strict-products")
        countries = wh.stored(country_dimension(self._table("dim_pais_region", load)), "strict-countries")
        write("fact_ventas", new_facts(good_sales, products, countries, self._table("fact_ventas")))

        loadable = good_sales.groupBy("delivery_id").agg(
            F.count_if("_loadable").alias("loadable_rows"), F.max(F.to_date("_ts")).alias("latest")
        )
        applied = (
            sales.select("delivery_id").unionByName(cust.select("delivery_id")).distinct()
            .join(outcome.accepted.withColumn("accepted", F.lit(True)), "delivery_id", "left")
            .join(loadable, "delivery_id", "left")
            .select(F.lit("delivery").alias("source"), F.col("delivery_id").alias("id"),
                    F.coalesce("accepted", F.lit(False)).alias("accepted"), F.coalesce("loadable_rows", F.lit(0)).alias("loadable_rows"), "latest")
        )
        seen = revision_checks(region_rows(revisions)).select(
            F.lit("revision").alias("source"), F.col("revision").alias("id"), "accepted",
            F.lit(0).cast("bigint").alias("loadable_rows"), F.lit(None).cast("date").alias("latest"),
        )
        entries = applied.unionByName(seen).join(source_states(ventas, clientes, regiones), ["source", "id"])
        entries = entries.withColumn("load", F.lit(load)).select(*self._ledger("delivery").columns)
        wh.append(entries.repartition(1), self.ledger_path)

    def history(self) -> tuple[DataFrame, DataFrame]:
        """Dated values of products and customers, stored as tables."""
        staged = self.staged()
        dates = wh.stored(valid_from(staged.deliveries), "strict-dates")
        order = ["delivery_id", "line_no"]
        products = periods(staged.product_log, "productcode", order, dates, ["productline", "msrp"])
        # The member for sales without a customer is there before every delivery, unless one lists it.
        listed = staged.customer_log.where(F.col("cliente_id") == UNKNOWN_CUSTOMER).isEmpty()
        customers = periods(staged.customer_log, "cliente_id", order, dates, ["nombre", "ciudad", "pais"])
        if listed:
            member = [(UNKNOWN_CUSTOMER, None, UNKNOWN, None, None, None)]
            customers = customers.unionByName(self.spark.createDataFrame(member, customers.schema))
        return wh.stored(products, "product-history"), wh.stored(customers, "customer-history")

    def staged(self) -> StagedStar:
        """The star as it is now, with the logs and outcomes behind it."""
        customers, products = self._table("dim_cliente"), self._table("dim_producto")
        star = Star(
            dim_fecha=self._table("dim_fecha"),
            dim_producto=product_dimension(products),
            dim_cliente=customer_dimension(customers),
            dim_pais_region=country_dimension(self._table("dim_pais_region")),
            fact_ventas=self._table("fact_ventas"),
        )
        deliveries = self._ledger("delivery").select(F.col("id").alias("delivery_id"), "accepted", "loadable_rows", "latest")
        outcome = DeliveryOutcome(self._table("_failed_checks"), deliveries.where("accepted").select("delivery_id"))
        return StagedStar(star, customers, products, deliveries, outcome)


def staged_star(ventas: DataFrame, clientes: DataFrame, regiones: DataFrame) -> StagedStar:
    """The star that the strict loader stores from empty, in a new folder."""
    store = StrictWarehouse(ventas.sparkSession, wh.new_work_dir(ventas.sparkSession, "strict"))
    store.load(ventas, clientes, regiones)
    return store.staged()


def middle_delivery(ventas: DataFrame, clientes: DataFrame) -> int | None:
    """The last delivery of the first half, which has one more than the second if their number is odd."""
    ids = ventas.select("delivery_id").unionByName(clientes.select("delivery_id")).distinct()
    middle = ids.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delivery_id)").cast("bigint").alias("id"))
    return middle.first().id


def described_facts(star: Star) -> DataFrame:
    """:func:`staged_fact_rows` with the current attributes of product, customer and region."""
    p = star.dim_producto.select("productcode", "productline", "msrp")
    c = star.dim_cliente.select("cliente_id", "nombre", "ciudad")
    r = star.dim_pais_region.select("country_normalized", "region", "subregion")
    facts = staged_fact_rows(star).join(p, "productcode", "left").join(c, "cliente_id", "left")
    return facts.join(r, "country_normalized", "left")


def valid_from(deliveries: DataFrame) -> DataFrame:
    """``delivery_id, desde``: the date from which each accepted delivery's values hold.

    This is the latest order date in it or in accepted deliveries before it;
    null, for before all dates, where there is none. ``deliveries`` has one row
    per delivery, with its ``latest`` order date.
    """
    before = Window.orderBy("delivery_id")
    return deliveries.where("accepted").select("delivery_id", F.max("latest").over(before).alias("desde"))


def periods(log: DataFrame, key: str, order: list[str], dates: DataFrame, values: list[str]) -> DataFrame:
    """Dated history of a dimension: one row per ``key`` and period, with the values valid ``desde`` to before ``hasta``.

    Deliveries that take effect on the same date leave one row, that of the
    last. The first period of a key has no start and the last no end.
    """
    dated = log.join(dates, "delivery_id")
    last = last_by_order(dated, [key, "desde"], order, values)
    # The first delivery that lists a key also holds for the time before it.
    first = first_by_order(dated, key, order, ["desde", *values]).where("desde IS NOT NULL").withColumn("desde", F.lit(None).cast("date"))
    rows = last.select(key, "desde", *values).unionByName(first.select(key, "desde", *values))
    following = Window.partitionBy(key).orderBy(F.asc_nulls_first("desde"))
    return rows.withColumn("hasta", F.lead("desde").over(following))


def facts_as_of_order_date(staged: StagedStar, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each stored fact with the product and customer values valid on its order date, and today's list price.

    ``products`` and ``customers`` are histories by :func:`periods`. Each fact
    meets the few periods of its own product and customer and keeps the one that
    holds its date.
    """
    fecha = F.to_date(F.col("fecha_key").cast("string"), "yyyyMMdd")
    now = staged.star.dim_producto.select("producto_key", "productcode", F.col("msrp").alias("msrp_now"))
    facts = staged.star.fact_ventas.select("ordernumber", "orderlinenumber", fecha.alias("fecha"), "producto_key", "cliente_id")
    facts = facts.join(now, "producto_key")

    def valid(history: DataFrame, key: str) -> Column:
        holds = F.coalesce(history["desde"] <= facts["fecha"], F.lit(True)) & F.coalesce(facts["fecha"] < history["hasta"], F.lit(True))
        return (facts[key] == history[key]) & holds

    out = facts.join(products, valid(products, "productcode"), "left").join(customers, valid(customers, "cliente_id"), "left")
    return out.select(
        "ordernumber", "orderlinenumber", "fecha", facts["productcode"], "productline", "msrp", "msrp_now",
        facts["cliente_id"], "nombre", "ciudad", "pais",
    )


def staged_fact_rows(star: Star) -> DataFrame:
    """Stored strict facts with natural keys (product code and country text)."""
    p = star.dim_producto.select("producto_key", "productcode")
    c = star.dim_pais_region.select("pais_key", "country_normalized")
    return star.fact_ventas.join(p, "producto_key").join(c, "pais_key").select(
        "ordernumber", "orderlinenumber", "fecha_key", "productcode", "cliente_id", "country_normalized",
        "quantityordered", "priceeach", "sales", "status", "dealsize", "qtr_id", "month_id", "year_id",
        "delivery_id",
    )


def delivery_summary(staged: StagedStar) -> DataFrame:
    """Per delivery: accepted, customers and products inserted or overwritten, dates and facts added."""

    def new_and_updated(log: DataFrame, key: str, prefix: str, seeded: list[str]) -> DataFrame:
        listed = log.select("delivery_id", key).distinct()
        first = listed.groupBy(key).agg(F.min("delivery_id").alias("_first"))
        j = listed.join(first, key)
        is_new = (F.col("delivery_id") == F.col("_first")) & ~F.col(key).isin(*seeded) if seeded else (
            F.col("delivery_id") == F.col("_first")
        )
        return j.groupBy("delivery_id").agg(
            F.count_if(is_new).alias(f"{prefix}_new"), F.count_if(~is_new).alias(f"{prefix}_updated")
        )

    cust = new_and_updated(staged.customer_log, "cliente_id", "customers", [UNKNOWN_CUSTOMER])
    prod = new_and_updated(staged.product_log, "productcode", "products", [])
    dates = staged.star.dim_fecha.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("dates_new"))
    facts = staged.star.fact_ventas.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("facts_new"))
    out = staged.deliveries
    for part in (cust, prod, dates, facts):
        out = out.join(part, "delivery_id", "left")
    ok = F.col("accepted")
    counts = ["customers_new", "customers_updated", "products_new", "products_updated", "dates_new", "facts_new"]
    cols = [F.col("delivery_id"), ok.alias("accepted")]
    cols += [F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in counts]
    cols.append(
        F.when(ok, F.col("loadable_rows") - F.coalesce(F.col("facts_new"), F.lit(0)))
        .otherwise(0)
        .cast("bigint")
        .alias("facts_skipped")
    )
    return out.select(*cols)


def customer_attribute_changes(staged: StagedStar) -> DataFrame:
    """Per customer and accepted delivery where name, city or country changed from the stored value.

    A window per customer over its accepted listings (one per delivery), so a
    customer's history is at most one row per delivery.
    """
    log = _seeded(staged.customer_log)
    w = Window.partitionBy("cliente_id").orderBy("delivery_id", "line_no")
    prev = log.select(
        "*",
        F.lag("nombre").over(w).alias("_n"),
        F.lag("ciudad").over(w).alias("_c"),
        F.lag("pais").over(w).alias("_p"),
        F.lag("delivery_id").over(w).alias("_d"),
    ).where(F.col("_d").isNotNull())
    name_changed = ~F.col("nombre").eqNullSafe(F.col("_n"))
    city_changed = ~F.col("ciudad").eqNullSafe(F.col("_c"))
    country_changed = ~F.col("pais").eqNullSafe(F.col("_p"))
    return prev.where(name_changed | city_changed | country_changed).select(
        "cliente_id",
        "delivery_id",
        F.col("_c").alias("old_ciudad"),
        F.col("ciudad").alias("new_ciudad"),
        name_changed.alias("name_changed"),
        country_changed.alias("country_changed"),
    )


def productline_totals(star: Star) -> DataFrame:
    """Order lines and sales per product line (null is a group), largest total first."""
    per = star.fact_ventas.groupBy("producto_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s")
    )
    j = per.join(star.dim_producto.select("producto_key", "productline"), "producto_key", "left")
    out = j.groupBy("productline").agg(
        F.sum("n").cast("bigint").alias("order_lines"), F.coalesce(F.sum("s"), F.lit(0)).cast(SUM_TYPE).alias("total_sales")
    )
    return out.orderBy(F.desc("total_sales"), F.asc_nulls_first("productline"))


def sales_by_region(star: Star) -> DataFrame:
    """Lines, sales and countries per region and subregion (nulls form their own group)."""
    per = star.fact_ventas.groupBy("pais_key").agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"))
    j = per.join(star.dim_pais_region.select("pais_key", "country_normalized", "region", "subregion"), "pais_key", "left")
    return j.groupBy("region", "subregion").agg(
        F.sum("n").cast("bigint").alias("order_lines"),
        F.coalesce(F.sum("s"), F.lit(0)).cast(SUM_TYPE).alias("total_sales"),
        F.count_distinct("country_normalized").alias("countries"),
    )


def unmatched_countries(ventas: DataFrame, regiones: DataFrame) -> DataFrame:
    """Sales countries absent from the country reference, with rows and deliveries."""
    ref = country_dimension(country_log(regiones)).where(F.col("country_normalized") != UNKNOWN)
    s = ventas.select("delivery_id", blank_to_null("country_normalized").alias("country"))
    missing = s.join(ref.select(F.col("country_normalized").alias("country")), "country", "left_anti")
    return missing.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("delivery_id").alias("deliveries")
    )


def customer_id_collisions(clientes: DataFrame) -> DataFrame:
    """Per delivery and integer id listed on two or more customer rows: the raw texts and lines."""
    c = customer_rows(clientes).where(F.col("_id").isNotNull())
    return c.groupBy("delivery_id", "_id").agg(
        F.sort_array(F.collect_set("_raw_id")).alias("texts"), F.count(F.lit(1)).alias("lines")
    ).where("lines >= 2").select("delivery_id", F.col("_id").cast("string").alias("cliente_id"), "texts", "lines")
