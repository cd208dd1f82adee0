"""Lenient star load: raw order-line files into the five-table star.

Semantics. Files (``batch_id``) are applied in ascending order. Each file is
cleaned alone (first line per grain within the file, bad dates dropped,
numbers coerced, text filled). A file whose cleaned rows break a rule
(missing or out-of-range grain, over-long text, money overflow) is rejected
whole and adds nothing. An accepted file adds each absent date, product code,
customer key and exact country text, its first row winning, and each grain
not stored yet becomes a fact. Stored rows never change.

Plan. Applying files one after another under "first stored wins" gives the
same result as one set-based pass in which, per key, the first accepted row
in ``(batch_id, line_no)`` order wins. So any number of pending files load
as one step: a per-file window, a per-file validation aggregate, partial
aggregates per dimension key, one window per grain, and anti joins against
what is already stored. Restarts and replays are idempotent because every
write is an insert-if-absent and a ledger records finished files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.operators.checks import lenient_batch_violations
from starloom.operators.clean import clean_rows
from starloom.operators.merge import insert_if_absent, origin_in_range
from starloom.operators.star import (
    Star,
    country_candidates,
    customer_candidates,
    date_candidates,
    dim_date_rows,
    fact_candidates,
    product_candidates,
)
from starloom.schemas import RAW_FIELDS, STAR_KEYS, STAR_SCHEMAS, STAR_TABLES
from starloom.sources import warehouse as wh

LINEAGE = "batch_id"

LEDGER_SCHEMA_DDL = (
    "batch_id bigint, accepted boolean, clean_rows bigint, new_dates bigint, new_products bigint, "
    "new_customers bigint, new_countries bigint, new_facts bigint, skipped_facts bigint, attempt bigint"
)
QUARANTINE_DDL = "batch_id bigint, line_no bigint, source_file string, reasons array<string>, attempt bigint"


@dataclass
class LenientStep:
    """What one load step computes, before anything is written."""

    clean: DataFrame  # per-file cleaned rows of every file in the step
    violations: DataFrame  # batch_id, check, violations
    accepted: DataFrame  # cleaned rows of accepted files
    new: Star  # rows to add, each with its batch_id lineage


def _stored_keys(existing: Star | None, table: str, cols: list[str]) -> DataFrame | None:
    return None if existing is None else existing.table(table).select(*cols)


def lenient_step(raw: DataFrame, existing: Star | None = None) -> LenientStep:
    """Plan the load of every file in ``raw`` against the ``existing`` star (None: empty)."""
    return step_from_clean(clean_rows(raw, per_batch=True), existing)


def step_from_clean(clean: DataFrame, existing: Star | None = None) -> LenientStep:
    """:func:`lenient_step` on rows already cleaned per file by ``clean_rows(per_batch=True)``."""
    violations = lenient_batch_violations(clean)
    accepted = accepted_rows(clean, violations)
    new = new_dimensions(accepted, existing)
    # Keys of every product and country the fact may point at: stored or new in this step.
    products, countries = new["dim_producto"], new["dim_pais_region"]
    if existing is not None:
        products = existing.dim_producto.unionByName(products)
        countries = existing.dim_pais_region.unionByName(countries)
    facts = new_facts(accepted, products, countries, existing)
    return LenientStep(clean=clean, violations=violations, accepted=accepted, new=Star(**new, fact_ventas=facts))


def accepted_rows(clean: DataFrame, violations: DataFrame) -> DataFrame:
    """Cleaned rows of files without violations."""
    return clean.join(violations.select("batch_id").distinct(), "batch_id", "left_anti")


def new_dimensions(accepted: DataFrame, existing: Star | None) -> dict[str, DataFrame]:
    """Per dimension table, the rows that the accepted lines add to it."""
    candidates = {
        "dim_fecha": (dim_date_rows(date_candidates(accepted)), "fecha_key"),
        "dim_producto": (product_candidates(accepted), "productcode"),
        "dim_cliente": (customer_candidates(accepted), "cliente_id"),
        "dim_pais_region": (country_candidates(accepted), "country_normalized"),
    }
    return {
        name: insert_if_absent(rows, _stored_keys(existing, name, [key]), [key]).select(
            *[f.name for f in STAR_SCHEMAS[name].fields], LINEAGE
        )
        for name, (rows, key) in candidates.items()
    }


def new_facts(accepted: DataFrame, products: DataFrame, countries: DataFrame, existing: Star | None) -> DataFrame:
    """Facts that the accepted lines add, with the keys of their products and countries."""
    grain = ["ordernumber", "orderlinenumber"]
    facts = insert_if_absent(fact_candidates(accepted), _stored_keys(existing, "fact_ventas", grain), grain)
    return (
        facts.join(products.select("productcode", "producto_key"), "productcode", "left")
        .join(countries.select("country_normalized", "pais_key"), "country_normalized", "left")
        .select(*[f.name for f in STAR_SCHEMAS["fact_ventas"].fields], LINEAGE)
    )


def lenient_star(raw: DataFrame) -> Star:
    """The star that loading every file of ``raw`` into an empty warehouse stores (lazy, no writes)."""
    return lenient_step(raw).new


def batch_validation_report(raw: DataFrame) -> DataFrame:
    """Per raw file and failing check, the number of cleaned rows that break it."""
    return lenient_step(raw).violations


def stored_fact_rows(star: Star) -> DataFrame:
    """Stored facts with natural keys: grain, date, product as stored, customer, country, measures."""
    f = star.fact_ventas
    p = star.dim_producto.select("producto_key", "productcode", "productline", "msrp")
    c = star.dim_pais_region.select("pais_key", F.col("country_normalized").alias("country"))
    return (
        f.join(p, "producto_key", "left")
        .join(c, "pais_key", "left")
        .select(
            "ordernumber",
            "orderlinenumber",
            F.make_date(
                (F.col("fecha_key") / 10000).cast("int"),
                (F.col("fecha_key") / 100 % 100).cast("int"),
                (F.col("fecha_key") % 100).cast("int"),
            ).alias("fecha"),
            "productcode",
            "productline",
            "msrp",
            "cliente_id",
            "country",
            "quantityordered",
            "priceeach",
            "sales",
            "status",
            "dealsize",
            LINEAGE,
        )
    )


def quarantine_rows(raw: DataFrame, violations: DataFrame) -> DataFrame:
    """Every distinct raw line of a rejected file, with the sorted checks the file fails."""
    reasons = violations.groupBy("batch_id").agg(F.sort_array(F.collect_set("check")).alias("reasons"))
    # Rows sharing (batch_id, line_no) are copies of one line, so one survivor per pair.
    lines = raw.select("batch_id", "line_no", "source_file").join(reasons, "batch_id")
    return lines.dropDuplicates(["batch_id", "line_no"]).select("batch_id", "line_no", "source_file", "reasons")


def batch_counts(raw: DataFrame, clean: DataFrame, violations: DataFrame, new: Star) -> DataFrame:
    """Per file of ``raw``: accepted flag, cleaned rows and rows first stored per table.

    Counts come from the lineage column of the rows the step adds, so they
    describe what each file contributed.
    """
    ids = raw.select("batch_id").distinct()
    rejected = violations.select("batch_id").distinct().withColumn("_rejected", F.lit(True))
    clean_n = clean.groupBy("batch_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    per_table = []
    names = {
        "dim_fecha": "new_dates",
        "dim_producto": "new_products",
        "dim_cliente": "new_customers",
        "dim_pais_region": "new_countries",
        "fact_ventas": "new_facts",
    }
    out = ids.join(rejected, "batch_id", "left").join(clean_n, "batch_id", "left")
    for table, col in names.items():
        per_table = new.table(table).groupBy(LINEAGE).agg(F.count(F.lit(1)).alias(col))
        out = out.join(per_table, "batch_id", "left")
    acc = F.col("_rejected").isNull()
    cols = [F.col("batch_id"), acc.alias("accepted"), F.coalesce("clean_rows", F.lit(0)).alias("clean_rows")]
    cols += [F.when(acc, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in names.values()]
    out = out.select(*cols)
    return out.withColumn(
        "skipped_facts",
        F.when(F.col("accepted"), F.col("clean_rows") - F.col("new_facts")).otherwise(0).cast("bigint"),
    ).withColumn("clean_rows", F.col("clean_rows").cast("bigint"))


def batch_load_audit(raw: DataFrame) -> DataFrame:
    """Per raw file in load order: accepted, cleaned rows, rows first stored per table, skipped facts."""
    step = lenient_step(raw)
    return batch_counts(raw, step.clean, step.violations, step.new).orderBy("batch_id")


# ---------------------------------------------------------------------------
# Persistent, restartable load into a warehouse folder


class LenientWarehouse:
    """A lenient star stored as Parquet under ``path``, with a file ledger and a quarantine.

    ``load(raw)`` applies every file of ``raw`` that the ledger does not list
    yet, ``batches_per_step`` files per step (all pending files when None).
    Each step writes quarantined lines, then dimensions, then facts, then its
    ledger rows. Every write is an insert-if-absent, so a step interrupted at
    any point is completed by running ``load`` again, and a finished file is
    never applied twice.

    A rejected file may be sent again: ``raw`` then has a column ``attempt``
    (without it, every file is attempt 1). Attempts apply in ascending order,
    each after all files of the attempt before. Once one attempt of a file has
    loaded, its other attempts are ignored and its lines leave the quarantine.

    ``withdraw(raw, batch_id)`` takes a loaded file back out.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = wh.table_path(self.path, "_batches")
        self.quarantine_path = wh.table_path(self.path, "_quarantine")
        self.withdrawn_path = wh.table_path(self.path, "_withdrawn")

    # -- tables -------------------------------------------------------------
    def create(self) -> None:
        """Create the star tables, the ledger, the quarantine and the list of withdrawn files where absent."""
        wh.ensure_star(self.spark, self.path, LINEAGE)
        wh.ensure_table(self.spark, self.ledger_path, LEDGER_SCHEMA_DDL)
        wh.ensure_table(self.spark, self.quarantine_path, QUARANTINE_DDL)
        wh.ensure_table(self.spark, self.withdrawn_path, "batch_id bigint")

    def star(self) -> Star:
        """The five tables without the rows of withdrawn files."""
        star, gone = wh.read_star(self.spark, self.path, LINEAGE), self.withdrawn()
        if gone.isEmpty():
            return star
        return Star(**{n: t.join(gone, LINEAGE, "left_anti").select(*t.columns) for n, t in star.tables().items()})

    def ledger(self) -> DataFrame:
        """One row per applied file and attempt; withdrawn files stay listed, so they never load again."""
        return wh.read_table(self.spark, self.ledger_path, LEDGER_SCHEMA_DDL)

    def withdrawn(self) -> DataFrame:
        return wh.read_table(self.spark, self.withdrawn_path, "batch_id bigint")

    def quarantine(self) -> DataFrame:
        """Lines of rejected files of which no attempt has loaded."""
        return self._quarantined().join(self._loaded(), "batch_id", "left_anti")

    def _quarantined(self) -> DataFrame:
        return wh.read_table(self.spark, self.quarantine_path, QUARANTINE_DDL)

    def _loaded(self) -> DataFrame:
        return self.ledger().where("accepted").select("batch_id")

    # -- loading ------------------------------------------------------------
    def pending(self, raw: DataFrame) -> DataFrame:
        """Raw rows of files that the ledger does not list, unless another attempt of the file has loaded."""
        applied = self.ledger().select("batch_id", "attempt")
        return _with_attempt(raw).join(applied, ["batch_id", "attempt"], "left_anti").join(
            self._loaded(), "batch_id", "left_anti"
        )

    def load(self, raw: DataFrame, batches_per_step: int | None = None) -> None:
        """Apply all pending files of ``raw`` in ascending ``attempt``, then ``batch_id``."""
        self.create()
        raw = _with_attempt(raw)
        attempts = self.pending(raw).select("attempt").distinct().orderBy("attempt").collect()
        for attempt in [r.attempt for r in attempts]:
            self._load_attempt(raw.where(F.col("attempt") == attempt), attempt, batches_per_step)

    def _load_attempt(self, raw: DataFrame, attempt: int, batches_per_step: int | None) -> None:
        if batches_per_step is None:
            pending = self.pending(raw)
            if not pending.select("batch_id").isEmpty():
                self.load_step(pending, attempt)
            return
        ids = [r.batch_id for r in self.pending(raw).select("batch_id").distinct().orderBy("batch_id").collect()]
        for i in range(0, len(ids), batches_per_step):
            chunk = ids[i : i + batches_per_step]
            self.load_step(self.pending(raw.where(F.col("batch_id").between(chunk[0], chunk[-1]))), attempt)

    def load_step(self, raw: DataFrame, attempt: int = 1) -> None:
        """Apply the files of ``raw``, all of one attempt and none of them in the ledger, as one step."""
        raw = raw.select("batch_id", "line_no", "source_file", "landed_at", *RAW_FIELDS)
        bounds = raw.agg(F.count_if(~origin_in_range("batch_id", "line_no")).alias("bad")).first()
        if bounds.bad:
            raise ValueError("batch_id must lie in [0, 2^31) and line_no in [0, 2^32) to key stored rows")
        number = F.lit(attempt).cast("bigint")
        # Clean and validate once: every table of the step is derived from these stored rows.
        clean = wh.stored(clean_rows(raw, per_batch=True), "lenient-clean")
        violations = wh.stored(lenient_batch_violations(clean), "lenient-violations")
        rejected = quarantine_rows(raw, violations).withColumn("attempt", number)
        wh.append(
            insert_if_absent(rejected, self._quarantined(), ["batch_id", "line_no", "attempt"]), self.quarantine_path
        )
        self._add(accepted_rows(clean, violations))
        # Count what each file stored from the lineage of the tables as they are now.
        stored = self.star()
        in_step = raw.select("batch_id").distinct()
        lineage_rows = Star(**{n: stored.table(n).join(in_step, LINEAGE, "left_semi") for n in STAR_TABLES})
        counts = batch_counts(raw, clean, violations, lineage_rows).withColumn("attempt", number)
        wh.append(insert_if_absent(counts, self.ledger(), ["batch_id", "attempt"]), self.ledger_path)

    def _add(self, accepted: DataFrame, replaced: Star | None = None) -> None:
        """Store what the accepted lines add to the star, dimensions first.

        A dimension row that takes the place of one in ``replaced`` keeps its surrogate key.
        """
        for name, rows in new_dimensions(accepted, self.star()).items():
            if replaced is not None:
                rows = _keep_surrogate_keys(name, rows, replaced.table(name))
            wh.append(rows, wh.table_path(self.path, name))
        # Facts join the dimensions as stored: Spark knows their real size and broadcasts only what fits.
        star = self.star()
        facts = new_facts(accepted, star.dim_producto, star.dim_pais_region, star)
        wh.append(facts, wh.table_path(self.path, "fact_ventas"))

    # -- withdrawing --------------------------------------------------------
    def withdraw(self, raw: DataFrame, batch_id: int) -> None:
        """Take one loaded file out of the star, as if it had never been loaded.

        ``raw`` holds the lines of all loaded files. The file's rows are hidden
        from every table, then the other accepted files add what it had kept
        out: facts of the same grain, and dimension rows with their own values
        under the surrogate key that facts already point at. Stored rows are
        not rewritten. A withdrawal that was stopped is completed by running it
        again; one that was completed changes nothing.
        """
        self.create()
        one = self.spark.createDataFrame([(batch_id,)], "batch_id bigint")
        wh.append(insert_if_absent(one, self.withdrawn(), ["batch_id"]), self.withdrawn_path)
        stored = wh.read_star(self.spark, self.path, LINEAGE)
        replaced = Star(**{n: t.where(F.col(LINEAGE) == batch_id) for n, t in stored.tables().items()})
        kept = self.ledger().where("accepted").join(self.withdrawn(), "batch_id", "left_anti")
        others = _with_attempt(raw).join(kept.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi")
        self._add(wh.stored(clean_rows(others, per_batch=True), "lenient-clean"), replaced)


def _with_attempt(raw: DataFrame) -> DataFrame:
    return raw if "attempt" in raw.columns else raw.withColumn("attempt", F.lit(1).cast("bigint"))


def _keep_surrogate_keys(table: str, rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """``rows`` of a dimension under the surrogate keys that ``replaced`` has for the same natural keys."""
    if len(STAR_KEYS[table]) == 1:  # the natural key is the only one
        return rows
    (surrogate,), (natural,) = STAR_KEYS[table]
    old = replaced.select(natural, F.col(surrogate).alias("_old"))
    return rows.join(old, natural, "left").withColumn(surrogate, F.coalesce("_old", surrogate)).select(*rows.columns)


def facts_with_attempt(store: LenientWarehouse) -> DataFrame:
    """:func:`stored_fact_rows` with the attempt of the file that stored each fact."""
    loaded = store.ledger().where("accepted").select("batch_id", "attempt")
    facts = stored_fact_rows(store.star())
    return facts.join(loaded, "batch_id").select(*facts.columns, "attempt")


def largest_file(ledger: DataFrame) -> int | None:
    """The file that stored the most facts, the smallest id on a tie; None where no file stored any."""
    top = ledger.where("new_facts > 0").orderBy(F.desc("new_facts"), "batch_id").select("batch_id").first()
    return top and top.batch_id


def surrogate_key_rows(star: Star) -> DataFrame:
    """``tabla, natural_key, surrogate_key`` for stored products, countries and facts."""
    products = star.dim_producto.select(
        F.lit("dim_producto").alias("tabla"), F.col("productcode").alias("natural_key"),
        F.col("producto_key").alias("surrogate_key"),
    )
    countries = star.dim_pais_region.select(
        F.lit("dim_pais_region").alias("tabla"), F.col("country_normalized").alias("natural_key"),
        F.col("pais_key").alias("surrogate_key"),
    )
    facts = star.fact_ventas.select(
        F.lit("fact_ventas").alias("tabla"),
        F.concat_ws("-", F.col("ordernumber").cast("string"), F.col("orderlinenumber").cast("string")).alias(
            "natural_key"
        ),
        F.col("venta_key").alias("surrogate_key"),
    )
    return products.unionByName(countries).unionByName(facts)
