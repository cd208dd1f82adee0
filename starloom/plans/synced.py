"""A lenient star that follows its raw files: new files load, changed ones are replaced, deleted ones leave.

Semantics. After every :meth:`SyncedWarehouse.sync` the star equals the one that
loading all present files from empty gives: each order line, product, customer,
country and date takes the values of the first accepted file that has it, even
if that file came last. Rows that stay keep their surrogate keys.

Plan. The state of every loaded file is stored and compared with the files as
they are, so only changed files are cleaned. Their cleaned rows are kept. A row
of the star is touched only if its file changed or if a changed file has its
key; its successor is chosen among the kept cleaned rows with these keys.
Tables are only appended to: a row that is replaced is listed as gone, not
rewritten. Each step writes into parts named for it and shows them by one entry
in the list of steps, so a step that stopped midway leaves nothing visible, and
every earlier state of the star can still be read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.checks import lenient_batch_violations
from starloom.operators.clean import clean_rows
from starloom.operators.merge import LINE_BITS
from starloom.operators.star import (
    Star,
    country_candidates,
    customer_candidates,
    date_candidates,
    dim_date_rows,
    fact_candidates,
    product_candidates,
)
from starloom.plans.lenient import LINEAGE, accepted_rows, batch_counts, quarantine_rows
from starloom.schemas import RAW_FIELDS, STAR_SCHEMAS, STAR_TABLES, SUM_TYPE
from starloom.sources import warehouse as wh

#: Per table: its candidates among cleaned rows, and its natural key there.
BUILDERS = {
    "dim_fecha": (lambda rows: dim_date_rows(date_candidates(rows)), {"fecha_key": "year(orderdate) * 10000 + month(orderdate) * 100 + day(orderdate)"}),
    "dim_producto": (product_candidates, {"productcode": "productcode"}),
    "dim_cliente": (customer_candidates, {"cliente_id": "customer_id"}),
    "dim_pais_region": (country_candidates, {"country_normalized": "country"}),
    "fact_ventas": (fact_candidates, {"ordernumber": "ordernumber", "orderlinenumber": "orderlinenumber"}),
}
NUMBERED = {"dim_producto": "producto_key", "dim_pais_region": "pais_key"}

STEPS_DDL = "number bigint, load string, stamp string, cause bigint, replaced boolean"
FILES_DDL = "batch_id bigint, state string, accepted boolean, number bigint"
QUARANTINE_DDL = "batch_id bigint, line_no bigint, source_file string, reasons array<string>"
FIGURES_DDL = f"batch_id bigint, producto_key bigint, productline string, order_lines bigint, total_sales {SUM_TYPE.simpleString()}"


def grain_key() -> Column:
    """Both parts of an order line's grain in one number: the same in every load, and unique."""
    return F.shiftleft(F.col("ordernumber").cast("bigint"), LINE_BITS).bitwiseOR(
        F.col("orderlinenumber").cast("bigint").bitwiseAND(F.lit(2**LINE_BITS - 1))
    )


class SyncedWarehouse:
    """The star, the cleaned rows and the file states, stored as Parquet under ``path``. One sync at a time may write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = {name: wh.with_lineage(STAR_SCHEMAS[name], LINEAGE) for name in STAR_TABLES}
        for name in STAR_TABLES:
            keys = [f for f in STAR_SCHEMAS[name].fields if f.name in BUILDERS[name][1]]
            self.schemas[f"_gone_{name}"] = T.StructType([*keys, T.StructField("gone_load", T.StringType())])
        self.schemas |= {"_files": FILES_DDL, "_quarantine": QUARANTINE_DDL, "_figures": FIGURES_DDL}

    # -- stored tables ------------------------------------------------------
    def _steps(self, until: int | None = None) -> list:
        """Finished steps in order. There is one row per sync that changed something."""
        wh.ensure_table(self.spark, f"{self.path}/_steps", STEPS_DDL)
        steps = wh.read_table(self.spark, f"{self.path}/_steps", STEPS_DDL).orderBy("number").collect()
        return [s for s in steps if until is None or s.number <= until]

    def _write(self, name: str, load: str, rows: DataFrame) -> DataFrame:
        path = f"{self.path}/{name}/load={load}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _rows(self, name: str, loads: list[str], schema=None) -> DataFrame:
        """Rows that these steps wrote, with the ``load`` that wrote them."""
        empty = self.spark.createDataFrame([], schema or self.schemas[name]).withColumn("load", F.lit(""))
        if not loads:
            return empty
        return self.spark.read.schema(empty.schema).parquet(f"{self.path}/{name}").where(F.col("load").isin(loads))

    def _current(self, name: str, steps: list, load: str | None = None) -> DataFrame:
        """The table after ``steps`` and the running ``load``, without the rows that they replaced."""
        running = [load] if load else []
        rows = self._rows(name, [s.load for s in steps] + running)
        hiding = [s.load for s in steps if s.replaced] + (running if steps else [])
        if not hiding:
            return rows
        gone = self._rows(f"_gone_{name}", hiding).drop("load").withColumnRenamed("gone_load", "load")
        return rows.join(gone, [*BUILDERS[name][1], "load"], "left_anti").select(*rows.columns)

    def star(self, step: int | None = None) -> Star:
        """The five tables as they are, or as they were after ``step``."""
        steps = self._steps(step)
        return Star(**{name: self._current(name, steps).drop("load") for name in STAR_TABLES})

    def _file_log(self, steps: list) -> DataFrame:
        return self._rows("_files", [s.load for s in steps])

    def files(self) -> DataFrame:
        """``batch_id, state, accepted, load`` of every present file; ``load`` is the step that read it."""
        values = F.max_by(F.struct("state", "accepted", "load"), "number").alias("last")
        return self._file_log(self._steps()).groupBy("batch_id").agg(values).select("batch_id", "last.*").where("state IS NOT NULL")

    def ledger(self) -> DataFrame:
        """Per present file: accepted, cleaned rows, and the rows of each table that have its values."""
        files = wh.stored(self.files(), "files")
        return batch_counts(files, self._cleaned(files), files.where("NOT accepted"), self.star())

    def quarantine(self) -> DataFrame:
        """Lines of rejected files with the checks that their file fails."""
        rows = self._rows("_quarantine", [s.load for s in self._steps()])
        return rows.join(self.files().select("batch_id", "load"), ["batch_id", "load"], "left_semi").drop("load")

    def withdrawn(self) -> DataFrame:
        """Files that were taken out by :meth:`withdraw` and stay out."""
        wh.ensure_table(self.spark, f"{self.path}/_withdrawn", "batch_id bigint")
        return wh.read_table(self.spark, f"{self.path}/_withdrawn", "batch_id bigint")

    def _cleaned(self, files: DataFrame) -> DataFrame:
        """Cleaned rows of ``files``, each as read last."""
        schema = clean_rows(self.spark.createDataFrame([], "batch_id bigint, line_no bigint"), per_batch=True).schema
        rows = self._rows("_clean", [s.load for s in self._steps()], schema)
        return rows.join(files.select("batch_id", "load"), ["batch_id", "load"], "left_semi").drop("load")

    # -- following the files ------------------------------------------------
    def sync(self, raw: DataFrame, stamp: str | None = None) -> bool:
        """Bring the star to the files of ``raw``; return whether anything had changed.

        ``stamp`` may name the state of the source as a whole. If it is that of
        the last step, the files are not read at all.
        """
        steps = self._steps()
        if stamp is not None and steps and steps[-1].stamp == stamp:
            return False
        present = wh.fingerprints(raw, "batch_id").join(self.withdrawn(), "batch_id", "left_anti")
        known = self.files().select("batch_id", F.col("state").alias("known"))
        changed = present.join(known, "batch_id", "full").where(~F.col("state").eqNullSafe(F.col("known")))
        return self._apply(raw, wh.stored(changed, "changed-files"), stamp)

    def withdraw(self, batch_id: int) -> bool:
        """Take one file out for good, as if it had never been loaded; return whether it was there."""
        one = self.spark.createDataFrame([(batch_id,)], "batch_id bigint")
        wh.append(one.join(self.withdrawn(), "batch_id", "left_anti"), f"{self.path}/_withdrawn")
        leaving = self.files().where(F.col("batch_id") == batch_id)
        leaving = leaving.select("batch_id", F.lit(None).cast("string").alias("state"), F.col("state").alias("known"))
        return self._apply(None, wh.stored(leaving, "changed-files"), None, cause=batch_id)

    def _apply(self, raw: DataFrame | None, changed: DataFrame, stamp: str | None, cause: int | None = None) -> bool:
        """Replace the ``known`` state of the ``changed`` files by their new ``state``, as one step."""
        steps, load = self._steps(), uuid.uuid4().hex
        nothing = changed.isEmpty()
        if nothing and (stamp is None or not steps):
            return False
        number = (steps[-1].number if steps else 0) + 1
        replaced = False
        if not nothing:
            arriving = changed.where("state IS NOT NULL")
            if raw is None:
                raw = self.spark.createDataFrame([], "batch_id bigint, line_no bigint, source_file string")
            raw = raw.select("batch_id", "line_no", "source_file", *[c for c in RAW_FIELDS if c in raw.columns])
            raw = raw.join(arriving.select("batch_id"), "batch_id", "left_semi")
            clean = self._write("_clean", load, clean_rows(raw, per_batch=True))
            violations = wh.stored(lenient_batch_violations(clean), "violations")
            self._write("_quarantine", load, quarantine_rows(raw, violations))
            replaced = self._merge(steps, load, changed, accepted_rows(clean, violations), cause)
            rejected = violations.select("batch_id").distinct().withColumn("accepted", F.lit(False))
            files = changed.join(rejected, "batch_id", "left").select(
                "batch_id", "state", F.coalesce("accepted", F.lit(True)).alias("accepted"), F.lit(number).cast("bigint").alias("number")
            )
            self._write("_files", load, files)
        entry = self.spark.createDataFrame([(number, load, stamp, cause, replaced)], STEPS_DDL)
        wh.append(entry.coalesce(1), f"{self.path}/_steps")
        return not nothing

    def _merge(self, steps: list, load: str, changed: DataFrame, fresh: DataFrame, cause: int | None) -> bool:
        """Write what the step adds to each table and what it hides there; return whether it hides anything."""
        leaving = changed.where("known IS NOT NULL").select("batch_id")
        some_leave = not leaving.isEmpty()
        others = None
        if some_leave:  # their keys may pass to other files
            staying = self.files().where("accepted").join(changed.select("batch_id"), "batch_id", "left_anti")
            others = self._cleaned(staying)
        before, replaced = self._current("dim_producto", steps), False
        for name, (build, keys) in BUILDERS.items():
            stored, rows = self._current(name, steps), fresh
            if some_leave:
                orphans = stored.join(leaving, "batch_id", "left_semi").select(*[F.col(k).alias(f"_{k}") for k in keys])
                same = [F.expr(e) == F.col(f"_{k}") for k, e in keys.items()]
                rows = fresh.unionByName(others.join(orphans, same, "left_semi"))
            new = build(rows)
            if steps:
                kept = stored.join(leaving, "batch_id", "left_anti").select(*keys, F.col("batch_id").alias("_kept"))
                new = new.join(kept, list(keys), "left").where("_kept IS NULL OR batch_id < _kept").drop("_kept")
            written = self._write(name, load, self._keyed(name, new, steps, load))
            if steps:
                hidden = stored.join(leaving, "batch_id", "left_semi").unionByName(stored.join(written, list(keys), "left_semi"))
                hidden = self._write(f"_gone_{name}", load, hidden.select(*keys, F.col("load").alias("gone_load")).distinct())
                replaced = replaced or not hidden.isEmpty()
                if name == "fact_ventas":
                    gone = stored.join(hidden.withColumnRenamed("gone_load", "load"), [*keys, "load"], "left_semi")
                    self._log_figures(steps, load, written, gone, before, cause)
            elif name == "fact_ventas":
                self._log_figures(steps, load, written, None, before, cause)
        return replaced

    def _keyed(self, name: str, new: DataFrame, steps: list, load: str) -> DataFrame:
        """``new`` rows in the columns of their table, with the surrogate keys that their natural keys have or get."""
        columns = [f.name for f in self.schemas[name].fields]
        if name == "fact_ventas":
            products = self._current("dim_producto", steps, load).select("productcode", "producto_key")
            countries = self._current("dim_pais_region", steps, load).select("country_normalized", "pais_key")
            facts = new.withColumn("venta_key", grain_key()).join(products, "productcode").join(countries, "country_normalized")
            # Facts of one period lie together, so reports over a period skip the other files.
            return facts.select(*columns).repartitionByRange("fecha_key", "ordernumber")
        if name in NUMBERED:
            key, (natural,) = NUMBERED[name], BUILDERS[name][1]
            last = self._rows(name, [s.load for s in steps]).agg(F.max(key)).first()[0] or 0
            old = self._current(name, steps).select(natural, F.col(key).alias("_old"))
            rows = wh.numbered(new.drop(key).join(old, natural, "left"), "_new", last + 1)
            new = rows.withColumn(key, F.coalesce("_old", "_new"))
        return new.select(*columns)

    # -- the product-line report, kept current --------------------------------
    def _log_figures(
        self, steps: list, load: str, added: DataFrame, gone: DataFrame | None, before: DataFrame, cause: int | None
    ) -> None:
        """Write by how much the step changed the order lines and sales of each product, per product line and file."""
        after = self._current("dim_producto", steps, load)
        figures = added.select("batch_id", "producto_key", F.lit(1).alias("n"), "sales")
        line_of = after.select("producto_key", "productline")
        if gone is not None:
            figures = figures.unionByName(gone.select("batch_id", "producto_key", F.lit(-1).alias("n"), (-F.col("sales")).alias("sales")))
            line_of = line_of.unionByName(before.join(after, "producto_key", "left_anti").select("producto_key", "productline"))
        changes = figures.groupBy("batch_id", "producto_key").agg(F.sum("n").alias("order_lines"), F.sum("sales").alias("total_sales"))
        changes = changes.join(line_of, "producto_key")
        if gone is not None:
            # A product may take its line from another file now; all its facts move, as counted so far.
            old = before.select("producto_key", F.col("productline").alias("_from"))
            moved = after.join(old, "producto_key").where("productline <> _from").select("batch_id", "producto_key", "productline", "_from")
            so_far = self._rows("_figures", [s.load for s in steps]).join(moved, "producto_key", "left_semi").groupBy("producto_key")
            so_far = so_far.agg(F.sum("order_lines").alias("n"), F.sum("total_sales").alias("s"))
            for line, sign in (("_from", -1), ("productline", 1)):
                changes = changes.unionByName(moved.join(so_far, "producto_key").select(
                    "batch_id", "producto_key", F.col(line).alias("productline"),
                    (sign * F.col("n")).alias("order_lines"), (sign * F.col("s")).alias("total_sales"),
                ))
        by = F.col("batch_id") if cause is None else F.lit(cause).cast("bigint")
        self._write("_figures", load, changes.select(
            by.alias("batch_id"), "producto_key", "productline", F.col("order_lines").cast("bigint").alias("order_lines"),
            F.col("total_sales").cast(SUM_TYPE).alias("total_sales"),
        ))

    def productline_report(self) -> DataFrame:
        """Order lines and total sales per product line, largest first, from the stored changes alone."""
        figures = self._rows("_figures", [s.load for s in self._steps()]).groupBy("productline").agg(
            F.sum("order_lines").alias("order_lines"), F.sum("total_sales").cast(SUM_TYPE).alias("total_sales")
        )
        return figures.where("order_lines > 0").orderBy(F.desc("total_sales"), "productline")

    def productline_report_changes(self) -> DataFrame:
        """How each file changed each product line's figures, and the figures after it.

        Every accepted file is one ``step``, in the order of the syncs, then of
        ``batch_id``; a file that left is one, too. A file that changed nothing
        counts but has no rows.
        """
        steps = self._steps()
        numbers = self.spark.createDataFrame([(s.load, s.number) for s in steps], "load string, number bigint")
        log = self._file_log(steps).where("accepted").select(
            "number", "batch_id", F.when(F.col("state").isNull(), "withdraw").otherwise("load").alias("action")
        )
        changes = self._rows("_figures", [s.load for s in steps]).join(F.broadcast(numbers), "load")
        changes = changes.groupBy("number", "batch_id", "productline").agg(
            F.sum("order_lines").alias("order_lines_change"), F.sum("total_sales").cast(SUM_TYPE).alias("total_sales_change")
        )
        # A file may also gain facts because another one left.
        listed = log.unionByName(
            changes.select("number", "batch_id").distinct().join(log, ["number", "batch_id"], "left_anti").withColumn("action", F.lit("load"))
        )
        listed = listed.withColumn("step", F.row_number().over(Window.orderBy("number", "batch_id")).cast("bigint"))
        so_far = Window.partitionBy("productline").orderBy("step")
        return (
            changes.join(listed, ["number", "batch_id"])
            .select(
                "step", "productline", "batch_id", "action",
                F.sum("order_lines_change").over(so_far).alias("order_lines"),
                F.sum("total_sales_change").over(so_far).cast(SUM_TYPE).alias("total_sales"),
                "order_lines_change", "total_sales_change",
            )
            .where("order_lines_change <> 0 OR total_sales_change <> 0")
        )
