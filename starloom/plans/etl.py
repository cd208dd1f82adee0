"""The whole raw-file job: stage copies per run, load, export.

A run is one landed file (``batch_id``). Its raw rows and its cleaned rows
are kept as Parquet stage copies under ``run_id=batch-<id>``, so types and
text survive exactly, and a stage already written for a run is not written
again: a stopped job restarts from the last finished stage of each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.clean import clean_rows
from starloom.plans.synced import SyncedWarehouse
from starloom.schemas import CLEAN_COLUMNS, RAW_FIELDS, RAW_META
from starloom.sources import warehouse as wh
from starloom.sources.files import write_report


def _run_id() -> F.Column:
    return F.concat(F.lit("batch-"), F.col("batch_id").cast("string"))


def _read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stage copy with its declared types, also where no run has rows in it."""
    return spark.read.schema(schema).parquet(path)


def write_stage(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append the runs that this stage does not hold yet in their present ``version``; return all rows of the stage.

    Each run's rows go to one file, so after a stop a run is whole or absent.
    """
    rows = rows.withColumn("run_id", _run_id())
    wh.ensure_table(spark, path, rows.schema)
    held = _read_stage(spark, path, rows.schema).select("run_id", "version").distinct()
    new = rows.join(held, ["run_id", "version"], "left_anti")
    new.repartition("run_id").write.mode("append").partitionBy("run_id", "version").parquet(path)
    return _read_stage(spark, path, rows.schema)


def run_stages(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Stage copies per run (raw as landed, transformed as cleaned alone) and their row counts.

    A run whose lines all have bad dates has a transformed stage of 0 rows. The
    copies of a run that has changed since are replaced by new ones.
    """
    versions = wh.stored(wh.fingerprints(raw, "batch_id").withColumnRenamed("state", "version"), "run-versions")
    landed = raw.select(*RAW_META, *RAW_FIELDS)
    clean = clean_rows(raw, per_batch=True).select("batch_id", "line_no", *CLEAN_COLUMNS)
    counts = []
    for stage, rows in (("raw", landed), ("transformed", clean)):
        kept = write_stage(spark, rows.join(versions, "batch_id"), f"{root}/stage={stage}")
        kept = kept.join(versions, ["batch_id", "version"], "left_semi")
        counts.append(kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows")))
    runs = counts[0]
    transformed = runs.select("run_id").join(counts[1], "run_id", "left")
    return runs.select("run_id", F.lit("raw").alias("stage"), "rows").unionByName(
        transformed.select("run_id", F.lit("transformed").alias("stage"), F.coalesce("rows", F.lit(0)).alias("rows"))
    )


def export_clean(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Write clean rows as UTF-8 CSV with header; return ``uri`` and the number of data lines."""
    uri = write_report(clean.select(*CLEAN_COLUMNS), path)
    written = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(uri).count()
    return spark.createDataFrame([(uri, written)], "uri string, rows bigint")


def end_to_end(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Stage, bring the star to the files, export clean rows of accepted files; return row counts."""
    run_stages(spark, raw, f"{root}/runs")
    store = SyncedWarehouse(spark, f"{root}/warehouse")
    store.sync(raw)
    accepted = store.files().where("accepted").select("batch_id", F.col("state").alias("version"))
    staged = spark.read.parquet(f"{root}/runs/stage=transformed").join(accepted, ["batch_id", "version"], "left_semi")
    write_report(staged.select(*CLEAN_COLUMNS), f"{root}/export")
    return store.star().row_counts()
