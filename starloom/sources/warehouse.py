"""Parquet warehouse folders: the five star tables plus load ledgers.

A warehouse is a folder (any Hadoop URI) holding one Parquet table per star
table, each with a lineage column naming the load that stored the row, and
small ledger tables that record which loads were applied. Tables are only
ever appended to, so a reader never sees a file being overwritten and a
replayed step can tell what an interrupted one already wrote.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.star import Star
from starloom.schemas import STAR_SCHEMAS, STAR_TABLES


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``).

    Raises when the session names none: machine-local temporary folders are
    not visible to other executors, so the caller must configure one.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the cluster")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of the warehouse that a job keeps for the data at ``source``, the same in every session.

    It lies in ``warehouses`` under the configured ``spark.checkpoint.dir``, apart
    from intermediate tables, which may be cleared at any time.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/warehouses/{name}-{sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def source_state(spark: SparkSession, inputs: list[str]) -> str:
    """A fingerprint over path, size and time of every file of these input tables."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(inputs)
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")).first().hash or 0
    return f"{state & (2**64 - 1):016x}"


def fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """``key, state``: a fingerprint of all rows with the same key, in any order.

    The hashes are summed exactly. Their halves are added as whole numbers, which
    costs far less per row than decimals of that size.
    """
    hashed = rows.select(key, F.xxhash64(*sorted(rows.columns)).alias("_row"))
    halves = F.sum(F.shiftright("_row", 32)), F.sum(F.col("_row").bitwiseAND(F.lit(2**32 - 1)))
    high, low = (half.cast("decimal(20,0)") for half in halves)
    total = (high * F.lit(2**32).cast("decimal(10,0)") + low).cast("decimal(38,0)")
    return hashed.groupBy(key).agg(F.concat_ws(":", F.count(F.lit(1)), total.cast("string")).alias("state"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Cuts the lineage with files every executor can read, so a lost executor
    costs no recomputation, and gives later joins the table's real size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str, start: int) -> DataFrame:
    """``df`` with the numbers ``start``, ``start + 1``, ... in ``column``, without gaps.

    The rows are stored first. Each partition then starts where the one before
    it ends, so only one count per partition is brought together.
    """
    rows = stored(df.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    parts = parts.select("_part", (before - F.col("_first") + start).alias("_shift"))
    return rows.join(parts, "_part").withColumn(column, F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def with_lineage(schema: T.StructType, lineage: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(lineage, T.LongType(), False)])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType | str) -> None:
    """Create an empty typed table at ``path`` unless one exists (``CREATE TABLE IF NOT EXISTS``)."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a table with its declared schema, so an empty table still has its columns."""
    return spark.read.schema(schema).parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def ensure_star(spark: SparkSession, warehouse: str, lineage: str) -> None:
    """Create the five star tables (with the lineage column) where absent."""
    for name in STAR_TABLES:
        ensure_table(spark, table_path(warehouse, name), with_lineage(STAR_SCHEMAS[name], lineage))


def read_star(spark: SparkSession, warehouse: str, lineage: str) -> Star:
    """The five stored tables as DataFrames (file listing happens now)."""
    return Star(
        **{
            name: read_table(spark, table_path(warehouse, name), with_lineage(STAR_SCHEMAS[name], lineage))
            for name in STAR_TABLES
        }
    )
