"""Order lines that stay open without a change of status, watched as their files land.

What is kept between files are the open lines only: their status, since when they
have it, and whether that was reported. The clock is the time at which files land,
so a line is reported once later files show that its time is up, whether or not
it ever appears again. Each group of new files is one set-based step: the kept
lines and the new rows are put in order per line, and each change of status ends
one wait and may begin the next.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import fill_and_strip
from starloom.operators.clean import with_grain
from starloom.sources import warehouse as wh

OPEN_STATUSES = ("IN PROCESS", "ON HOLD", "DISPUTED")

#: Files that landed at nearly the same moment may come in different steps.
BEHIND = timedelta(seconds=1)

KEY = ["ordernumber", "orderlinenumber"]
WAITS_DDL = "ordernumber int, orderlinenumber int, since timestamp_ntz, status string, told boolean, fresh boolean, lasting boolean"
STEPS_DDL = "number bigint, load string, clock timestamp_ntz"


def line_statuses(landed: DataFrame) -> DataFrame:
    """Order line, cleaned status and time of landing (``since``) of each raw line that has an order and line number."""
    return with_grain(landed).select(
        F.col("_on").try_cast("int").alias("ordernumber"),
        F.col("_oln").try_cast("int").alias("orderlinenumber"),
        F.upper(fill_and_strip("status")).alias("status"),
        F.col("landed_at").cast("timestamp_ntz").alias("since"),
        "batch_id", "line_no",
    ).where("ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL")


def next_waits(rows: DataFrame, lasting: DataFrame, clock: datetime, days: int) -> DataFrame:
    """Waits that are due for a report (``fresh``) or go on (``lasting``) at ``clock``.

    ``lasting`` holds the waits that went on before ``rows`` landed; ``told``
    marks those that have been reported.
    """
    before = lasting.select(*KEY, "since", "status", "told", F.lit(0).alias("batch_id"), F.lit(0).alias("line_no"), F.lit(0).alias("_new"))
    in_order = Window.partitionBy(*KEY).orderBy("_new", "since", "batch_id", "line_no")
    changes = (
        before.unionByName(rows.withColumns({"told": F.lit(False), "_new": F.lit(1)}))
        .withColumn("_last", F.lag("status").over(in_order))
        .where("_last IS NULL OR _last <> status")
        .withColumn("_until", F.lead("since").over(in_order))
    )
    long_enough = F.col("since") + F.expr(f"INTERVAL '{days}' DAY") <= F.coalesce("_until", F.lit(clock.isoformat(" ")).cast("timestamp_ntz"))
    waits = changes.where(F.col("status").isin(*OPEN_STATUSES)).select(
        *KEY, "since", "status", (F.col("told") | long_enough).alias("told"),
        (~F.col("told") & long_enough).alias("fresh"), F.col("_until").isNull().alias("lasting"),
    )
    return waits.where("fresh OR lasting")


def report_stuck_lines(landed: DataFrame, out: str, checkpoint: str, days: int = 30) -> DataFrame:
    """``ordernumber, orderlinenumber, since, status, reported_at``: each wait of ``days`` or more in an open status.

    ``landed`` is a stream of raw lines, in the order of ``landed_at``; lines
    over a second older than one of an earlier step are not counted. A wait
    begins with a line's first row of an open status and ends with its next row
    of another one. Lines without a valid order and line number are left out.

    Reports are kept under ``out``. With the same ``checkpoint`` a later run
    goes on where this one ended and reports nothing twice: a step shows its
    waits by one entry in the list of steps, and a step that is listed is not
    taken again.
    """
    spark = landed.sparkSession
    wh.ensure_table(spark, f"{out}/steps", STEPS_DDL)

    def steps() -> list:
        return wh.read_table(spark, f"{out}/steps", STEPS_DDL).orderBy("number").collect()

    def waits(loads: list[str]) -> DataFrame:
        paths = [f"{out}/waits/{load}" for load in loads]
        return spark.read.schema(WAITS_DDL).parquet(*paths) if paths else spark.createDataFrame([], WAITS_DDL)

    def watch(batch: DataFrame, number: int) -> None:
        done = steps()
        if any(step.number == number for step in done):
            return
        last = done[-1] if done else None
        clock = batch.agg(F.max(F.col("landed_at").cast("timestamp_ntz"))).first()[0]
        if clock is None:
            return
        rows = line_statuses(batch)
        if last:
            rows = rows.where(F.col("since") >= F.lit((last.clock - BEHIND).isoformat(" ")).cast("timestamp_ntz"))
            clock = max(clock, last.clock)
        load = uuid.uuid4().hex
        next_waits(rows, waits([last.load] if last else []).where("lasting"), clock, days).write.parquet(f"{out}/waits/{load}")
        wh.append(spark.createDataFrame([(number, load, clock)], STEPS_DDL).coalesce(1), f"{out}/steps")

    query = landed.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return waits([step.load for step in steps()]).where("fresh").select(
        *KEY, "since", "status", (F.col("since") + F.expr(f"INTERVAL '{days}' DAY")).alias("reported_at")
    )
