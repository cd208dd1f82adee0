"""Waits found by the stream equal those of a plain pass over all rows, also across restarts. All rows are invented for the test."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from starloom.streaming.stuck_lines import OPEN_STATUSES, report_stuck_lines

SCHEMA = "batch_id long, line_no long, landed_at timestamp_ntz, ordernumber string, orderlinenumber string, status string"
START = datetime(2023, 3, 1)


def waits(rows, days=30):
    limit, current, found = timedelta(days=days), {}, set()
    for batch, line, landed, order, number, status in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        try:
            key = int(order), int(number)
        except (TypeError, ValueError):
            continue
        status = (status or "unknown").strip().upper()
        began, old = current.get(key, (None, None))
        if status != old:
            if old in OPEN_STATUSES and landed - began >= limit:
                found.add((*key, began, old, began + limit))
            current[key] = (landed, status)
    end = max(r[2] for r in rows)
    return found | {(*k, t, s, t + limit) for k, (t, s) in current.items() if s in OPEN_STATUSES and end - t >= limit}


def test_waits_over_restarts(spark, tmp_path):
    rng = random.Random(2)
    statuses = ["Shipped", " in process", "On Hold", "DISPUTED", None, "Resolved"]
    files = [
        [(b, i, START + timedelta(days=6 * b // 2 * 2), rng.choice(["1", " 02", "3", "4", "x", None]), "1", rng.choice(statuses)) for i in range(2)]
        for b in range(40)
    ]
    files[0] += [(0, 9, START, "77", "1", "On Hold")]  # never seen again
    files[30] += [(30, 9, files[30][0][2], "78", "1", "Disputed")]
    files.append([(40, 0, files[30][0][2] + timedelta(days=60), "79", "1", "On Hold")])
    landing = str(tmp_path / "landing")
    os.mkdir(landing)
    stream = spark.readStream.schema(SCHEMA).parquet(landing)
    done = []
    for part in (files[:15], files[15:39], files[39:]):
        rows = [row for lines in part for row in lines]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        done += rows
        reports = report_stuck_lines(stream, str(tmp_path / "reports"), str(tmp_path / "checkpoint"))
        got = [tuple(r) for r in reports.collect()]
        assert len(got) == len(set(got)) and set(got) == waits(done)
    assert len(got) == 5
