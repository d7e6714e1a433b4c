"""Activity sessions from one micro-batch and the sessions stored before.

Both are plain tables: a key's rows are walked by segmented scans (:mod:`keystate.operators.scan`),
so neither a hot key nor a long backlog has to fit into one task.  Nothing expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystate.operators.scan import Running, running

# Gap of record time that ends an activity session.
SESSION_GAP = "interval 30 minutes"


def session_step(stored: DataFrame, records: DataFrame) -> DataFrame:
    """All activity sessions of the keys of ``key, ts``, with their stored sessions.

    Sessions and records are merged as intervals, so a late record can extend, open or
    bridge sessions.
    """
    points = records.select("key", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("bigint").alias("records"))
    order, at = ["session_start", "session_end"], F.unix_micros("session_start")
    spans = stored.unionByName(points).groupBy("key", *order).agg(F.sum("records").alias("records"))
    reached = running(spans, ["key"], order, at, [Running("reach", "max", F.col("session_end"), before=True)])
    opens = F.col("reach").isNull() | (F.col("session_start") > F.col("reach") + F.expr(SESSION_GAP))
    first = Running("first", "max", F.when(opens, F.col("session_start")))
    return (
        running(reached, ["key"], order, at, [first])
        .groupBy("key", F.col("first").alias("session_start"))
        .agg(F.max("session_end").alias("session_end"), F.sum("records").alias("records"))
    )
