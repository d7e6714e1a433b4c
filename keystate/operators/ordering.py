"""Arrival order for keyed records.

Offsets order records only within one topic partition.  A record's *arrival
time* is the largest record timestamp seen for its topic and key up to and
including its offset: it never decreases along a key's log, so it keeps each
key's own order while giving records of different topics and keys a common
clock.  Records are then ordered by ``(arrival, side, partition, offset)``,
where ``side`` ranks the inputs (left topic first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystate.operators.scan import Running, running


def with_arrival(df: DataFrame, key_cols: list[str], ts: str = "ts", out: str = "arrival") -> DataFrame:
    """Add ``out``: running max of ``ts`` per ``key_cols`` in offset order.

    Computed as a segmented scan along the offsets, so a hot key is spread
    over many tasks.  Pass in only the columns that are needed.
    """
    return running(df, key_cols, ["offset", "partition"], F.col("offset"), [Running(out, "max", F.col(ts))])


def order_struct(arrival: str = "arrival", side: str | None = None) -> Column:
    """A comparable struct holding the full arrival order of a record."""
    parts = [F.col(arrival).alias("arrival")]
    if side is not None:
        parts.append(F.col(side).alias("side"))
    parts += [F.col("partition").alias("partition"), F.col("offset").alias("offset")]
    return F.struct(*parts)
