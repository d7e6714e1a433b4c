"""Running aggregates per key that split hot keys across tasks.

A window ``partitionBy(key).orderBy(...)`` sorts every row of a key in one
task, so a key holding a third of a topic becomes a third of the job in one
task (adaptive execution splits skewed joins, not windows).  Running max,
last non-null value and running count are associative, so keys with more than
:data:`ROWS_PER_CHUNK` rows are computed as a segmented scan instead:

1. such a key's rows are cut into chunks along a position that follows the
   scan order (an offset or a time); the width of the chunks comes from the
   data, so that no chunk holds more than :data:`ROWS_PER_CHUNK` rows of a key;
2. each chunk is summarised by an aggregate that combines map-side;
3. a window over the chunk summaries (one row per chunk, small) gives, for
   every chunk, the combined value of all earlier chunks of its key;
4. rows are scanned within their ``(key, chunk)`` partition and combined with
   that prefix.  The join in step 4 and the window share one hash
   partitioning on ``(key, chunk)``, so the large side is shuffled once.

All other keys stay whole: cut up, most of their rows would become a summary of
their own, as large as the row.  The result equals the plain window over the
whole key.

A long table is dealt to more tasks than the session's usual number, so that what
one task sorts fits into its memory however long the table grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystate.session import written as write_once

# Most rows of one key that a chunk holds, unless more share one position.
ROWS_PER_CHUNK = 1 << 16
# Rows that one task sorts and scans on average, at most.
ROWS_PER_TASK = 1 << 18
# The chunk of a key that is not cut.
WHOLE = -2


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``max``, ``last`` (non-null) or ``count``.

    The frame ends at the current row, or with ``before`` at the previous one.
    The kind ``next`` gives the value of the following row, which must not be null.
    """

    name: str
    kind: str
    expr: Column
    before: bool = False


def _summary(spec: Running, value: Column, order: Column) -> Column:
    if spec.kind == "max":
        return F.max(value)
    if spec.kind == "last":
        return F.max_by(value, F.when(value.isNotNull(), order))
    if spec.kind == "count":
        return F.count(value)
    if spec.kind == "next":
        return F.min_by(value, order)
    raise ValueError(f"unknown running aggregate {spec.kind}")


def _chunked(base: DataFrame, rows_per_chunk: int) -> DataFrame | None:
    """Add ``_chunk``, wide enough for few chunks and narrow enough for the hottest key.

    Keys that fit into one chunk are :data:`WHOLE`; without others there is nothing to cut (None).
    Each attempt is one aggregate that combines map-side; evenly spread records need one.
    """
    per_key = base.groupBy("_key").agg(F.count("*").alias("n"), F.min("_at").alias("low"), F.max("_at").alias("high"))
    hot = write_once(per_key.where(F.col("n") > rows_per_chunk))  # at most one in rows_per_chunk rows
    hottest, low, high = hot.agg(F.max("n"), F.min("low"), F.max("high")).first()
    if low is None:
        return None
    marked = base.join(F.broadcast(hot.select("_key", F.lit(True).alias("_hot"))), "_key", "left")
    width = high - low + 1
    while hottest > rows_per_chunk and width > 1:
        width = max(1, width * rows_per_chunk // (2 * hottest))
        narrower = marked.where("_hot").groupBy("_key", F.expr(f"(_at - {low}L) div {width}L")).agg(F.count("*").alias("n"))
        hottest = narrower.agg(F.max("n")).first()[0]
    chunk = F.coalesce(F.expr(f"(_at - {low}L) div {width}L"), F.lit(-1))  # rows without a position come first
    return marked.withColumn("_chunk", F.when(F.col("_hot"), chunk).otherwise(WHOLE)).drop("_hot")


def dealt(rows: DataFrame, parts: list[str], length: int) -> DataFrame:
    """``rows``, ``length`` in number, brought together by ``parts`` in as many tasks as they need.

    Where the session's usual number of tasks is enough, Spark deals the rows itself.
    """
    tasks = -(-length // ROWS_PER_TASK)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *parts) if tasks > usual else rows


def running(
    df: DataFrame, keys: list[str], order: list[str], position: Column, specs: list[Running], rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Add one column per spec: its running value over the key in ``order``.

    ``position`` is a whole number that must not decrease along ``order``
    within a key.  All columns of ``df`` are written to the shared folder, so
    pass in only those that are needed.
    """
    # Written once: the chunk widths, the summaries and the scan all read it, so
    # the (often expensive) input is computed once and a lost executor resumes
    # from there.  The keys travel as one struct, so null keys compare equal in
    # the join.  No column is written or shuffled twice: keys come back from the
    # struct, and the values are taken where they are aggregated.
    written = write_once(df)
    key = F.struct(*[F.col(k) for k in keys]).alias("_key")
    base = written.select(key, position.cast("bigint").alias("_at"), *[c for c in df.columns if c not in keys])
    columns = [F.col("_key")[c].alias(c) if c in keys else F.col(c) for c in df.columns]
    chunked = _chunked(base, rows_per_chunk)
    length = written.count()
    if chunked is None:
        return _scanned(dealt(base.select("_key", *columns), ["_key"], length), ["_key"], order, specs).select(*df.columns, *[s.name for s in specs])
    ordv = F.struct(*[F.col(c) for c in order])
    hot = chunked.where(F.col("_chunk") != WHOLE).select("_key", "_chunk", *columns)
    summary = hot.groupBy("_key", "_chunk").agg(*[_summary(s, s.expr, ordv).alias(s.name) for s in specs])

    chunks = Window.partitionBy("_key").orderBy("_chunk")
    earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
    over_chunks = {
        "max": lambda name: F.max(name).over(earlier),
        "last": lambda name: F.last(name, ignorenulls=True).over(earlier),
        "count": lambda name: F.sum(name).over(earlier),
        "next": lambda name: F.lead(name).over(chunks),
    }
    others = summary.select("_key", "_chunk", *[over_chunks[s.kind](s.name).alias(f"_p_{s.name}") for s in specs])
    joined = dealt(chunked, ["_key", "_chunk"], length).join(others, ["_key", "_chunk"], "left").select("_key", "_chunk", *columns, *[f"_p_{s.name}" for s in specs])
    scanned = _scanned(joined, ["_key", "_chunk"], order, specs)
    combined = {
        "max": lambda own, other: F.greatest(own, other),
        "last": lambda own, other: F.coalesce(own, other),
        "count": lambda own, other: own + F.coalesce(other, F.lit(0)),
        "next": lambda own, other: F.coalesce(own, other),
    }
    return scanned.select(*df.columns, *[combined[s.kind](F.col(s.name), F.col(f"_p_{s.name}")).alias(s.name) for s in specs])


def _scanned(rows: DataFrame, parts: list[str], order: list[str], specs: list[Running]) -> DataFrame:
    """``rows`` with one column per spec: its running value within ``parts`` alone."""
    along = Window.partitionBy(*parts).orderBy(*order)
    outs = []
    for s in specs:
        local = along.rowsBetween(Window.unboundedPreceding, -1 if s.before else Window.currentRow)
        value = {
            "max": lambda v: F.max(v).over(local),
            "last": lambda v: F.last(v, ignorenulls=True).over(local),
            "count": lambda v: F.count(v).over(local),
            "next": lambda v: F.lead(v).over(along),
        }[s.kind](s.expr)
        outs.append(value.alias(s.name))
    return rows.select("*", *outs)
