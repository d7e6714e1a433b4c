"""The segmented scan equals a plain window, with tiny chunks and a hot key, and bounds its chunks."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from keystate.operators import scan
from keystate.operators.scan import Running, running


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.02 else f"k{rnd.randint(0, 40)}")
        value = None if rnd.random() < 0.2 else rnd.randint(-50, 50)
        out.append((key, rnd.randint(0, 3), i * 3 + rnd.randint(0, 2), value))
    return out


def test_running_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, partition int, offset bigint, v int")
    specs = [("mx", "max"), ("lst", "last"), ("cnt", "count")]
    both = [Running(f"{name}{'_before' * before}", kind, F.col("v"), before) for name, kind in specs for before in (False, True)]
    w = Window.partitionBy("k").orderBy("offset", "partition")
    want = df
    for before in (False, True):
        frame = w.rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
        end = "_before" * before
        want = want.select(
            "*", F.max("v").over(frame).alias(f"mx{end}"), F.last("v", ignorenulls=True).over(frame).alias(f"lst{end}"),
            F.coalesce(F.count("v").over(frame), F.lit(0)).alias(f"cnt{end}"),
        )
    expected = sorted(map(tuple, want.collect()), key=str)
    for rows_per_chunk in (17, scan.ROWS_PER_CHUNK):
        got = running(df, ["k"], ["offset", "partition"], F.col("offset"), both, rows_per_chunk)
        assert sorted(map(tuple, got.select(want.columns).collect()), key=str) == expected


def test_chunks_stay_bounded_when_the_same_time_span_holds_more(spark):
    for n in (2_000, 20_000):
        # A third of the rows share a key; they crowd towards the end of the span.
        rows = spark.range(n).select(
            F.struct(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 50)).alias("_key"),
            (F.sqrt(F.col("id") / n) * 600_000_000).cast("bigint").alias("_at"),
        )
        counts = scan._chunked(rows, 100).groupBy("_key", "_chunk").count()
        assert counts.agg(F.max("count")).first()[0] <= 100
        assert scan._chunked(rows, 100).where("_chunk is null").count() == 0


def test_only_keys_with_too_many_rows_are_cut(spark):
    rows = spark.range(3_000).select(F.struct(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 50)).alias("_key"), F.col("id").alias("_at"))
    chunks = scan._chunked(rows, 100).groupBy("_key").agg(F.countDistinct("_chunk").alias("n"))
    assert {r["_key"][0] for r in chunks.where("n > 1").collect()} == {-1}


def test_next_gives_the_following_row_across_chunks(spark):
    df = spark.createDataFrame(_rows(), "k string, partition int, offset bigint, v int")
    along = Window.partitionBy("k").orderBy("offset", "partition")
    want = df.select("*", F.lead(F.struct("offset", "v")).over(along).alias("n"))
    for rows_per_chunk in (17, scan.ROWS_PER_CHUNK):
        got = running(df, ["k"], ["offset", "partition"], F.col("offset"), [Running("n", "next", F.struct("offset", "v"))], rows_per_chunk)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_an_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "k string, offset bigint")
    assert running(df, ["k"], ["offset"], F.col("offset"), [Running("n", "count", F.lit(1))]).collect() == []


def test_longer_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 500)
    most = []
    for n in (8_000, 32_000):
        # Every tenth row has the same key, which is cut; all other keys are rare.
        df = spark.range(n).select(F.when(F.col("id") % 10 == 0, -1).otherwise(F.col("id") % (n // 8)).alias("k"), F.col("id").alias("offset"))
        for rows_per_chunk in (100, scan.ROWS_PER_CHUNK):
            got = running(df.where("k >= 0 or offset % 200 = 0"), ["k"], ["offset"], F.col("offset"), [Running("n", "count", F.lit(1))], rows_per_chunk)
            most.append(got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
    assert max(most) <= 2 * 500
