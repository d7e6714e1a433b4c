"""The product of the two update topics at any moment of record time.

At a moment, a topic's current record for a key is its valid record with the highest time
not after it (ties to the higher offset); arrival order plays no part.  Both updates and
questions about a moment are points on one timeline per key, which a segmented scan walks,
so a hot key is spread over many tasks.

* :func:`latest_product_history` -- the spans during which a key had the same product.
* :func:`texts_with_product` -- each text record with the product at its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.functions import codec
from keystate.operators.records import decode_text
from keystate.operators.scan import Running, running
from keystate.plans import sql_blocks
from keystate.plans.latest_product import LEFT_SQL, LEFT_TABLE, RIGHT_SQL, RIGHT_TABLE, valid_side
from keystate.sources.topics import read_topic

TEXT_TABLE = "left_texts"


def update_points(spark: SparkSession, base: str) -> DataFrame:
    """``key, ts, a, b``: per key and moment the records that become current, as structs, null where none does."""
    left = valid_side(spark, base, LEFT_TABLE, "a").select(F.col("k").alias("key"), "ts", "offset", F.struct("ts", F.col("a").alias("val")).alias("a"))
    right = valid_side(spark, base, RIGHT_TABLE, "b").select(F.col("k").alias("key"), "ts", "offset", F.struct("ts", F.col("b").alias("val")).alias("b"))
    top = lambda side: F.max_by(side, F.when(F.col(side).isNotNull(), F.col("offset"))).alias(side)
    return left.unionByName(right, allowMissingColumns=True).groupBy("key", "ts").agg(top("a"), top("b"))


def _current(points: DataFrame, order: list[str]) -> DataFrame:
    """The points with both topics' current records and their ``product``."""
    last = [Running(f"current_{s}", "last", F.col(s)) for s in ("a", "b")]
    product = codec.wrapping_multiply(F.col("current_a.val"), F.col("current_b.val"))
    return running(points, ["key"], order, F.unix_micros("ts"), last).withColumn("product", product)


def latest_product_history(spark: SparkSession, base: str) -> DataFrame:
    """``key, valid_from, valid_to, product``: the longest spans with the same product, nulls counting as equal.

    A key's first span starts when both topics have a record, and its last one has no end.
    """
    known = _current(update_points(spark, base), ["ts"]).where("current_a is not null and current_b is not null").select("key", "ts", "product")
    at = F.unix_micros("ts")
    seen = running(known, ["key"], ["ts"], at, [Running("before", "last", F.struct("product"), before=True)])
    changes = seen.where(F.col("before").isNull() | ~F.col("before.product").eqNullSafe(F.col("product"))).select(
        "key", "product", F.col("ts").alias("valid_from"), (-F.unix_micros("ts")).alias("backwards")
    )
    ends = Running("valid_to", "last", F.col("valid_from"), before=True)
    return running(changes, ["key"], ["backwards"], F.col("backwards"), [ends]).select("key", "valid_from", "valid_to", "product")


def texts_with_product(spark: SparkSession, base: str) -> DataFrame:
    """Every left text record with its key's product at the record's time.

    ``partition, offset, ts, key, value, product, product_time``; the last is the later time of
    the two updates.  Both are null where a topic has no record yet or the key is null.
    """
    texts = decode_text(read_topic(spark, base, TEXT_TABLE)).select("partition", "offset", "ts", F.col("k").alias("key"), F.col("v").alias("value"))
    asked = texts.where("key is not null").select("key", "ts", "partition", "offset", "value")
    points = update_points(spark, base).unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("offset").isNotNull())
    both = F.col("current_a").isNotNull() & F.col("current_b").isNotNull()
    time = F.when(both, F.greatest("current_a.ts", "current_b.ts"))
    answered = _current(points, ["ts", "asks", "partition", "offset"]).where("asks").withColumn("product_time", time)
    return answered.select(*texts.columns, "product", "product_time").unionByName(texts.where("key is null"), allowMissingColumns=True)


# --- SQL restatements (DuckDB), checked by the tests ---------------------------

_CURRENT_SQL = """(SELECT struct_pack(t := ts, v := {field}) FROM {side} r WHERE r.k = {of}.k AND r.ts <= {of}.ts
       ORDER BY r.ts DESC, r."offset" DESC LIMIT 1)"""
_SIDES_SQL = f"l AS MATERIALIZED ({LEFT_SQL}), r0 AS MATERIALIZED ({RIGHT_SQL})"
_PRODUCT_SQL = sql_blocks.wrap64("CAST(a.v AS HUGEINT) * b.v")

LATEST_PRODUCT_HISTORY_SQL = f"""
WITH {_SIDES_SQL},
     p AS (SELECT DISTINCT k, ts FROM (SELECT k, ts FROM l UNION ALL SELECT k, ts FROM r0)),
     c AS (SELECT k, ts, {_CURRENT_SQL.format(field='a', side='l', of='p')} AS a, {_CURRENT_SQL.format(field='b', side='r0', of='p')} AS b FROM p),
     v AS (SELECT k, ts, {_PRODUCT_SQL} AS product FROM c WHERE a IS NOT NULL AND b IS NOT NULL),
     n AS (SELECT *, row_number() OVER w AS i, lag(product) OVER w AS before FROM v WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS key, ts AS valid_from, lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, product
FROM n WHERE i = 1 OR product IS DISTINCT FROM before
"""

TEXTS_WITH_PRODUCT_SQL = f"""
WITH {_SIDES_SQL},
     p AS ({sql_blocks.decoded('left_texts')}),
     c AS (SELECT *, {_CURRENT_SQL.format(field='a', side='l', of='p')} AS a, {_CURRENT_SQL.format(field='b', side='r0', of='p')} AS b FROM p)
SELECT "partition", "offset", ts, k AS key, v AS value, {_PRODUCT_SQL} AS product,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN greatest(a.t, b.t) END AS product_time
FROM c
"""
