"""Erasing persons from the family topic.

A text names a person if it holds their id with no ASCII letter or digit directly before or
after it.  Ids of one length are searched for together: one pattern finds every place where
such an id could stand, and each candidate is looked up in a hash set.  The work per record
therefore depends on its length and on how many lengths the ids have, not on their number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.functions import codec
from keystate.operators.records import decode_snapshots
from keystate.session import fresh_dir
from keystate.sources.topics import TOPIC_COLUMNS, TOPIC_SCHEMA, read_topic, write_topic_folder

# The persons whose erasure is asked for by default.
ERASED = ("p-05deece678", "p-0bbdd9cce5")


def names_any(text: Column, ids: Sequence[str]) -> Column:
    """Whether a text names one of the persons; false for null and without ids."""
    by_length = defaultdict(list)
    for i in ids:
        by_length[len(i)].append(i)
    found = F.lit(False)
    for length, same in by_length.items():
        candidates = F.regexp_extract_all(text, F.lit(f"(?s)(?<![A-Za-z0-9])(?=(.{{{length}}})(?![A-Za-z0-9]))"), F.lit(1))
        found = found | F.exists(candidates, lambda c: c.isin(same))
    return F.coalesce(found, F.lit(False))


def without_persons(raw: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The records of a family topic with ``change``: null, ``rewritten`` or ``nulled``.

    A valid snapshot keeps its other members; any other value that names a person becomes null.
    All else stays as it is, byte for byte.
    """
    # A snapshot's value can be valid whatever its key.
    decoded = decode_snapshots(raw.withColumns({"kept_key": F.col("key"), "key": F.lit(b"")}))
    named = names_any(F.col("v"), ids)
    members = F.transform(F.filter("members", lambda p: ~names_any(p, ids)), codec.json_string)
    rewritten = F.concat(F.lit(f'{{"{codec.MEMBERS_FIELD}":['), F.array_join(members, ","), F.lit("]}"))
    change = F.when(named & F.col("reason").isNull(), F.lit("rewritten")).when(named, F.lit("nulled"))
    marked = decoded.withColumn("change", change)
    value = F.when(F.col("change").isNull(), F.col("value")).when(F.col("change") == "rewritten", F.encode(rewritten, "UTF-8"))
    return marked.select(F.col("kept_key").alias("key"), value.alias("value"), *TOPIC_COLUMNS[2:], "change")


def erase_persons(spark: SparkSession, base: str, ids: Sequence[str] = ERASED) -> DataFrame:
    """The family topic without the given persons, written as a topic folder and read back.

    How many records were rewritten and how many became null is written to ``counts`` beside it.
    """
    out = fresh_dir(spark, "erased_persons")
    without_persons(read_topic(spark, base, "family_snapshots"), ids).write.parquet(f"{out}/marked")
    marked = spark.read.schema(f"{TOPIC_SCHEMA}, change string").parquet(f"{out}/marked")
    write_topic_folder(marked, f"{out}/topic")
    marked.where("change is not null").groupBy("change").count().write.parquet(f"{out}/counts")
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{out}/topic")
