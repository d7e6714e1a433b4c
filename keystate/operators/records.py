"""Decoding whole topics into typed records, with a reason for every reject.

Each function takes a raw topic DataFrame (the Kafka column layout) and adds
typed columns plus ``reason`` (null when the record is accepted), so callers
can split accepted rows from the quarantine in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystate.functions import codec


def _settle(df: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Evaluate the decoded columns once.

    Callers filter on ``reason``; the optimizer would push that filter below
    the decoding projection and inline the JSON parse into the filter, running
    it twice.  Emitting the decoded columns from a one-element ``inline`` (a
    generator) keeps such filters above the projection, while the raw columns
    pass through unchanged, so filters on them still reach the scan.
    """
    decoded = [c for c in df.columns if c not in raw_columns]
    return df.select(*raw_columns, F.inline(F.array(F.struct(*[F.col(c) for c in decoded]))))


def decode_text(raw: DataFrame) -> DataFrame:
    """Text records: ``k`` and ``v`` decoded as UTF-8, ``ts`` the record time.

    ``reason`` is ``null_record`` when key or value is null.
    """
    return _settle(raw.select(
        "*",
        codec.decode_utf8("key").alias("k"),
        codec.decode_utf8("value").alias("v"),
        F.col("timestamp").alias("ts"),
        F.when(F.col("key").isNull() | F.col("value").isNull(), F.lit("null_record")).alias("reason"),
    ), raw.columns)


def decode_long_record(raw: DataFrame, fields: list[str], require_key: bool = True) -> DataFrame:
    """JSON records with 64-bit integer ``fields`` (e.g. ``a``, ``b``, ``product``).

    ``reason`` is the first of ``null_key`` (only with ``require_key``),
    ``null_value``, ``not_object``, ``bad_field``; null for an accepted record.
    Numeric strings count as numbers, missing or null fields are null and
    unknown fields are ignored.
    """
    parsed = raw.select("*", codec.json_object(codec.decode_utf8("value")).alias("_obj"))
    reason, values = codec.long_record_reason(F.col("value"), F.col("_obj"), fields)
    if require_key:
        reason = F.when(F.col("key").isNull(), F.lit("null_key")).otherwise(reason)
    typed = parsed.select(
        *raw.columns,
        codec.decode_utf8("key").alias("k"),
        F.col("timestamp").alias("ts"),
        reason.alias("reason"),
        *[values[f].alias(f"_{f}") for f in fields],
    )
    return _settle(typed.select(
        *raw.columns, "k", "ts", *[F.when(F.col("reason").isNull(), F.col(f"_{f}")).alias(f) for f in fields], "reason"
    ), raw.columns)


def decode_snapshots(raw: DataFrame) -> DataFrame:
    """Family snapshot records: ``family``, ``ts``, ``members`` and ``reason``.

    A snapshot is accepted when key and value are present and the value is one
    JSON object whose only field, ``familyMemberRefs``, lists strings or
    numbers.  ``members`` holds the distinct member texts sorted by code point
    (numbers as their JSON text); an empty list stays empty.
    """
    parsed = raw.select("*", codec.decode_utf8("value").alias("v")).select(
        *raw.columns, "v", codec.json_object(F.col("v")).alias("_obj")
    )
    listed = parsed.select(*raw.columns, "v", "_obj", codec.member_elements(F.col("_obj")).alias("elems"))
    typed = listed.select(*raw.columns, "v", "_obj", "elems", codec.element_types(F.col("elems")).alias("types"))
    reason = codec.snapshot_reason(F.col("key"), F.col("value"), F.col("_obj"), F.col("elems"), F.col("types"))
    return _settle(typed.select(
        *raw.columns,
        codec.decode_utf8("key").alias("family"),
        F.col("timestamp").alias("ts"),
        "v",
        "_obj",
        "elems",
        "types",
        reason.alias("reason"),
    ).withColumn("members", F.when(F.col("reason").isNull(), codec.member_set(F.col("elems")))), raw.columns)


def valid_snapshots(raw: DataFrame) -> DataFrame:
    """Accepted snapshots only: ``family, partition, offset, ts, members``."""
    return decode_snapshots(raw).where(F.col("reason").isNull()).select("family", "partition", "offset", "ts", "members")


def snapshot_rejects(raw: DataFrame) -> DataFrame:
    """Rejected snapshots: ``partition, offset, key, value, reason`` (text decoded)."""
    return (
        decode_snapshots(raw)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("family").alias("key"), F.col("v").alias("value"), "reason")
    )
