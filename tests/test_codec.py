"""Column codecs: UTF-8 repair, JSON strings, wrapping arithmetic, UTC buckets."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from keystate.functions import codec
from keystate.functions.timefns import utc_date, utc_hour

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def test_decode_utf8_matches_python(spark):
    samples = [b"abc", b"key-1\xff\xfe", b"\xc3", b"\xe2\x82x", b"\xf0\x9f\x98", b"ok\xe9t", b"\xed\xa0\x80", b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r.s for r in df.select(codec.decode_utf8("b").alias("s")).collect()]
    assert got == [None if s is None else s.decode("utf-8", "replace") for s in samples]


def test_json_string_matches_python_json(spark):
    texts = ['plain', 'quote " and \\ backslash', "new\nline\ttab\rcr", "ctrl \x01\x1f\x0b", "é 😀 non-ascii", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.j for r in df.select(codec.json_string("t").alias("j")).collect()]
    assert got == [None if t is None else json.dumps(t, ensure_ascii=False) for t in texts]


def test_wrapping_arithmetic(spark):
    pairs = [(1, 2), (LONG_MAX, 1), (LONG_MIN, -1), (LONG_MAX, LONG_MAX), (LONG_MIN, LONG_MIN), (-7, None), (3037000500, 3037000500)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    rows = df.select(codec.wrapping_add(F.col("a"), F.col("b")).alias("s"), codec.wrapping_multiply(F.col("a"), F.col("b")).alias("p")).collect()

    def wrap(x):
        return (x + 2**63) % 2**64 - 2**63

    for (a, b), r in zip(pairs, rows):
        assert r.s == (None if b is None else wrap(a + b))
        assert r.p == (None if b is None else wrap(a * b))


def test_integer_fields(spark):
    # Made-up JSON values covering each acceptance rule.
    values = ['{"a":7}', '{"a":"7"}', '{"a":" -7 "}', '{"a":null}', "{}", '{"a":1.5}', '{"a":"x"}', '{"a":true}',
              '{"a":[1]}', '{"a":9223372036854775808}', "[1]", "null", "{'a':1}", '{"a":1', " {\"a\":1}\n", '{"a":1}{"a":2}', '{"a":1} x}', '{"a":1},{"a":2}', '{"a":1},2]', ""]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    text = codec.decode_utf8("value")
    reason, vals = codec.long_record_reason(F.col("value"), codec.json_object(text), ["a"])
    got = [(r.reason, r.a) for r in df.select(reason.alias("reason"), vals["a"].alias("a")).collect()]
    assert got == [
        (None, 7), (None, 7), (None, -7), (None, None), (None, None), ("bad_field", None), ("bad_field", None),
        ("bad_field", None), ("bad_field", None), ("bad_field", None), ("not_object", None), ("not_object", None),
        ("not_object", None), ("not_object", None), (None, 1), *[("not_object", None)] * 5,
    ]


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ts = dt.datetime(2026, 3, 2, 23, 45, 10, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        r = df.select(F.unix_seconds(utc_hour("ts")).alias("h"), utc_date("ts").alias("d")).first()
        assert r.h == int(dt.datetime(2026, 3, 2, 23, 0, tzinfo=dt.timezone.utc).timestamp())
        assert r.d == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
