"""Topic-level operations and data-quality reports over raw topic records.

These read the Kafka-shaped tables directly: keys are compared as exact
bytes unless a job says it decodes them, and resent copies count as records.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystate.functions import codec
from keystate.functions.timefns import millis_between, utc_date, utc_hour
from keystate.operators.records import decode_long_record, decode_snapshots
from keystate.operators.numbering import with_numbers
from keystate.operators.scan import Running, running
from keystate.plans import sql_blocks
from keystate.session import fresh_dir, ship_package
from keystate.sources import tables
from keystate.sources.topics import TOPIC_COLUMNS, TOPIC_TABLES, partition_of, read_topic, read_topics

TEXT_TABLES = ["left_texts", "right_texts"]
# JSON topics and the integer fields their values must carry.
JSON_FIELDS = {"ab_records": ["a", "b"], "a_updates": ["a"], "b_updates": ["b"], "upsert_log": ["product"]}
# Share of a topic's records that makes a key a heavy hitter, and the keys a
# sketch tracks (a count is at most about 1/4,000 of the records too high).
HEAVY_SHARE = 0.01
TRACKED_KEYS = 10000
# Rank accuracy of the lateness quantiles (error about 1/accuracy of the records).
LATENESS_ACCURACY = 10000
# Relative standard deviation of the hourly distinct-key estimate.
DISTINCT_KEYS_RSD = 0.01


def archive_topic(spark: SparkSession, base: str) -> DataFrame:
    """Copy all topic records unchanged into a folder table partitioned by topic
    and UTC record date.  Reruns replace the partitions they write."""
    out = fresh_dir(spark, "topic_archive")
    run_archive(spark, base, out)
    return read_archive(spark, out)


def run_archive(spark: SparkSession, base: str, out: str) -> None:
    rows = read_topics(spark, base).withColumn("dt", utc_date("timestamp"))
    tables.overwrite_partitions(rows, out, ["topic", "dt"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp, topic string, dt date"
    return spark.read.schema(schema).parquet(path).select(*TOPIC_COLUMNS, "dt")


def topic_partition_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per (topic, partition): records, null keys/values, distinct keys, offset and time ranges."""
    return read_topics(spark, base).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.countDistinct("key").alias("distinct_keys"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def key_activity_top(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest keys per topic: ``topic, rank, key, records, share``."""
    keyed = read_topics(spark, base).where(F.col("key").isNotNull())
    counts = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    totals = keyed.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    return top.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), codec.decode_utf8("key").alias("key"), "records",
        (F.col("records") / F.col("n")).alias("share"),
    )


def with_running_max_before(df: DataFrame) -> DataFrame:
    """``topic, key, partition, offset, timestamp`` and ``prev_max``, the largest
    timestamp among earlier-offset records of the topic and key."""
    spec = Running("prev_max", "max", F.col("timestamp"), before=True)
    needed = df.select("topic", "key", "partition", "offset", "timestamp")
    return running(needed, ["topic", "key"], ["offset", "partition"], F.col("offset"), [spec])


def late_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Records older than an earlier-arrived record of their key, and by how much."""
    keyed = read_topics(spark, base).where(F.col("key").isNotNull())
    scanned = with_running_max_before(keyed)
    return scanned.where(F.col("timestamp") < F.col("prev_max")).select(
        "topic", "partition", "offset", codec.decode_utf8("key").alias("key"), F.col("timestamp").alias("ts"),
        millis_between("prev_max", "timestamp").alias("behind_ms"),
    )


def approx_lateness_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: records, exact max lateness, approximate p50/p99/p99.9 lateness in ms."""
    keyed = read_topics(spark, base).where(F.col("key").isNotNull())
    late = with_running_max_before(keyed).select(
        "topic", F.greatest(F.coalesce(millis_between("prev_max", "timestamp"), F.lit(0)), F.lit(0)).alias("ms")
    )
    q = F.percentile_approx("ms", [0.5, 0.99, 0.999], LATENESS_ACCURACY)
    return late.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), F.max("ms").alias("max_ms"), q.alias("q")).select(
        "topic", "records", "max_ms", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms"), F.col("q")[2].alias("p999_ms")
    )


def dedupe(raw: DataFrame) -> DataFrame:
    """Keep the lowest offset of each group of copies (same partition, key,
    value and timestamp; nulls equal).  Aggregation combines map-side."""
    return raw.groupBy("topic", "partition", "key", "value", "timestamp").agg(F.min("offset").alias("offset")).select(*TOPIC_COLUMNS)


def dedupe_resent_records(spark: SparkSession, base: str) -> DataFrame:
    """Family snapshot records without producer retries."""
    return dedupe(read_topic(spark, base, "family_snapshots"))


def normal_keys(keys: pd.Series) -> pd.Series:
    """Trim white space, apply Unicode NFC, lower-case (one Arrow batch at a time)."""
    return keys.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def key_normalization_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct decoded keys per topic that share a normal form with another key.

    Keys are counted first, so normalization runs once per distinct key.
    """
    ship_package(spark)
    keyed = read_topics(spark, base).where(F.col("key").isNotNull())
    per_key = keyed.groupBy("topic", codec.decode_utf8("key").alias("key")).agg(F.count(F.lit(1)).alias("records"))
    normed = per_key.withColumn("norm_key", F.pandas_udf(normal_keys, "string")("key"))
    groups = normed.groupBy("topic", "norm_key").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return normed.join(groups, ["topic", "norm_key"], "left_semi").select("topic", "norm_key", "key", "records")


def text_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per text topic: nulls, empties, invalid UTF-8, non-ASCII, longest value,
    values changed by trimming white space."""
    raw = read_topics(spark, base, TEXT_TABLES)
    text = F.col("value").cast("string")
    valid = F.is_valid_utf8(text)
    return raw.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.length("value") == 0, 1)).alias("empty_values"),
        F.count(F.when(F.col("value").isNotNull() & ~valid, 1)).alias("invalid_utf8"),
        F.count(F.when(valid & (F.octet_length(text) > F.length(text)), 1)).alias("non_ascii"),
        F.max(F.length("value")).cast("bigint").alias("max_bytes"),
        F.count(F.when(valid & text.rlike("(?U)(^[\\s\\x1c-\\x1f]|[\\s\\x1c-\\x1f]$)"), 1)).alias("trimmed_differs"),
    )


def approx_distinct_keys_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct non-null keys per topic and UTC hour (HyperLogLog++)."""
    keyed = read_topics(spark, base).where(F.col("key").isNotNull())
    return keyed.groupBy("topic", utc_hour("timestamp").alias("hour")).agg(
        F.approx_count_distinct("key", DISTINCT_KEYS_RSD).alias("distinct_keys")
    )


def approx_top_keys(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter keys per topic (at least 1 % of its records), one bounded pass."""
    keyed = read_topics(spark, base).where(F.col("key").isNotNull()).select("topic", F.hex("key").alias("key"))
    top = F.expr(f"approx_top_k(key, {round(1 / HEAVY_SHARE)}, {TRACKED_KEYS})")
    found = keyed.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("topic", "n", F.inline("top"))
    return found.where(F.col("count") >= HEAVY_SHARE * F.col("n")).select(
        "topic", codec.decode_utf8(F.unhex("item")).alias("key"), F.col("count").alias("est_records")
    )


def family_quality_reason(value_bytes: Column, obj: Column, elems: Column, types: Column) -> Column:
    """Data-quality reason for a family snapshot value (the key is not judged).

    Takes the parsed object, member list and element types of
    :func:`keystate.operators.records.decode_snapshots`.
    """
    field = obj[codec.MEMBERS_FIELD]
    field_null = field.isNull() | (codec.variant_type(field) == "VOID")
    number = lambda t: t.isin(*codec.INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    elems_ok = F.forall(types, lambda t: (t == "STRING") | (t == "VOID") | number(t))
    return (
        F.when(value_bytes.isNull(), F.lit("null_value"))
        .when(obj.isNull(), F.lit("not_object"))
        .when(~field_null & (elems.isNull() | ~elems_ok), F.lit("bad_field"))
        .when(F.exists(F.map_keys(obj), lambda k: k != F.lit(codec.MEMBERS_FIELD)), F.lit("unknown_field"))
        .when(field_null | F.exists(types, lambda t: t == "VOID"), F.lit("null_members"))
        .otherwise(F.lit("ok"))
    )


def reject_counts_by_topic(spark: SparkSession, base: str) -> DataFrame:
    """Per JSON topic and reason (``ok`` for accepted records), the record count."""
    parts = []
    for table, fields in JSON_FIELDS.items():
        dec = decode_long_record(read_topic(spark, base, table), fields, require_key=False)
        parts.append(dec.select("topic", F.coalesce("reason", F.lit("ok")).alias("reason")))
    fam = decode_snapshots(read_topic(spark, base, "family_snapshots"))
    parts.append(fam.select("topic", family_quality_reason(F.col("value"), F.col("_obj"), F.col("elems"), F.col("types")).alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


# Hourly update-rate anomalies: a key's hour is flagged when its count lies at
# least this many standard deviations from the key's mean hourly count.
ANOMALY_Z = 3.0
# Keys active for fewer hours have no baseline of their own; their topic's is used.
ANOMALY_MIN_HOURS = 24


def key_update_rate_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Hours where a key's update count departs sharply from its usual hourly rate.

    A key's baseline is the mean and standard deviation of its hourly counts
    over every hour from its first to its last update, idle hours counting as
    zero (computed from sums, so idle hours are never materialised).  A key
    active for less than a day is held against all keys of its topic.  Active
    hours with ``|z| >= 3`` are reported: ``topic, key, hour, records,
    mean_rate, stddev_rate, zscore``.
    """
    raw = read_topics(spark, base, ["a_updates", "b_updates", "family_snapshots"]).where(F.col("key").isNotNull())
    hourly = raw.groupBy("topic", "key", utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("records"))
    span_hours = (F.unix_seconds(F.max("hour")) - F.unix_seconds(F.min("hour"))) / 3600 + 1
    base_stats = hourly.groupBy("topic", "key").agg(
        F.sum("records").alias("total"), F.sum(F.col("records") * F.col("records")).alias("sumsq"), span_hours.alias("hours")
    )
    sums = ["total", "sumsq", "hours"]
    topic_stats = base_stats.groupBy("topic").agg(*[F.sum(c).alias(f"topic_{c}") for c in sums])
    own = F.col("hours") >= ANOMALY_MIN_HOURS
    judged = base_stats.join(F.broadcast(topic_stats), "topic").select(  # one row per topic
        "topic", "key", *[F.when(own, F.col(c)).otherwise(F.col(f"topic_{c}")).alias(c) for c in sums]
    )
    mean = F.col("total") / F.col("hours")
    std = F.sqrt(F.greatest(F.col("sumsq") / F.col("hours") - mean * mean, F.lit(0.0)))
    stats = judged.select("topic", "key", mean.alias("mean_rate"), std.alias("stddev_rate"))
    z = (F.col("records") - F.col("mean_rate")) / F.col("stddev_rate")
    return (
        hourly.join(stats, ["topic", "key"])
        .where((F.col("stddev_rate") > 0) & (F.abs(z) >= ANOMALY_Z))
        .select("topic", codec.decode_utf8("key").alias("key"), "hour", "records", "mean_rate", "stddev_rate", z.alias("zscore"))
    )


# Partitions of the topic that :func:`repartition_topic` writes.
MORE_PARTITIONS = 12


def repartition_topic(spark: SparkSession, base: str, partitions: int = MORE_PARTITIONS) -> DataFrame:
    """Copy the family topic into one with more partitions, with new gapless offsets.

    ``src_partition, src_offset, key, value, timestamp, partition, offset``.  A key's records go to
    one partition and keep their order; records without a key are spread by their old place.
    """
    out = fresh_dir(spark, "repartitioned_topic")
    raw = read_topic(spark, base, "family_snapshots").select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key", "value", "timestamp"
    )
    dealt = F.coalesce("key", F.concat_ws("/", "src_partition", "src_offset").cast("binary"))
    placed = with_numbers(raw.withColumn("partition", partition_of(dealt, partitions)), "partition", ["src_partition", "src_offset"], "offset")
    placed.write.parquet(out)
    return spark.read.schema(placed.schema).parquet(out)


# JSON types of the Variant type names that are not numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Which top-level fields the JSON topics' objects hold, with which types, how often and when.

    ``topic, field, type, records, first_seen, last_seen``.  Values that are not one JSON object
    are left out.  Of a repeated name the last value counts.
    """
    raw = read_topics(spark, base, [*JSON_FIELDS, "family_snapshots"])
    objects = raw.select("topic", "timestamp", codec.json_fields(codec.decode_utf8("value")).alias("fields"))
    kind = F.col("field.value")
    named = F.when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
    for variant, name in JSON_TYPES.items():
        named = named.when(kind == variant, name)
    # For a plain explode the optimizer adds a filter that parses every value a second time.
    each = objects.select("topic", "timestamp", F.explode_outer("fields").alias("field")).where("field is not null")
    return each.groupBy("topic", F.col("field.key").alias("field"), named.otherwise("number").alias("type")).agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


# --- SQL restatements (DuckDB, over the raw tables registered as views) ------

ALL_TOPICS_SQL = " UNION ALL ".join(f"SELECT * FROM {t}" for t in TOPIC_TABLES)

TOPIC_PARTITION_STATS_SQL = f"""
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT key) AS distinct_keys,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(timezone('UTC', "timestamp")) AS min_ts, max(timezone('UTC', "timestamp")) AS max_ts
FROM ({ALL_TOPICS_SQL}) GROUP BY topic, "partition"
"""

KEY_ACTIVITY_TOP_SQL = f"""
WITH c AS (SELECT topic, key, count(*) AS records FROM ({ALL_TOPICS_SQL}) WHERE key IS NOT NULL GROUP BY topic, key),
     t AS (SELECT topic, sum(records) AS n FROM c GROUP BY topic),
     r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rnk FROM c)
SELECT r.topic, CAST(rnk AS INTEGER) AS rank, {sql_blocks.utf8('key')} AS key, records, records / n AS share
FROM r JOIN t USING (topic) WHERE rnk <= 20
"""

LATE_RECORD_REPORT_SQL = f"""
WITH s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, key ORDER BY "offset", "partition"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ({ALL_TOPICS_SQL}) WHERE key IS NOT NULL)
SELECT topic, "partition", "offset", {sql_blocks.utf8('key')} AS key, timezone('UTC', "timestamp") AS ts,
       CAST(epoch_ms(prev_max) - epoch_ms("timestamp") AS BIGINT) AS behind_ms
FROM s WHERE "timestamp" < prev_max
"""

DEDUPE_RESENT_RECORDS_SQL = """
SELECT key, value, topic, "partition", min("offset") AS "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM family_snapshots GROUP BY topic, "partition", key, value, "timestamp"
"""

TEXT_VALUE_PROFILE_SQL = """
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE try(decode(value)) IS NOT NULL AND octet_length(value) > length(try(decode(value)))) AS non_ascii,
       max(octet_length(value)) AS max_bytes,
       count(*) FILTER (WHERE try(decode(value)) IS NOT NULL AND try(decode(value)) <> trim(try(decode(value)), E' \\t\\n\\r\\x0b\\x0c')) AS trimmed_differs
FROM (SELECT * FROM left_texts UNION ALL SELECT * FROM right_texts) GROUP BY topic
"""


def _family_quality_sql() -> str:
    ftype = "try(json_type(v, '$.familyMemberRefs'))"
    types = "list_transform(try(json_extract(v, '$.familyMemberRefs[*]')), lambda x: json_type(x))"
    ok_elems = f"coalesce(list_bool_and(list_transform({types}, lambda t: t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true)"
    return f"""CASE WHEN value IS NULL THEN 'null_value'
      WHEN NOT {sql_blocks.is_object('v')} THEN 'not_object'
      WHEN {ftype} IS NOT NULL AND {ftype} <> 'NULL' AND ({ftype} <> 'ARRAY' OR NOT {ok_elems}) THEN 'bad_field'
      WHEN len(list_filter(try(json_keys(v)), lambda k: k <> 'familyMemberRefs')) > 0 THEN 'unknown_field'
      WHEN {ftype} IS NULL OR {ftype} = 'NULL' OR list_contains({types}, 'NULL') THEN 'null_members'
      ELSE 'ok' END"""


def _long_quality_sql(fields: list[str]) -> str:
    oks = " AND ".join(sql_blocks.long_field("v", f)[0] for f in fields)
    return f"""CASE WHEN value IS NULL THEN 'null_value'
      WHEN NOT {sql_blocks.is_object('v')} THEN 'not_object'
      WHEN NOT ({oks}) THEN 'bad_field' ELSE 'ok' END"""


REJECT_COUNTS_BY_TOPIC_SQL = (
    "SELECT topic, reason, count(*) AS records FROM ("
    + " UNION ALL ".join(
        f"SELECT topic, {_long_quality_sql(fields)} AS reason FROM ({sql_blocks.decoded(table)})" for table, fields in JSON_FIELDS.items()
    )
    + f" UNION ALL SELECT topic, {_family_quality_sql()} AS reason FROM ({sql_blocks.decoded('family_snapshots')})"
    + ") GROUP BY topic, reason"
)

ARCHIVE_TOPIC_SQL = f"""
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS dt
FROM ({ALL_TOPICS_SQL})
"""

KEY_NORMALIZATION_COLLISIONS_SQL = f"""
WITH k AS (SELECT topic, {sql_blocks.utf8('key')} AS key, count(*) AS records FROM ({ALL_TOPICS_SQL}) WHERE key IS NOT NULL GROUP BY 1, 2),
     n AS (SELECT *, lower(nfc_normalize(trim(key, E' \\t\\n\\r\\x0b\\x0c'))) AS norm_key FROM k),
     g AS (SELECT topic, norm_key FROM n GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT n.topic, n.norm_key, n.key, n.records FROM n JOIN g USING (topic, norm_key)
"""

JSON_FIELD_PROFILE_SQL = f"""
WITH o AS (SELECT topic, ts, v, unnest(json_keys(v)) AS field
           FROM ({' UNION ALL '.join(sql_blocks.decoded(t) for t in [*JSON_FIELDS, 'family_snapshots'])}) WHERE {sql_blocks.is_object('v')}),
     t AS (SELECT topic, ts, field, json_type(v, '$."' || field || '"') AS type FROM o)
SELECT topic, field, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
         WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type, count(*) AS records, min(ts) AS first_seen, max(ts) AS last_seen
FROM t GROUP BY ALL
"""
