"""The derived-column job: ``c = a + b`` for every record of the a/b topic.

Reads the topic from the earliest offset as typed rows (``a``, ``b`` are
64-bit integers; numeric strings count; missing or null fields are null;
unknown fields are ignored), adds ``c = a + b`` wrapping on 64-bit overflow,
and writes each row as an append-topic record whose JSON value is
``{"a":..,"b":..,"c":..}`` with nulls written out.  Rejected records go to a
quarantine folder with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.functions import codec
from keystate.functions.timefns import utc_hour
from keystate.operators.records import decode_long_record
from keystate.plans import sql_blocks
from keystate.session import fresh_dir
from keystate.sources.topics import as_topic_records, read_topic, write_quarantine, write_topic_folder

OUTPUT_TOPIC = "table-output"
ROW_COLUMNS = ["partition", "offset", "key", "a", "b", "c"]
ROWS_SCHEMA = "partition int, offset bigint, key string, a bigint, b bigint, c bigint"


def derive(raw: DataFrame) -> DataFrame:
    """Decoded a/b records with ``c`` and ``reason`` (null for accepted rows)."""
    dec = decode_long_record(raw, ["a", "b"], require_key=False)
    return dec.withColumn("c", codec.wrapping_add(F.col("a"), F.col("b")))


def derived_rows(raw: DataFrame) -> DataFrame:
    """Accepted rows: ``partition, offset, key, a, b, c``."""
    return derive(raw).where(F.col("reason").isNull()).select("partition", "offset", F.col("k").alias("key"), "a", "b", "c")


def output_records(accepted: DataFrame) -> DataFrame:
    """Producer records for the output topic: the raw key bytes as received and
    the JSON value ``{"a":..,"b":..,"c":..}`` with nulls written out."""
    value = F.to_json(F.struct("a", "b", "c"), {"ignoreNullFields": "false"})
    return as_topic_records(accepted, F.col("key"), F.encode(value, "UTF-8"), OUTPUT_TOPIC)


def run_derived_column(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Run the job: write the typed rows, the output topic folder and the
    quarantine; return the rows.  Records are decoded once, into ``<out>/rows``
    (which keeps the raw key bytes for the topic), and the topic is encoded
    from that table."""
    raw = read_topic(spark, source_dir, "ab_records")
    dec = derive(raw)
    accepted = dec.where(F.col("reason").isNull()).select("partition", "offset", F.col("k").alias("key"), "a", "b", "c", F.col("key").alias("key_bytes"))
    accepted.write.parquet(f"{out_dir}/rows")
    written = spark.read.schema(ROWS_SCHEMA + ", key_bytes binary").parquet(f"{out_dir}/rows")
    write_topic_folder(output_records(written.withColumn("key", F.col("key_bytes"))), f"{out_dir}/topic", mode="errorifexists")
    rejects = dec.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("k").alias("key"), codec.decode_utf8("value").alias("value"), "reason"
    )
    write_quarantine(rejects, f"{out_dir}/quarantine")
    return written.select(*ROW_COLUMNS)


def derived_column_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the derived-column job, after writing its topic and quarantine."""
    return run_derived_column(spark, base, fresh_dir(spark, "derived_column"))


def derived_column_hourly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Hourly totals of ``c`` by record time: count, null count, exact sum, min, max."""
    dec = derive(read_topic(spark, base, "ab_records")).where(F.col("reason").isNull())
    return dec.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("c").isNull(), 1)).alias("null_c"),
        F.sum(F.col("c").cast("decimal(38,0)")).alias("sum_c"),
        F.min("c").alias("min_c"),
        F.max("c").alias("max_c"),
    )


# --- SQL restatements (DuckDB), checked by the tests ---------------------------

DERIVED_ROWS_SQL = f"""
SELECT "partition", "offset", k AS key, a, b, {sql_blocks.wrap64('CAST(a AS HUGEINT) + b')} AS c
FROM ({sql_blocks.long_records('ab_records', ['a', 'b'], require_key=False)})
"""

DERIVED_COLUMN_HOURLY_TOTALS_SQL = f"""
WITH r AS (SELECT ts, {sql_blocks.wrap64('CAST(a AS HUGEINT) + b')} AS c
           FROM ({sql_blocks.long_records('ab_records', ['a', 'b'], require_key=False)}))
SELECT date_trunc('hour', ts) AS hour, count(*) AS records, count(*) FILTER (WHERE c IS NULL) AS null_c,
       CAST(sum(CAST(c AS HUGEINT)) AS DECIMAL(38, 0)) AS sum_c, min(c) AS min_c, max(c) AS max_c
FROM r GROUP BY 1
"""
