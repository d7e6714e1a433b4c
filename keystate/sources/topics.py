"""Topic sources and sinks.

A topic is a table with the columns a Kafka reader returns::

    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp

The same jobs run on a live Kafka topic (``format("kafka")``) or on a folder
of Parquet files holding those columns (a topic dump or an archive).  The
readers here return that shape, and the writers accept it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.functions.codec import decode_utf8
from keystate.operators.numbering import with_numbers

TOPIC_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# The seven topic tables and the topic each one holds.
TOPIC_TABLES = {
    "family_snapshots": "family-topic",
    "ab_records": "table-input",
    "a_updates": "input-topic-a",
    "b_updates": "input-topic-b",
    "left_texts": "input-topic",
    "right_texts": "input-topic2",
    "upsert_log": "output-topic",
}


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_topic(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one topic table (Parquet) with the Kafka column layout."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(base, table)).select(*TOPIC_COLUMNS)


def read_topics(spark: SparkSession, base: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Union of several topic tables; ``topic`` tells them apart."""
    names = list(tables or TOPIC_TABLES)
    out = None
    for name in names:
        df = read_topic(spark, base, name)
        out = df if out is None else out.unionByName(df)
    return out


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic folder of Parquet files (or one Parquet file), oldest files first."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # The file source treats a plain path as a folder; a glob matching
        # exactly this one file makes it stream a single Parquet file.
        path = path[:-1] + "[" + path[-1] + "]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*TOPIC_COLUMNS)


def kafka_reader_options(bootstrap: str, topics: str | list[str], starting: str = "earliest") -> dict[str, str]:
    """Options for ``spark.read/readStream.format("kafka")``.

    ``starting`` is ``earliest`` for table scans and ``latest`` for a
    subscription that only sees records produced after it starts.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": names,
        "startingOffsets": starting,
        "includeHeaders": "false",
    }


def read_kafka_stream(spark: SparkSession, bootstrap: str, topics: str | list[str], starting: str = "latest") -> DataFrame:
    """Subscribe to live Kafka topics; returns the topic column layout."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_reader_options(bootstrap, topics, starting).items():
        reader = reader.option(k, v)
    return reader.load().select(*TOPIC_COLUMNS)


def text_records(df: DataFrame) -> DataFrame:
    """Decode key and value as UTF-8 text (bad bytes become U+FFFD).

    Adds ``k`` (decoded key), ``v`` (decoded value) and ``ts``; raw columns stay.
    """
    return df.withColumn("k", decode_utf8("key")).withColumn("v", decode_utf8("value")).withColumn("ts", F.col("timestamp"))


def as_topic_records(df: DataFrame, key: Column, value: Column, topic: str, timestamp: Column | None = None) -> DataFrame:
    """Shape rows as producer records: key bytes, value bytes, topic, timestamp.

    ``partition`` is left null (the producer's partitioner decides) and
    ``offset`` is assigned by the log, so it is null here too.
    """
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return df.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        ts.alias("timestamp"),
    )


def partition_of(key: Column, partitions: int) -> Column:
    """The topic partition of a record: it depends on the bytes of its key and on the number of partitions only."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def with_offsets(records: DataFrame, order: list[str], partitions: int = 8, ends: DataFrame | None = None) -> DataFrame:
    """Records as a topic holds them: dealt to partitions by key, with gapless offsets along ``order``.

    ``ends`` (``partition, next_offset``) lets the offsets continue those of records written earlier.
    """
    placed = with_numbers(records.withColumn("partition", partition_of(F.col("key"), partitions)), "partition", order, "offset")
    if ends is None:
        return placed
    continued = placed.join(F.broadcast(ends), "partition", "left")  # one row per partition
    return continued.withColumn("offset", F.col("offset") + F.coalesce("next_offset", F.lit(0))).drop("next_offset")


def write_topic_folder(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append producer records to a topic folder (Parquet, topic layout).

    Values of neighbouring records are much alike, which zstd uses and Parquet's dictionaries do not.
    """
    records.select(*TOPIC_COLUMNS).write.mode(mode).parquet(path, compression="zstd")


def write_kafka(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Send producer records to Kafka (at-least-once, like any Kafka producer)."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .save()
    )


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected records with their reason beside the main output (a new folder)."""
    rejects.write.parquet(path)
