"""keystate: keyed topic processing on Spark.

Batch and Structured Streaming jobs over Kafka-shaped topic tables
(``key binary, value binary, topic, partition, offset, timestamp``):
decoding and validating keyed JSON and text records, keeping the latest
row per key, pair joins on arrival order, latest-state joins kept as
upsert tables, and a person-keyed membership index built from family
member snapshots.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
