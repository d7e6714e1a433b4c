"""The membership index jobs over the family snapshot topic.

* :func:`decode_family_snapshots` / :func:`reject_malformed_records` -- the
  accepted snapshots and the quarantine, one reason per reject.
* :func:`snapshot_diff` / :func:`member_fanout` -- the two halves of stage 1.
* :func:`last_write_wins` -- stage 2's surviving row per (person, family).
* :func:`membership_index_job` -- the full per-record person changelog,
  written as a person-keyed topic with JSON ``{id, familyStates}`` values.
* :func:`membership_final_state`, :func:`person_topic_snapshot`,
  :func:`membership_backfill` -- each person's last record, as a table, a
  compacted topic and an atomically switched table version.
* :func:`clean_membership_index` / :func:`stale_membership_audit` -- the
  record-time view and where the index's merge rule disagrees with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystate.functions import codec
from keystate.operators import membership as m
from keystate.operators.records import decode_snapshots, snapshot_rejects, valid_snapshots
from keystate.plans import sql_blocks
from keystate.session import fresh_dir, written
from keystate.sources import tables
from keystate.sources.topics import TOPIC_SCHEMA, as_topic_records, read_topic, with_offsets, write_quarantine, write_topic_folder

SNAPSHOT_TABLE = "family_snapshots"
OUTPUT_TOPIC = "family-members"
STATE_SCHEMA = "id string, family_states array<array<string>>"


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return valid_snapshots(read_topic(spark, base, SNAPSHOT_TABLE))


def decode_family_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Accepted snapshots: ``partition, offset, key, ts, members``."""
    return snapshots(spark, base).select("partition", "offset", F.col("family").alias("key"), "ts", "members")


def reject_malformed_records(spark: SparkSession, base: str) -> DataFrame:
    """Rejected snapshots ``partition, offset, key, value, reason``, also written
    to a quarantine folder."""
    out = fresh_dir(spark, "snapshot_quarantine")
    write_quarantine(snapshot_rejects(read_topic(spark, base, SNAPSHOT_TABLE)), out)
    return spark.read.schema("partition int, offset bigint, key string, value string, reason string").parquet(out)


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Tombstones: ``person, family, partition, offset, ts`` for each person who left."""
    ch = m.with_changes(snapshots(spark, base))
    return ch.select("family", "partition", "offset", "ts", F.explode("removed").alias("person")).select(
        "person", "family", "partition", "offset", "ts"
    )


def member_fanout(spark: SparkSession, base: str) -> DataFrame:
    """One row per current member of each snapshot, with the whole set."""
    s = snapshots(spark, base)
    return s.select(F.explode("members").alias("person"), "family", "partition", "offset", "ts", "members")


def kept_rows(spark: SparkSession, base: str) -> DataFrame:
    return m.last_write_wins(snapshots(spark, base))


def last_write_wins(spark: SparkSession, base: str) -> DataFrame:
    """Surviving stage-2 row per (person, family): ``person, family, ts, members``."""
    return kept_rows(spark, base).select("person", "family", "ts", "members")


INDEX_SCHEMA = "partition int, offset bigint, id string, family_states array<array<string>>"


def run_membership_index(spark: SparkSession, source_dir: str, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Run the index: quarantine rejects, write person records to a topic folder.

    The snapshots with their changes are written once to ``<out>/changes`` (the
    changelog reads them several ways, and a written table keeps decoding from
    running again); the changelog is computed once into ``<out>/rows``; the topic
    records are encoded from that table and the table is returned.  With
    ``partitions`` the records get their places in a topic of so many partitions
    and are written there alone, and the topic is returned; without, the topic's
    own writer gives the places.
    """
    raw = read_topic(spark, source_dir, SNAPSHOT_TABLE)
    write_quarantine(snapshot_rejects(raw), f"{out_dir}/quarantine")
    changed = m.with_ordered_changes(valid_snapshots(raw)).select("family", "ts", "members", "removed", "ord")
    changed.write.parquet(f"{out_dir}/changes", compression="zstd")
    changed = spark.read.schema(changed.schema).parquet(f"{out_dir}/changes")
    events = m.snapshot_rows(changed, ["ord"]).drop("members")
    places = []
    if partitions is not None:  # numbered before the lists are made: these rows are short
        places = ["partition", "offset"]
        events = with_offsets(events.withColumn("key", F.encode("person", "UTF-8")), ["ord", "key"], partitions).drop("key")
        events = events.withColumn("place", F.struct(*places)).drop(*places)
    rows = m.membership_changelog(events, changed, carry=["place"] if places else [])
    value = F.encode(codec.person_json("id", "family_states"), "UTF-8")
    if partitions is not None:
        records = rows.select(
            F.encode("id", "UTF-8").alias("key"), value.alias("value"), F.lit(OUTPUT_TOPIC).alias("topic"), "place.*", F.col("arrival").alias("timestamp")
        )
        write_topic_folder(records, f"{out_dir}/topic")
        return spark.read.schema(TOPIC_SCHEMA).parquet(f"{out_dir}/topic")
    rows.write.parquet(f"{out_dir}/rows", compression="zstd")
    records = spark.read.schema(rows.schema).parquet(f"{out_dir}/rows")
    write_topic_folder(as_topic_records(records, F.encode("id", "UTF-8"), value, OUTPUT_TOPIC), f"{out_dir}/topic")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{out_dir}/rows")


def changelog(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the index with their ``arrival``, not yet written."""
    changed = written(m.with_ordered_changes(snapshots(spark, base)).select("family", "ts", "members", "removed", "ord"))
    return m.membership_changelog(m.snapshot_rows(changed, ["ord"]).drop("members"), changed)


def membership_index_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-record person changelog ``partition, offset, id, family_states``."""
    return run_membership_index(spark, base, fresh_dir(spark, "membership_index"))


def final_state(spark: SparkSession, base: str) -> DataFrame:
    return m.final_states(kept_rows(spark, base)).select(F.col("person").alias("id"), "family_states")


def membership_final_state(spark: SparkSession, base: str) -> DataFrame:
    """Each person's last record: ``id, family_states`` (possibly empty)."""
    return final_state(spark, base)


def person_topic_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Final records as a compacted person-keyed topic: ``key, value`` bytes."""
    fs = final_state(spark, base)
    records = fs.select(F.encode("id", "UTF-8").alias("key"), F.encode(codec.person_json("id", "family_states"), "UTF-8").alias("value"))
    out = fresh_dir(spark, "person_topic")
    write_topic_folder(as_topic_records(records, F.col("key"), F.col("value"), OUTPUT_TOPIC), out)
    return spark.read.schema("key binary, value binary").parquet(out)


def run_backfill(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """Rebuild the person table from the earliest offset as a new version.

    The new version is written beside the old one and becomes visible only
    when its commit succeeds; earlier versions are left in place.
    """
    version = (tables.current_version(spark, table_root) or 0) + 1
    tables.publish(final_state(spark, source_dir), table_root, version)
    return tables.read_current(spark, table_root, STATE_SCHEMA)


def membership_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The rebuilt person table ``id, family_states`` after the switch."""
    return run_backfill(spark, base, fresh_dir(spark, "membership_table"))


def clean_membership_index(spark: SparkSession, base: str) -> DataFrame:
    """Per person, the sets of the families whose newest snapshot holds them."""
    cur = m.current_memberships(snapshots(spark, base))
    return cur.groupBy(F.col("person").alias("id")).agg(
        F.sort_array(F.collect_list("members")).alias("family_states"),
        F.count(F.lit(1)).cast("int").alias("families"),
    )


def stale_membership_audit(spark: SparkSession, base: str) -> DataFrame:
    """(person, family) pairs where exactly one of the index view (kept row not
    a tombstone) and the current sets holds the membership."""
    changed = written(m.with_ordered_changes(snapshots(spark, base)).select("family", "ts", "members", "removed", "ord", "replaced"))
    kept = m.kept_places(changed).select("person", "family", F.col("ts").alias("index_ts"), (~F.col("tombstone")).alias("in_index"))
    # A replaced snapshot is older than the next one of its family, so it cannot be the newest.
    left = changed.where(~F.col("replaced")).select("family", "ts", "ord.offset", "ord.partition", "members")
    latest = written(m.current_sets(left))
    current = latest.select("family", F.explode("members").alias("person"), F.lit(True).alias("in_current"))
    both = kept.join(current, ["person", "family"], "full_outer")
    flagged = both.where(F.coalesce("in_index", F.lit(False)) != F.coalesce("in_current", F.lit(False)))
    return flagged.join(latest.select("family", F.col("ts").alias("current_ts")), "family", "left").select(
        "person",
        "family",
        F.when(F.coalesce("in_index", F.lit(False)), F.lit("stale")).otherwise(F.lit("missing")).alias("kind"),
        "index_ts",
        "current_ts",
    )


def snapshot_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot record with its reason (null when accepted)."""
    return decode_snapshots(read_topic(spark, base, SNAPSHOT_TABLE))


# --- SQL restatements (DuckDB), checked by the tests ---------------------------

DECODE_FAMILY_SNAPSHOTS_SQL = f"""SELECT "partition", "offset", family AS key, ts, members FROM ({sql_blocks.snapshots()})"""

REJECT_MALFORMED_RECORDS_SQL = f"""
SELECT "partition", "offset", k AS key, v AS value, reason
FROM (SELECT *, {sql_blocks.snapshot_reason()} AS reason FROM ({sql_blocks.decoded('family_snapshots')})) WHERE reason IS NOT NULL
"""

SNAPSHOT_DIFF_SQL = f"""SELECT unnest(removed) AS person, family, "partition", "offset", ts FROM ({sql_blocks.snapshot_changes()})"""

MEMBER_FANOUT_SQL = f"""SELECT unnest(members) AS person, family, "partition", "offset", ts, members FROM ({sql_blocks.snapshots()})"""

LAST_WRITE_WINS_SQL = f"""SELECT person, family, ts, members FROM ({sql_blocks.kept_rows()})"""

MEMBERSHIP_FINAL_STATE_SQL = f"""
SELECT person AS id, coalesce(list_sort(list(members) FILTER (WHERE members IS NOT NULL)), []::VARCHAR[][]) AS family_states
FROM ({sql_blocks.kept_rows()}) GROUP BY person
"""

MEMBERSHIP_INDEX_SQL = f"""
WITH r AS ({sql_blocks.stage_one()}),
     k AS (SELECT person, family, arrival, "partition", "offset",
             max(struct_pack(t := ts, a := arrival, p := "partition", o := "offset", m := members))
               OVER (PARTITION BY person, family ORDER BY arrival, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS kept,
             lead(struct_pack(a := arrival, p := "partition", o := "offset"))
               OVER (PARTITION BY person, family ORDER BY arrival, "partition", "offset") AS nxt
           FROM r)
SELECT r."partition", r."offset", r.person AS id,
       coalesce(list_sort(list(k.kept.m) FILTER (WHERE k.kept.m IS NOT NULL)), []::VARCHAR[][]) AS family_states
FROM r JOIN k ON r.person = k.person
  AND struct_pack(a := k.arrival, p := k."partition", o := k."offset") <= struct_pack(a := r.arrival, p := r."partition", o := r."offset")
  AND (k.nxt IS NULL OR k.nxt > struct_pack(a := r.arrival, p := r."partition", o := r."offset"))
GROUP BY r."partition", r."offset", r.person
"""

CLEAN_MEMBERSHIP_INDEX_SQL = f"""
SELECT person AS id, list_sort(list(members)) AS family_states, CAST(count(*) AS INTEGER) AS families
FROM (SELECT unnest(members) AS person, members FROM ({sql_blocks.current_sets()})) GROUP BY person
"""

STALE_MEMBERSHIP_AUDIT_SQL = f"""
WITH kept AS (SELECT person, family, ts AS index_ts, members IS NOT NULL AS in_index FROM ({sql_blocks.kept_rows()})),
     cur AS (SELECT family, ts AS current_ts, members FROM ({sql_blocks.current_sets()})),
     curm AS (SELECT unnest(members) AS person, family, true AS in_current FROM cur),
     j AS (SELECT coalesce(kept.person, curm.person) AS person, coalesce(kept.family, curm.family) AS family,
                  coalesce(in_index, false) AS in_index, coalesce(in_current, false) AS in_current, index_ts
           FROM kept FULL OUTER JOIN curm ON kept.person = curm.person AND kept.family = curm.family)
SELECT j.person, j.family, CASE WHEN in_index THEN 'stale' ELSE 'missing' END AS kind, index_ts, cur.current_ts
FROM j LEFT JOIN cur ON j.family = cur.family WHERE in_index <> in_current
"""

PERSON_TOPIC_SNAPSHOT_SQL = f"""
SELECT encode(id) AS key, encode(CAST(to_json(struct_pack(id := id, familyStates := family_states)) AS VARCHAR)) AS value
FROM ({MEMBERSHIP_FINAL_STATE_SQL})
"""
