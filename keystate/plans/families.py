"""Family and membership analytics over accepted family snapshots.

"Current" always means a family's newest snapshot by record time (ties to the
higher offset); "previous" means the family's previous snapshot by arrival
(offset order) unless a job says it orders by record time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystate.functions import codec
from keystate.functions.timefns import millis_between, utc_date, utc_hour
from keystate.operators import membership as m
from keystate.operators.graph import connected_components
from keystate.operators.latest import latest_by
from keystate.operators.scan import Running, running
from keystate.operators.records import decode_snapshots
from keystate.plans import sql_blocks
from keystate.plans.membership import SNAPSHOT_TABLE, snapshots
from keystate.session import fresh_dir
from keystate.sources import tables
from keystate.sources.topics import read_topic

# Point in time of the as-of membership report.
AS_OF = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
# Relative rank error allowed by the approximate quantile reports.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-person estimate.
DISTINCT_RSD = 0.005


def family_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """``family, ts, members, size`` of each family's newest snapshot."""
    cur = m.current_sets(snapshots(spark, base))
    return cur.select("family", "ts", "members", F.size("members").alias("size"))


def family_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """``size, families``: how many families have a current set of each size."""
    cur = m.current_sets(snapshots(spark, base))
    return cur.groupBy(F.size("members").alias("size")).agg(F.count(F.lit(1)).alias("families"))


def family_out_of_order_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Per family: snapshots arriving older than or tied with the previous one, and empties."""
    s = snapshots(spark, base).select("family", "partition", "offset", "ts", F.size("members").alias("size"))
    prev = Running("prev_ts", "last", F.col("ts"), before=True)
    walked = running(s, ["family"], ["offset", "partition"], F.col("offset"), [prev])
    behind = millis_between("prev_ts", "ts")
    return walked.groupBy("family").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("ts") < F.col("prev_ts"), 1)).alias("older_than_previous"),
        F.count(F.when(F.col("ts") == F.col("prev_ts"), 1)).alias("ties_with_previous"),
        F.count(F.when(F.col("size") == 0, 1)).alias("empty_snapshots"),
        F.coalesce(F.max(F.when(F.col("ts") < F.col("prev_ts"), behind)), F.lit(0)).cast("bigint").alias("max_behind_ms"),
    )


def family_snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: ``added`` and ``removed`` against the previous one by arrival."""
    ch = m.with_changes(snapshots(spark, base))
    return ch.select("family", "partition", "offset", "ts", "added", "removed")


def family_churn_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour: snapshots, members joining and leaving, distinct families."""
    ch = m.with_changes(snapshots(spark, base))
    return ch.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(F.size("added")).cast("bigint").alias("joins"),
        F.sum(F.size("removed")).cast("bigint").alias("leaves"),
        F.countDistinct("family").alias("families"),
    )


def member_ref_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Member references written as numbers, padded with white space, or repeated.

    Only snapshots holding such an element are exploded, so the shuffle is
    proportional to the anomalies rather than to all members.
    """
    dec = decode_snapshots(read_topic(spark, base, SNAPSHOT_TABLE)).where(F.col("reason").isNull())
    elems = F.arrays_zip(codec.element_texts(F.col("elems")).alias("text"), F.col("types").alias("type"))
    numeric = lambda t: t.isin(*codec.INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    padded = lambda x: (x["type"] == "STRING") & x["text"].rlike("(?U)(^\\s|\\s$)")
    cand = dec.select("partition", "offset", "family", elems.alias("elems")).where(
        F.exists("elems", lambda x: numeric(x["type"]) | padded(x))
        | (F.size("elems") != F.size(F.array_distinct(F.transform("elems", lambda x: x["text"]))))
    )
    per_text = cand.select("partition", "offset", "family", F.explode("elems").alias("e")).groupBy(
        "partition", "offset", "family", F.col("e.text").alias("member")
    ).agg(
        F.count(F.lit(1)).cast("int").alias("occurrences"),
        F.max(numeric(F.col("e.type"))).alias("is_number"),
        F.max(padded(F.col("e"))).alias("is_padded"),
    )
    kinds = F.filter(
        F.array(
            F.when(F.col("is_number"), F.lit("number")),
            F.when(F.col("is_padded"), F.lit("padded")),
            F.when(F.col("occurrences") > 1, F.lit("repeated")),
        ),
        lambda k: k.isNotNull(),
    )
    return per_text.select("partition", "offset", "family", "member", F.explode(kinds).alias("kind"), "occurrences")


def equal_member_families(spark: SparkSession, base: str) -> DataFrame:
    """Families whose non-empty current sets are identical, grouped."""
    cur = m.current_sets(snapshots(spark, base)).where(F.size("members") > 0).select("family", "members")
    groups = cur.groupBy("members").agg(F.count(F.lit(1)).alias("group_size"), F.min("family").alias("first_family")).where(
        F.col("group_size") >= 2
    )
    return cur.join(groups, "members").select("family", "members", "group_size", "first_family")


def co_member_edges(spark: SparkSession, base: str) -> DataFrame:
    """``person_a < person_b`` once per current family holding both.

    An equi-join on family: its size is the sum of squared current set sizes,
    which is bounded by the largest family, not by the number of snapshots.
    """
    cur = m.current_memberships(snapshots(spark, base)).select("family", "person")
    a = cur.select("family", F.col("person").alias("person_a"))
    b = cur.select("family", F.col("person").alias("person_b"))
    return a.join(b, "family").where(F.col("person_a") < F.col("person_b"))


def co_member_pairs(spark: SparkSession, base: str) -> DataFrame:
    """``person_a, person_b, shared``: pairs sharing at least one current family."""
    return co_member_edges(spark, base).groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("shared"))


def person_family_counts(spark: SparkSession, base: str) -> DataFrame:
    """``person, families, co_members`` over the current sets."""
    names = m.current_memberships(snapshots(spark, base)).select("person", F.explode("members").alias("name"))
    shared = names.groupBy("person", "name").agg(F.count(F.lit(1)).alias("n"))
    # A person's own name stands in each of their families once.
    return shared.groupBy("person").agg(
        F.max(F.when(F.col("name") == F.col("person"), F.col("n"))).alias("families"), (F.count(F.lit(1)) - 1).alias("co_members")
    )


def household_components(spark: SparkSession, base: str) -> DataFrame:
    """``person, component, size``: people linked through shared current families."""
    cur = m.current_memberships(snapshots(spark, base)).select("person", "family")
    comp = connected_components(cur, "person", "family")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("person", "component", "size")


def membership_as_of(spark: SparkSession, base: str, at: dt.datetime = AS_OF) -> DataFrame:
    """``family, person, snapshot_ts`` from each family's newest snapshot not after ``at``."""
    s = snapshots(spark, base).where(F.col("ts") <= F.lit(at))
    cur = latest_by(s, ["family"], ["ts", "offset", "partition"], ["members"])
    return cur.select("family", F.explode("members").alias("person"), F.col("ts").alias("snapshot_ts"))


def daily_memberships(snaps: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``day, family, person, snapshot_ts`` for each day from ``first_day`` to ``last_day``."""
    per_day = latest_by(snaps.withColumn("day", utc_date("ts")), ["family", "day"], ["ts", "offset", "partition"], ["members"])
    fam_days = per_day.groupBy("family").agg(F.min("day").alias("first"))
    grid = fam_days.select("family", F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
    w = Window.partitionBy("family").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(per_day, ["family", "day"], "left").select(
        "day", "family", F.last(F.when(F.col("ts").isNotNull(), F.struct("ts", "members")), ignorenulls=True).over(w).alias("s")
    )
    return filled.where(F.col("day") >= F.lit(first_day)).select(
        "day", "family", F.explode("s.members").alias("person"), F.col("s.ts").alias("snapshot_ts")
    )


def membership_daily_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """End-of-day membership for every day, written one folder partition per day."""
    snaps = snapshots(spark, base)
    bounds = snaps.agg(F.min(utc_date("ts")).alias("lo"), F.max(utc_date("ts")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "day date, family string, person string, snapshot_ts timestamp")
    out = fresh_dir(spark, "membership_daily")
    tables.overwrite_partitions(daily_memberships(snaps, bounds["lo"], bounds["hi"]), out, ["day"])
    return spark.read.schema("family string, person string, snapshot_ts timestamp, day date").parquet(out).select(
        "day", "family", "person", "snapshot_ts"
    )


def _spans(changed: DataFrame, order: list[str]) -> DataFrame:
    """Open and close events per (family, person), paired.

    A person's events in a family alternate open, close, open... (nobody can
    leave before joining), so the k-th close ends the k-th open.  Both are
    numbered with a running count and joined on (family, person, k); no
    window spans a whole (family, person) history.
    """
    opens = changed.select("family", "ts", "offset", "partition", F.explode("added").alias("person"), F.lit(True).alias("is_open"))
    closes = changed.select("family", "ts", "offset", "partition", F.explode("removed").alias("person"), F.lit(False).alias("is_open"))
    numbered = running(opens.unionByName(closes), ["family", "person"], order, m.scan_position(order), [
        Running("n_open", "count", F.when(F.col("is_open"), F.lit(1))),
        Running("n_close", "count", F.when(~F.col("is_open"), F.lit(1))),
    ])
    o = numbered.where("is_open").select("family", "person", F.col("n_open").alias("k"), "ts", "offset", "partition")
    c = numbered.where(~F.col("is_open")).select(
        "family", "person", F.col("n_close").alias("k"), F.col("ts").alias("close_ts"), F.col("offset").alias("close_offset")
    )
    return o.join(c, ["family", "person", "k"], "left")


HISTORY_SCHEMA = "family string, person string, valid_from timestamp, from_offset bigint, valid_to timestamp"


def run_membership_history(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Merge the spans of all (family, person) pairs of the topic into the table at ``root``.

    A rerun replaces the spans of the pairs that it finds and keeps those of all others.
    """
    order = ["ts", "offset", "partition"]
    ch = m.with_changes(snapshots(spark, base), order)
    spans = _spans(ch, order).select(
        "family", "person", F.col("ts").alias("valid_from"), F.col("offset").alias("from_offset"), F.col("close_ts").alias("valid_to")
    )
    tables.upsert_merge(spark, root, spans, ["family", "person"], (tables.current_version(spark, root) or 0) + 1)
    return tables.read_current(spark, root, HISTORY_SCHEMA)


def membership_history_scd(spark: SparkSession, base: str) -> DataFrame:
    """Validity-dated spans by record time: ``family, person, valid_from, from_offset, valid_to``."""
    return run_membership_history(spark, base, fresh_dir(spark, "membership_history"))


def membership_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Spans by arrival order: ``person, family, open_offset, open_ts, close_offset, close_ts``."""
    order = ["offset", "partition"]
    ch = m.with_changes(snapshots(spark, base), order)
    return _spans(ch, order).select(
        "person", "family", F.col("offset").alias("open_offset"), F.col("ts").alias("open_ts"), "close_offset", "close_ts"
    )


def approx_family_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact family count and largest size; approximate p50, p90, p99 of current sizes."""
    sizes = m.current_sets(snapshots(spark, base)).select(F.size("members").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sizes.agg(F.count(F.lit(1)).alias("families"), F.max("size").cast("int").alias("max_size"), q.alias("q")).select(
        "families", "max_size", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")
    )


def approx_distinct_persons(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and overall (day null): valid snapshots and approximate distinct persons."""
    s = snapshots(spark, base).select(utc_date("ts").alias("day"), "members")
    exploded = s.select("day", F.posexplode_outer("members").alias("pos", "person"))
    return exploded.rollup("day").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("snapshots"),
        F.approx_count_distinct("person", DISTINCT_RSD).alias("persons"),
    )


# --- SQL restatements (DuckDB), checked by the tests ---------------------------

FAMILY_LATEST_SNAPSHOT_SQL = f"""SELECT family, ts, members, CAST(len(members) AS INTEGER) AS size FROM ({sql_blocks.current_sets()})"""

FAMILY_SIZE_DISTRIBUTION_SQL = f"""
SELECT CAST(len(members) AS INTEGER) AS size, count(*) AS families FROM ({sql_blocks.current_sets()}) GROUP BY 1
"""

FAMILY_OUT_OF_ORDER_SNAPSHOTS_SQL = f"""
WITH s AS (SELECT *, lag(ts) OVER (PARTITION BY family ORDER BY "offset", "partition") AS prev_ts FROM ({sql_blocks.snapshots()}))
SELECT family, count(*) AS snapshots, count(*) FILTER (WHERE ts < prev_ts) AS older_than_previous,
       count(*) FILTER (WHERE ts = prev_ts) AS ties_with_previous, count(*) FILTER (WHERE len(members) = 0) AS empty_snapshots,
       CAST(coalesce(max(epoch_ms(prev_ts) - epoch_ms(ts)) FILTER (WHERE ts < prev_ts), 0) AS BIGINT) AS max_behind_ms
FROM s GROUP BY family
"""

FAMILY_SNAPSHOT_CHANGES_SQL = f"""SELECT family, "partition", "offset", ts, added, removed FROM ({sql_blocks.snapshot_changes()})"""

FAMILY_CHURN_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS snapshots, sum(len(added)) AS joins, sum(len(removed)) AS leaves,
       count(DISTINCT family) AS families
FROM ({sql_blocks.snapshot_changes()}) GROUP BY 1
"""

EQUAL_MEMBER_FAMILIES_SQL = f"""
WITH c AS (SELECT family, members FROM ({sql_blocks.current_sets()}) WHERE len(members) > 0),
     g AS (SELECT members, count(*) AS group_size, min(family) AS first_family FROM c GROUP BY members HAVING count(*) >= 2)
SELECT c.family, c.members, g.group_size, g.first_family FROM c JOIN g ON c.members = g.members
"""

_CURRENT_MEMBERS_SQL = f"SELECT family, ts, members, unnest(members) AS person FROM ({sql_blocks.current_sets()})"

CO_MEMBER_PAIRS_SQL = f"""
WITH m AS ({_CURRENT_MEMBERS_SQL})
SELECT a.person AS person_a, b.person AS person_b, count(*) AS shared
FROM m a JOIN m b ON a.family = b.family AND a.person < b.person GROUP BY 1, 2
"""

PERSON_FAMILY_COUNTS_SQL = f"""
WITH m AS ({_CURRENT_MEMBERS_SQL}),
     co AS (SELECT DISTINCT a.person, b.person AS other FROM m a JOIN m b ON a.family = b.family AND a.person <> b.person)
SELECT f.person, f.families, coalesce(c.n, 0) AS co_members
FROM (SELECT person, count(*) AS families FROM m GROUP BY person) f
LEFT JOIN (SELECT person, count(*) AS n FROM co GROUP BY person) c ON f.person = c.person
"""

MEMBERSHIP_AS_OF_SQL = f"""
SELECT family, unnest(members) AS person, ts AS snapshot_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY ts DESC, "offset" DESC, "partition" DESC) AS rn
  FROM ({sql_blocks.snapshots()}) WHERE ts <= TIMESTAMP '2026-03-05 12:00:00') WHERE rn = 1
"""

MEMBERSHIP_DAILY_SNAPSHOTS_SQL = f"""
WITH d AS (SELECT CAST(ts AS DATE) AS day, * FROM ({sql_blocks.snapshots()})),
     per AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY family, day ORDER BY ts DESC, "offset" DESC, "partition" DESC) AS rn
                            FROM d) WHERE rn = 1),
     hi AS (SELECT max(day) AS hi FROM d),
     grid AS (SELECT f.family, CAST(unnest(generate_series(f.first, hi.hi, INTERVAL 1 DAY)) AS DATE) AS day
              FROM (SELECT family, min(day) AS first FROM d GROUP BY family) f, hi),
     filled AS (SELECT grid.day, grid.family,
                  last_value(CASE WHEN per.ts IS NOT NULL THEN struct_pack(t := per.ts, m := per.members) END IGNORE NULLS)
                    OVER (PARTITION BY grid.family ORDER BY grid.day ROWS UNBOUNDED PRECEDING) AS s
                FROM grid LEFT JOIN per ON grid.family = per.family AND grid.day = per.day)
SELECT day, family, unnest(s.m) AS person, s.t AS snapshot_ts FROM filled
"""


def _spans_sql(order: str) -> str:
    c = sql_blocks.snapshot_changes(order)
    ev = f"""SELECT family, ts, "offset", "partition", unnest(added) AS person, true AS is_open FROM ({c})
             UNION ALL SELECT family, ts, "offset", "partition", unnest(removed) AS person, false AS is_open FROM ({c})"""
    return f"""SELECT *, lead(ts) OVER w AS close_ts, lead("offset") OVER w AS close_offset FROM ({ev})
               WINDOW w AS (PARTITION BY family, person ORDER BY {order})"""


MEMBERSHIP_HISTORY_SCD_SQL = f"""
SELECT family, person, ts AS valid_from, "offset" AS from_offset, close_ts AS valid_to
FROM ({_spans_sql('ts, "offset", "partition"')}) WHERE is_open
"""

MEMBERSHIP_INTERVALS_SQL = f"""
SELECT person, family, "offset" AS open_offset, ts AS open_ts, close_offset, close_ts
FROM ({_spans_sql('"offset", "partition"')}) WHERE is_open
"""

MEMBER_REF_ANOMALIES_SQL = f"""
WITH s AS (SELECT "partition", "offset", k AS family, json_extract(v, '$.familyMemberRefs[*]') AS elems
           FROM (SELECT *, {sql_blocks.snapshot_reason()} AS reason FROM ({sql_blocks.decoded('family_snapshots')})) WHERE reason IS NULL),
     e AS (SELECT "partition", "offset", family, json_extract_string(x, '$') AS member, json_type(x) AS t
           FROM s, unnest(elems) AS u(x)),
     g AS (SELECT "partition", "offset", family, member, CAST(count(*) AS INTEGER) AS occurrences,
                  bool_or(t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS is_number,
                  bool_or(t = 'VARCHAR' AND regexp_matches(member, '^\\s|\\s$')) AS is_padded
           FROM e GROUP BY ALL)
SELECT "partition", "offset", family, member, 'number' AS kind, occurrences FROM g WHERE is_number
UNION ALL SELECT "partition", "offset", family, member, 'padded', occurrences FROM g WHERE is_padded
UNION ALL SELECT "partition", "offset", family, member, 'repeated', occurrences FROM g WHERE occurrences > 1
"""
