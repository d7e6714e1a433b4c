"""The membership index: family member snapshots to per-person records.

A family snapshot carries the family's whole member set.  The index runs in
two keyed stages:

1. **By family, in arrival order** (:func:`snapshot_rows`): each snapshot is
   compared with the family's previous snapshot.  Every person who left gets a
   tombstone row (``members`` null) and every current member gets a row with
   the whole set, all stamped with the snapshot's record time.
2. **By person** (:func:`kept_places`, :func:`membership_changelog`): per
   (person, family) the stored row is replaced by a later row unless the
   stored row's record time is strictly greater, so tombstones block older
   rows.  A person's record lists the non-null stored sets, each sorted, the
   list sorted, equal sets from different families repeated.

Because stage 1 follows arrival order and stage 2 record time, a snapshot
that arrives late can leave a stale membership; :func:`current_sets` gives
the clean view (each family's newest snapshot by record time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystate.operators.latest import latest_by
from keystate.operators.ordering import order_struct
from keystate.operators.scan import Running, dealt, running
from keystate.session import written


def with_previous(snapshots: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """Add ``prev``: the family's previous snapshot's members (null for the first).

    The default order is arrival order (offset order within the family);
    ``["ts", "offset", "partition"]`` orders by record time.  A segmented scan
    keeps a hot family spread over many tasks.
    """
    cols = order_cols or ["offset", "partition"]
    return _with_previous(snapshots, cols, [])


def _with_previous(snapshots: DataFrame, order: list[str], more: list[Running]) -> DataFrame:
    prev = Running("_prev", "last", F.struct(F.col("members").alias("m")), before=True)
    scanned = running(snapshots, ["family"], order, scan_position(order), [prev, *more])
    return scanned.withColumn("prev", F.col("_prev.m")).drop("_prev")


def scan_position(order: list[str]) -> Column:
    """The position along a scan by record time or by offset."""
    return F.unix_micros("ts") if order[0] == "ts" else F.col("offset")


def with_changes(snapshots: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """Add ``added`` and ``removed`` against the previous snapshot (sorted, distinct)."""
    return _changes(with_previous(snapshots, order_cols))


def with_ordered_changes(snapshots: DataFrame) -> DataFrame:
    """:func:`with_changes` by arrival, and ``ord``, the global arrival order
    ``(arrival, partition, offset)``, from one scan.

    ``replaced`` tells whether the family's next snapshot is no older.  It then has a newer row
    for every member of this one: a row for those who stayed, a tombstone for those who left.
    """
    arrival = Running("arrival", "max", F.col("ts"))
    after = Running("_next", "next", F.struct("ts", "partition", "offset"))
    changed = _changes(_with_previous(snapshots, ["offset", "partition"], [arrival, after])).withColumn("ord", order_struct())
    next_ord = F.struct(F.greatest("arrival", "_next.ts").alias("arrival"), "_next.partition", "_next.offset")
    newer = F.struct(F.col("_next.ts").alias("ts"), next_ord.alias("ord")) > F.struct("ts", "ord")
    return changed.withColumn("replaced", F.col("_next").isNotNull() & newer).drop("_next")


def _changes(walked: DataFrame) -> DataFrame:
    prev = F.coalesce(F.col("prev"), F.array().cast("array<string>"))
    return walked.withColumn("added", F.array_except("members", prev)).withColumn("removed", F.array_except(prev, "members"))


def snapshot_rows(changed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Stage 1: tombstones for removed persons and one row per current member.

    Input has ``family, ts, members, removed`` (from :func:`with_changes`).
    Output: ``person, family, ts, members`` (null for a tombstone), plus
    ``tombstone`` and any ``extra`` columns carried from the snapshot.
    """
    keep = extra or []
    rows = F.concat(
        F.transform("removed", lambda p: F.struct(p.alias("person"), F.lit(True).alias("tombstone"))),
        F.transform("members", lambda p: F.struct(p.alias("person"), F.lit(False).alias("tombstone"))),
    )
    return changed.select("family", "ts", "members", *keep, F.explode(rows).alias("_r")).select(
        F.col("_r.person").alias("person"),
        "family",
        "ts",
        F.when(~F.col("_r.tombstone"), F.col("members")).alias("members"),
        F.col("_r.tombstone").alias("tombstone"),
        *keep,
    )


def kept_places(changed: DataFrame) -> DataFrame:
    """Stage 2 merge: per (person, family) the surviving row's ``ts``, ``ord`` and ``tombstone``.

    The survivor has the greatest ``ts``; among equal times the later row in
    arrival order wins.  Input comes from :func:`with_ordered_changes`; members of
    replaced snapshots get no row, since none of these could survive.
    """
    left = changed.withColumn("members", F.when(F.col("replaced"), F.array().cast("array<string>")).otherwise(F.col("members")))
    rows = snapshot_rows(left, ["ord"]).drop("members")
    return latest_by(rows, ["person", "family"], ["ts", "ord"], ["tombstone"])


def with_sets(places: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``members``: the set of the snapshot at ``ord``, or null for a tombstone.

    A set belongs to its snapshot, so it is looked up for the rows that are left
    instead of travelling with every person's row.
    """
    sets = sets.select("ord", F.col("members").alias("_set"))
    return places.join(sets, "ord", "left").withColumn("members", F.when(~F.col("tombstone"), F.col("_set"))).drop("_set")


def last_write_wins(snapshots: DataFrame) -> DataFrame:
    """Both stages: ``person, family, ts, ord, members`` of the surviving rows, tombstones included."""
    changed = written(with_ordered_changes(snapshots).select("family", "ts", "members", "removed", "ord", "replaced"))
    # Replaced snapshots leave at most tombstones, which need no set.
    return with_sets(kept_places(changed), changed.where(~F.col("replaced"))).drop("tombstone")


def final_states(kept: DataFrame) -> DataFrame:
    """Per person: ``family_states``, the sorted list of non-null kept sets."""
    return kept.groupBy("person").agg(F.sort_array(F.collect_list("members")).alias("family_states"))


def membership_changelog(rows: DataFrame, sets: DataFrame, asked: Column | None = None, carry: list[str] | None = None) -> DataFrame:
    """Stage 2 as a changelog: the person's record after every stage-1 row, or after those ``asked`` for.

    ``rows`` are stage-1 rows ``person, family, ts, ord, tombstone``, where ``ord`` is the global
    arrival order of their snapshot; ``sets`` holds the ``members`` of the snapshots by ``ord``.
    Output: ``partition, offset, id, family_states``, ``arrival``, the row's time in that order,
    and the columns of ``rows`` to ``carry``.

    Plan: the family list of a person at a row is an as-of lookup.  Every row
    becomes a query point for each family the person had joined by then; the
    query points are unioned with the rows themselves, and one running ``max``
    per (person, family) in arrival order yields the stored row at each point.
    The member sets are looked up last, and the query points of a snapshot are
    grouped back into one record per row in one place.  The snapshot's own set, part
    of most of its records, joins them only there.
    The work is proportional to the output (rows times the person's families),
    with no per-person collection of history.
    """
    carry = carry or []
    facts = rows.select("person", "family", "ord", F.lit(0).alias("is_query"), "ts", "tombstone")
    joined = rows.groupBy("person", "family").agg(F.min("ord").alias("first_ord"))
    events = rows if asked is None else rows.where(asked)
    queries = events.select("person", F.col("ord").alias("q_ord"), F.col("family").alias("q_family"), *carry).join(joined, "person").where(F.col("first_ord") <= F.col("q_ord"))
    queries = queries.select("person", "family", F.col("q_ord").alias("ord"), F.lit(1).alias("is_query"), (F.col("family") == F.col("q_family")).alias("own"), *carry)
    stored = F.when(F.col("is_query") == 0, F.struct("ts", "ord", "tombstone"))
    scanned = running(
        facts.unionByName(queries, allowMissingColumns=True), ["person", "family"], ["ord", "is_query"], F.unix_micros("ord.arrival"),
        [Running("kept", "max", stored)],
    )
    # Tombstones add nothing to a list; the row of the snapshot's own family stays, so that no record is lost.
    found = scanned.where((F.col("is_query") == 1) & (F.col("own") | ~F.col("kept.tombstone")))
    found = with_sets(found.select("person", F.col("ord").alias("at"), "kept.ord", "kept.tombstone", *carry), sets)
    here = F.col("ord") == F.col("at")
    listed = found.select(
        F.col("at.partition").alias("partition"), F.col("at.offset").alias("offset"), "at", "person",
        F.when(~here, F.col("members")).alias("members"), (here & ~F.col("tombstone")).alias("here"), *carry,
    )
    # Grouping sets sorts them.  A record has a few rows here, and what one task sorts must fit into its memory.
    place = ["partition", "offset"]
    records = (
        dealt(listed.repartition(*place), place, 4 * events.count())
        .groupBy("partition", "offset", F.col("person").alias("id"))
        .agg(F.collect_list("members").alias("others"), F.max("here").alias("here"), F.max("at.arrival").alias("arrival"), *[F.max(c).alias(c) for c in carry])
    )
    own_sets = sets.select("ord.partition", "ord.offset", F.array("members").alias("_own"))
    states = F.when(F.col("here"), F.concat("others", "_own")).otherwise(F.col("others"))
    return records.join(own_sets, ["partition", "offset"], "left").select(
        "partition", "offset", "id", F.sort_array(states).alias("family_states"), "arrival", *carry
    )


def current_sets(snapshots: DataFrame) -> DataFrame:
    """Each family's newest snapshot by record time (ties to the higher offset).

    Returns ``family, ts, offset, partition, members``.
    """
    return latest_by(snapshots, ["family"], ["ts", "offset", "partition"], ["members"])


def current_memberships(snapshots: DataFrame) -> DataFrame:
    """One row per (person, family) of the current sets: ``person, family, ts, members``."""
    cur = current_sets(snapshots)
    return cur.select("family", "ts", "members", F.explode("members").alias("person"))
