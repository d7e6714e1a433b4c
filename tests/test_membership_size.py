"""The membership index keeps its work in proportion to what changes, not to every member of every snapshot."""

from __future__ import annotations

import datetime as dt

from keystate.operators import membership as m, scan
from keystate.plans import membership

SNAPSHOTS = "family string, partition int, offset bigint, ts timestamp, members array<string>"


def _snapshots(spark, minutes, sets):
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([("f", 0, i, start + dt.timedelta(minutes=t), s) for i, (t, s) in enumerate(zip(minutes, sets))], SNAPSHOTS)


def test_members_of_a_replaced_snapshot_are_not_merged(spark, monkeypatch):
    merged = []
    monkeypatch.setattr(m, "latest_by", lambda df, *args, call=m.latest_by: merged.append(df.count()) or call(df, *args))
    family = [f"p{i}" for i in range(10)]
    kept = m.last_write_wins(_snapshots(spark, range(50), [family] * 49 + [family[1:]])).collect()
    assert merged == [10]
    assert {(r.person, r.members and len(r.members)) for r in kept} == {("p0", None)} | {(p, 9) for p in family[1:]}


def test_a_late_snapshot_does_not_replace_the_one_before_it(spark):
    kept = m.last_write_wins(_snapshots(spark, [0, 9, 5], [["a"], ["a", "b"], ["a", "c"]])).collect()
    assert {r.person: r.members for r in kept} == {"a": ["a", "b"], "b": ["a", "b"], "c": ["a", "c"]}


def test_only_sets_that_can_survive_are_looked_up(spark, monkeypatch):
    looked_up = []
    monkeypatch.setattr(m, "with_sets", lambda places, sets, call=m.with_sets: looked_up.append(sets.count()) or call(places, sets))
    kept = m.last_write_wins(_snapshots(spark, [*range(49), 40], [["a", "b"]] * 49 + [["a"]])).collect()
    assert looked_up == [2]  # the newest snapshot, and the late one that came last
    assert {r.person: r.members for r in kept} == {"a": ["a", "b"], "b": ["a", "b"]}


def test_the_records_of_a_long_topic_are_grouped_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    changed = m.with_ordered_changes(_snapshots(spark, range(200), [["a", "b"]] * 200))
    records = m.membership_changelog(m.snapshot_rows(changed, ["ord"]).drop("members"), changed)
    assert "16), REPARTITION_BY_NUM" in records._jdf.queryExecution().executedPlan().toString()  # four rows for each of the 400 records
    assert records.count() == 400


def test_the_audit_seeks_the_newest_snapshot_among_few(spark, monkeypatch):
    sought = []
    monkeypatch.setattr(membership, "snapshots", lambda *_: _snapshots(spark, [*range(49), 40], [["a", "b"]] * 48 + [["b"], ["a", "c"]]))
    monkeypatch.setattr(m, "current_sets", lambda df, call=m.current_sets: sought.append(df.count()) or call(df))
    found = membership.stale_membership_audit(spark, "").collect()
    assert sought == [2]
    assert [(r.person, r.kind) for r in found] == [("c", "stale")]
