"""Operational guarantees: latest-offset subscriptions, rerunnable archives, version switches."""

from __future__ import annotations

import os
import uuid

from keystate.plans import families, membership, topics
from keystate.sources import tables
from keystate.sources.topics import read_topic


def test_archive_rerun_replaces(spark, small, tmp_path):
    out = str(tmp_path / "archive")
    topics.run_archive(spark, small, out)
    topics.run_archive(spark, small, out)
    archived = topics.read_archive(spark, out)
    raw = topics.read_topics(spark, small)
    assert archived.count() == raw.count()
    assert archived.select("topic", "partition", "offset").distinct().count() == raw.count()
    assert {d.split("=")[1] for d in os.listdir(out) if d.startswith("topic=")} == {r.topic for r in raw.select("topic").distinct().collect()}


def test_backfill_switches_versions_and_keeps_the_previous(spark, small, tmp_path):
    root = str(tmp_path / "people")
    first = membership.run_backfill(spark, small, root).count()
    second = membership.run_backfill(spark, small, root).count()
    assert first == second
    assert tables.current_version(spark, root) == 2
    assert sorted(d for d in os.listdir(root) if d.startswith("v=")) == [tables.version_path(root, v).rsplit("/", 1)[1] for v in (1, 2)]


def test_history_is_merged_into_the_existing_table(spark, small, tmp_path):
    root, part = str(tmp_path / "history"), f"{tmp_path}/part"
    read_topic(spark, small, "family_snapshots").where("offset < 20000").write.parquet(f"{part}/family_snapshots.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    first = rows(families.run_membership_history(spark, part, root))
    second = rows(families.run_membership_history(spark, small, root))
    assert first != second == rows(families.membership_history_scd(spark, small))
    assert rows(families.run_membership_history(spark, small, root)) == second
