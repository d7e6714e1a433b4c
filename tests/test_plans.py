"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from keystate.operators import membership as m
from keystate.plans import families, membership, topics


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    df = topics.topic_partition_stats(spark, small).select("topic", "partition", "records")
    plan = plan_text(df)
    assert "ReadSchema: struct<topic:string,partition:int>" in plan or "ReadSchema: struct<partition:int,topic:string>" in plan


def test_the_field_profile_parses_each_value_twice_at_most(spark, small):
    """Once to see that it is one object, and once for its fields."""
    assert topics.json_field_profile(spark, small)._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 2 * 5


@pytest.mark.parametrize("job", [membership.changelog, membership.final_state], ids=lambda f: f.__name__)
def test_member_sets_do_not_travel_with_the_rows_of_every_person(spark, small, job, monkeypatch):
    """Once a row stands for one person of a snapshot, it names the snapshot and leaves its set behind."""
    seen = []
    for name in ("running", "latest_by"):
        call = getattr(m, name)
        monkeypatch.setattr(m, name, lambda df, *args, call=call: seen.append(df.schema) or call(df, *args))
    job(spark, small)
    per_person = [s for s in seen if "person" in s.names]
    assert per_person and not any("array" in s.simpleString() for s in per_person)
