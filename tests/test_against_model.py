"""The Spark jobs against the record-by-record model, on the small and odd tables."""

from __future__ import annotations

import json

import pytest

import model
from keystate.plans import derived_column, families, membership


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _hashable(v):
    return tuple(_hashable(x) for x in v) if isinstance(v, list) else v


def rows(df, cols=None):
    return {tuple(_hashable(r[c]) for c in (cols or df.columns)) for r in df.collect()}


def test_derived_column_job(spark, base):
    assert rows(derived_column.derived_column_job(spark, base)) == model.derived_column(base)


def test_changelog_ends_at_the_table(spark, base):
    log = {}
    for r in sorted(model.changelog(base), key=lambda r: r[5]):
        log[r[3]] = r[4]
    assert set(log.items()) == model.latest_product(base)


def test_membership_index_job(spark, base):
    got = {(r.partition, r.offset, r.id, json.dumps(r.family_states)) for r in membership.membership_index_job(spark, base).collect()}
    want, _ = model.membership_index(base)
    assert got == want


def test_membership_final_state(spark, base):
    got = {(r.id, json.dumps(r.family_states)) for r in membership.membership_final_state(spark, base).collect()}
    assert got == model.final_state(base)


def test_decode_family_snapshots(spark, base):
    got = rows(membership.decode_family_snapshots(spark, base), ["partition", "offset", "key", "members"])
    want = {(s["partition"], s["offset"], s["family"], tuple(s["members"])) for s in model.valid_snapshots(base)}
    assert got == want


def test_reject_reasons(spark, base):
    got = rows(membership.reject_malformed_records(spark, base), ["partition", "offset", "reason"])
    want = set()
    for r in model.load(base, "family_snapshots"):
        reason, _ = model.snapshot(r)
        if reason is not None:
            want.add((r["partition"], r["offset"], reason))
    assert got == want


def test_household_components(spark, base):
    assert rows(families.household_components(spark, base)) == model.components(base)


def test_family_latest_snapshot(spark, base):
    want = {(f, s["ts"], tuple(s["members"])) for f, s in model.current_sets(base).items()}
    got = {(r.family, r.ts, tuple(r.members)) for r in families.family_latest_snapshot(spark, base).collect()}
    assert got == want
