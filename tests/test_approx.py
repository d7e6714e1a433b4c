"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import collections

import pytest

import model
import sql_check
from keystate.plans import families, topics


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _rank_ok(values, x, q, slack):
    n = len(values)
    lo = sum(1 for y in values if y < x)
    hi = sum(1 for y in values if y <= x)
    return lo - slack * n <= q * n <= hi + slack * n


def test_distinct_keys_hourly(spark, base):
    con = sql_check.duck(base)
    exact = dict(((t, h), n) for t, h, n in con.execute(
        f"""SELECT topic, date_trunc('hour', timezone('UTC', "timestamp")), count(DISTINCT key)
            FROM ({topics.ALL_TOPICS_SQL}) WHERE key IS NOT NULL GROUP BY 1, 2""").fetchall())
    got = {(r.topic, r.hour): r.distinct_keys for r in topics.approx_distinct_keys_hourly(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_distinct_persons(spark, base):
    people, snaps = collections.defaultdict(set), collections.Counter()
    for s in model.valid_snapshots(base):
        for day in (s["ts"].date(), None):
            people[day].update(s["members"])
            snaps[day] += 1
    got = {r.day: (r.snapshots, r.persons) for r in families.approx_distinct_persons(spark, base).collect()}
    assert set(got) == set(snaps)
    for day, n in snaps.items():
        assert got[day][0] == n
        exact = len(people[day])
        assert abs(got[day][1] - exact) <= (2 if exact < 100 else 0.02 * exact)


def test_family_size_quantiles(spark, base):
    sizes = sorted(len(s["members"]) for s in model.current_sets(base).values())
    r = families.approx_family_size_quantiles(spark, base).first()
    assert r.families == len(sizes) and r.max_size == sizes[-1]
    for v, q in [(r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)]:
        assert _rank_ok(sizes, v, q, 0.01)


def test_top_keys(spark, base):
    exact, total = collections.defaultdict(collections.Counter), collections.Counter()
    for r in model.load(base, "family_snapshots") + model.load(base, "a_updates") + model.load(base, "upsert_log"):
        if r["key"] is not None:
            exact[r["topic"]][model.dec(r["key"])] += 1
            total[r["topic"]] += 1
    got = {(r.topic, r.key): r.est_records for r in topics.approx_top_keys(spark, base).collect() if r.topic in total}
    for t, counts in exact.items():
        for k, c in counts.items():
            if c >= 0.01 * total[t]:
                assert (t, k) in got
    for (t, k), est in got.items():
        assert exact[t][k] >= 0.005 * total[t]
        assert abs(exact[t][k] - est) <= 0.001 * total[t]
