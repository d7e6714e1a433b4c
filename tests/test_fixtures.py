"""Small hand-built topic tables with known answers.

Every record here is made up for the test.  Each case builds raw topic
tables (bytes in, as a topic reader returns them), runs the real job on them
and checks the exact output.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from keystate.plans import derived_column, membership

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
    ]
)


def topic_dir(tables: dict[str, list[tuple]]) -> str:
    """Write tables of (key, value, ts_seconds, offset[, partition]) rows."""
    base = tempfile.mkdtemp(prefix="keystate-fixture-")
    for name, rows in tables.items():
        cols = {f: [] for f in SCHEMA.names}
        for row in rows:
            key, value, secs, offset = row[:4]
            part = row[4] if len(row) > 4 else 0
            cols["key"].append(None if key is None else key.encode() if isinstance(key, str) else key)
            cols["value"].append(None if value is None else value.encode() if isinstance(value, str) else value)
            cols["topic"].append(name)
            cols["partition"].append(part)
            cols["offset"].append(offset)
            cols["timestamp"].append(T0 + dt.timedelta(seconds=secs))
        pq.write_table(pa.table(cols, schema=SCHEMA), os.path.join(base, f"{name}.parquet"))
    return base


def _index(spark, snaps):
    base = topic_dir({"family_snapshots": [(f, json.dumps({"familyMemberRefs": m}), ts, off) for off, (f, ts, m) in enumerate(snaps)]})
    rows = membership.membership_index_job(spark, base).collect()
    return {(r.offset, r.id): r.family_states for r in rows}, base


def test_joining_leaving_and_emptying(spark):
    got, _ = _index(spark, [("f1", 10, ["A", "B"]), ("f2", 20, ["B", "C"]), ("f1", 30, ["A"]), ("f2", 40, [])])
    assert got == {
        (0, "A"): [["A", "B"]], (0, "B"): [["A", "B"]],
        (1, "B"): [["A", "B"], ["B", "C"]], (1, "C"): [["B", "C"]],
        (2, "B"): [["B", "C"]], (2, "A"): [["A"]],
        (3, "B"): [], (3, "C"): [],
    }


def test_late_snapshot_leaves_stale_membership(spark):
    got, base = _index(spark, [("f1", 20, ["A", "B"]), ("f1", 10, ["A", "C"]), ("f1", 30, ["A"])])
    assert got == {
        (0, "A"): [["A", "B"]], (0, "B"): [["A", "B"]],
        (1, "B"): [["A", "B"]], (1, "A"): [["A", "B"]], (1, "C"): [["A", "C"]],
        (2, "C"): [], (2, "A"): [["A"]],
    }
    final = {r.id: r.family_states for r in membership.membership_final_state(spark, base).collect()}
    assert final == {"A": [["A"]], "B": [["A", "B"]], "C": []}
    stale = {(r.person, r.kind) for r in membership.stale_membership_audit(spark, base).collect()}
    assert stale == {("B", "stale")}


def test_ties_tombstones_and_duplicates(spark):
    got, _ = _index(spark, [("f1", 10, ["A", "B"]), ("f1", 10, ["A"]), ("f1", 5, ["A", "B"])])
    assert got == {
        (0, "A"): [["A", "B"]], (0, "B"): [["A", "B"]],
        (1, "B"): [], (1, "A"): [["A"]],
        (2, "A"): [["A"]], (2, "B"): [],
    }
    got, _ = _index(spark, [("f1", 10, ["A", "A", "B"]), ("f2", 20, ["A", "B"])])
    assert got == {
        (0, "A"): [["A", "B"]], (0, "B"): [["A", "B"]],
        (1, "A"): [["A", "B"], ["A", "B"]], (1, "B"): [["A", "B"], ["A", "B"]],
    }


def test_derived_column_values_and_output_topic(spark):
    base = topic_dir({"ab_records": [
        ("k1", '{"a":1,"b":2}', 1, 0), ("k2", '{"a":-5,"b":5}', 2, 1), ("k3", '{"a":1}', 3, 2),
        ("k4", '{"a":"7","b":9223372036854775807}', 4, 3), ("k5", '{"a":1.5,"b":1}', 5, 4), ("k6", "{bad", 6, 5),
    ]})
    rows = {r.key: (r.a, r.b, r.c) for r in derived_column.derived_column_job(spark, base).collect()}
    assert rows == {"k1": (1, 2, 3), "k2": (-5, 5, 0), "k3": (1, None, None), "k4": (7, 9223372036854775807, -9223372036854775802)}


def test_bad_snapshot_reasons(spark):
    values = [
        ("f1", '{"familyMemberRefs":["A","A",1]}'),
        ("f2", '{"familyMemberRefs":[]}'),
        ("f3", "{bad"),
        ("f4", ""),
        ("f5", "null"),
        ("f6", '{"familyMemberRefs":"A"}'),
        ("f7", '{"familyMemberRefs":["A"],"x":1}'),
        ("f8", "{}"),
        ("f9", '{"familyMemberRefs":[null]}'),
        ("f10", None),
        (None, '{"familyMemberRefs":["A"]}'),
        ("f11", '{"familyMemberRefs":[{"id":"A"}]}'),
        ("f12", "{'familyMemberRefs':['A']}"),
    ]
    base = topic_dir({"family_snapshots": [(k, v, i, i) for i, (k, v) in enumerate(values)]})
    accepted = {r.key: r.members for r in membership.decode_family_snapshots(spark, base).collect()}
    assert accepted == {"f1": ["1", "A"], "f2": []}
    reasons = {r.offset: r.reason for r in membership.reject_malformed_records(spark, base).collect()}
    assert reasons == {
        2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "unknown_field", 7: "null_members",
        8: "null_members", 9: "null_record", 10: "null_record", 11: "malformed", 12: "malformed",
    }
