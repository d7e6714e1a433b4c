"""A plain-Python, record-by-record model of the jobs' rules.

It reads the Parquet topic tables with pyarrow and walks records one at a
time, the way a single consumer would, using only the standard library's
``json``.  Tests compare the Spark jobs with it.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

WS = " \t\n\r"
INT_TEXT = re.compile(r"^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$")
LO, HI = -(2**63), 2**63 - 1


def load(base: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{base}/{table}.parquet").to_pylist()
    for r in rows:
        r["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def wrap(x):
    if x is None:
        return None
    return (x + 2**63) % 2**64 - 2**63


def json_object(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not (t.startswith("{") and t.endswith("}")):
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: p)
    except ValueError:
        return None
    if not isinstance(pairs, list):
        return None
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        return None
    return dict(pairs)


_MISSING = object()


def whole(obj, field):
    """(ok, value) for a 64-bit whole-number field."""
    v = obj.get(field, _MISSING)
    if v is _MISSING or v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        return (LO <= v <= HI), (v if LO <= v <= HI else None)
    if isinstance(v, str) and INT_TEXT.match(v):
        n = int(v.strip(WS))
        return (LO <= n <= HI), (n if LO <= n <= HI else None)
    return False, None


def long_record(r, fields, require_key=True):
    """(reason, values) following the JSON integer-record rules."""
    if require_key and r["key"] is None:
        return "null_key", None
    if r["value"] is None:
        return "null_value", None
    obj = json_object(dec(r["value"]))
    if obj is None:
        return "not_object", None
    vals = {}
    for f in fields:
        ok, v = whole(obj, f)
        if not ok:
            return "bad_field", None
        vals[f] = v
    return None, vals


def snapshot(r):
    """(reason, members) following the family snapshot rules."""
    if r["key"] is None or r["value"] is None:
        return "null_record", None
    obj = json_object(dec(r["value"]))
    if obj is None:
        return "malformed", None
    field = obj.get("familyMemberRefs", _MISSING)
    if field is not _MISSING and field is not None:
        if not isinstance(field, list):
            return "malformed", None
        for e in field:
            if e is not None and (isinstance(e, bool) or not isinstance(e, (str, int, float))):
                return "malformed", None
    if any(k != "familyMemberRefs" for k in obj):
        return "unknown_field", None
    if field is _MISSING or field is None or any(e is None for e in field):
        return "null_members", None
    texts = [e if isinstance(e, str) else json.dumps(e) for e in field]
    return None, sorted(set(texts))


def valid_snapshots(base):
    out = []
    for r in load(base, "family_snapshots"):
        reason, members = snapshot(r)
        if reason is None:
            out.append(dict(family=dec(r["key"]), partition=r["partition"], offset=r["offset"], ts=r["timestamp"], members=members))
    return out


def with_arrival(rows, key):
    """Add ``arrival``: running max of ts per key in offset order."""
    clock = {}
    for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
        k = r[key]
        clock[k] = r["ts"] if k not in clock else max(clock[k], r["ts"])
        r["arrival"] = clock[k]
    return rows


# --- jobs ------------------------------------------------------------------------


def derived_column(base):
    out = set()
    for r in load(base, "ab_records"):
        reason, v = long_record(r, ["a", "b"], require_key=False)
        if reason is None:
            c = None if v["a"] is None or v["b"] is None else wrap(v["a"] + v["b"])
            out.add((r["partition"], r["offset"], dec(r["key"]), v["a"], v["b"], c))
    return out


def side(base, table, field):
    rows = []
    for r in load(base, table):
        reason, v = long_record(r, [field])
        if reason is None:
            rows.append(dict(k=dec(r["key"]), topic=r["topic"], partition=r["partition"], offset=r["offset"], ts=r["timestamp"], val=v[field]))
    return rows


def latest(rows):
    best = {}
    for r in rows:
        cur = best.get(r["k"])
        if cur is None or (r["ts"], r["offset"]) > (cur["ts"], cur["offset"]):
            best[r["k"]] = r
    return best


def latest_product(base):
    a, b = latest(side(base, "a_updates", "a")), latest(side(base, "b_updates", "b"))
    return {(k, None if a[k]["val"] is None or b[k]["val"] is None else wrap(a[k]["val"] * b[k]["val"])) for k in a if k in b}


def merged_order(left, right):
    with_arrival(left, "k")
    with_arrival(right, "k")
    for r in left:
        r["side"] = 0
    for r in right:
        r["side"] = 1
    return sorted(left + right, key=lambda r: (r["arrival"], r["side"], r["partition"], r["offset"]))


def pair_join(left, right):
    """Yield (record, left_rec, right_rec) for each record that pairs."""
    stored = {}
    for r in merged_order(left, right):
        other = stored.get((r["k"], 1 - r["side"]))
        if other is not None:
            yield (r, r, other) if r["side"] == 0 else (r, other, r)
        stored[(r["k"], r["side"])] = r


def latest_pair_product(base):
    left, right = side(base, "a_updates", "a"), side(base, "b_updates", "b")
    out = set()
    for r, l, rr in pair_join(left, right):
        p = None if l["val"] is None or rr["val"] is None else wrap(l["val"] * rr["val"])
        out.add((r["topic"], r["partition"], r["offset"], r["k"], l["val"], rr["val"], p))
    return out


def changelog(base):
    left, right = side(base, "a_updates", "a"), side(base, "b_updates", "b")
    latest_rec, seq, out = {}, defaultdict(int), set()
    for r in merged_order(left, right):
        cur = latest_rec.get((r["k"], r["side"]))
        if cur is None or (r["ts"], r["offset"]) > (cur["ts"], cur["offset"]):
            latest_rec[(r["k"], r["side"])] = r
            other = latest_rec.get((r["k"], 1 - r["side"]))
            if other is not None:
                l, rr = (r, other) if r["side"] == 0 else (other, r)
                seq[r["k"]] += 1
                p = None if l["val"] is None or rr["val"] is None else wrap(l["val"] * rr["val"])
                out.add((r["topic"], r["partition"], r["offset"], r["k"], p, seq[r["k"]]))
    return out


def texts(base, table):
    rows = []
    for r in load(base, table):
        if r["key"] is not None and r["value"] is not None:
            rows.append(dict(k=dec(r["key"]), v=dec(r["value"]), topic=r["topic"], partition=r["partition"], offset=r["offset"], ts=r["timestamp"]))
    return rows


def text_pair_join(base):
    return {(r["topic"], r["partition"], r["offset"], r["k"], l["v"] + " | " + rr["v"]) for r, l, rr in pair_join(texts(base, "left_texts"), texts(base, "right_texts"))}


def mirrored_join(base):
    out = set()
    for r, l, rr in pair_join(texts(base, "left_texts"), texts(base, "right_texts")):
        out.add((r["topic"], r["partition"], r["offset"], 1, r["k"], json.dumps("Join1: " + l["v"] + " " + rr["v"], ensure_ascii=False)))
        out.add((r["topic"], r["partition"], r["offset"], 2, r["k"], json.dumps("Join 2:" + rr["v"] + " " + l["v"], ensure_ascii=False)))
    return out


def stage_one(base):
    """Stage-1 rows in global arrival order: (person, family, ts, members|None, snap)."""
    snaps = with_arrival([dict(s, k=s["family"]) for s in valid_snapshots(base)], "k")
    snaps.sort(key=lambda s: (s["arrival"], s["partition"], s["offset"]))
    prev, rows = {}, []
    for s in snaps:
        before = prev.get(s["family"]) or []
        for p in sorted(set(before) - set(s["members"])):
            rows.append((p, s["family"], s["ts"], None, s))
        for p in s["members"]:
            rows.append((p, s["family"], s["ts"], s["members"], s))
        prev[s["family"]] = s["members"]
    return rows


def membership_index(base):
    kept = defaultdict(dict)
    out = set()
    for person, family, ts, members, s in stage_one(base):
        stored = kept[person].get(family)
        if stored is None or not stored[0] > ts:
            kept[person][family] = (ts, members)
        states = sorted(v[1] for v in kept[person].values() if v[1] is not None)
        out.add((s["partition"], s["offset"], person, json.dumps(states)))
    return out, kept


def final_state(base):
    _, kept = membership_index(base)
    return {(p, json.dumps(sorted(v[1] for v in fams.values() if v[1] is not None))) for p, fams in kept.items()}


def current_sets(base):
    best = {}
    for s in valid_snapshots(base):
        cur = best.get(s["family"])
        if cur is None or (s["ts"], s["offset"]) > (cur["ts"], cur["offset"]):
            best[s["family"]] = s
    return best


def components(base):
    cur = current_sets(base)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in cur.values():
        for p in s["members"]:
            parent.setdefault(p, p)
        for p in s["members"][1:]:
            a, b = find(s["members"][0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    return {(p, min(g), len(g)) for g in groups.values() for p in g}


def upsert_table(base, at=None):
    last = {}
    for r in sorted(load(base, "upsert_log"), key=lambda r: (r["offset"], r["partition"])):
        if r["key"] is None or (at is not None and r["timestamp"] > at):
            continue
        k = dec(r["key"])
        if r["value"] is None:
            last[k] = ("delete", None, r["timestamp"])
            continue
        reason, v = long_record(r, ["product"], require_key=False)
        if reason is None:
            last[k] = ("upsert", v["product"], r["timestamp"])
    return {(k, v[1], v[2]) for k, v in last.items() if v[0] == "upsert"}
