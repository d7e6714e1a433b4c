"""Building blocks of the SQL restatements (DuckDB dialect) that tests compare jobs with.

These SQL statements restate each job's rules in plain SQL over the raw
topic tables, registered as views under their table names.  These helpers
return SQL text for the rules every query shares: UTF-8 decoding with U+FFFD
for a bad tail, JSON integer fields, and the accepted family snapshots.
"""

from __future__ import annotations

REPLACEMENT = "�"


def utf8(b: str) -> str:
    """Decode BLOB ``b`` as UTF-8; an invalid tail of up to three bytes becomes U+FFFD.

    A one-byte tail is one replacement; a longer tail is one replacement when
    it is a cut-off multi-byte sequence, else one per byte.
    """
    n = f"octet_length({b})"

    def prefix(k: int) -> str:
        return f"try(decode(from_hex(substr(hex({b}), 1, 2 * ({n} - {k})))))"

    def byte(i: int) -> str:
        return f"substr(hex({b}), 2 * ({n} - {i}) + 1, 2)"

    r = REPLACEMENT
    return f"""(CASE WHEN {b} IS NULL THEN NULL
      WHEN try(decode({b})) IS NOT NULL THEN decode({b})
      WHEN {n} >= 1 AND {prefix(1)} IS NOT NULL THEN {prefix(1)} || '{r}'
      WHEN {n} >= 2 AND {prefix(2)} IS NOT NULL THEN {prefix(2)} ||
        CASE WHEN {byte(2)} BETWEEN 'E0' AND 'F4' AND {byte(1)} BETWEEN '80' AND 'BF' THEN '{r}' ELSE '{r}{r}' END
      WHEN {n} >= 3 AND {prefix(3)} IS NOT NULL THEN {prefix(3)} ||
        CASE WHEN {byte(3)} BETWEEN 'F0' AND 'F4' AND {byte(2)} BETWEEN '80' AND 'BF' AND {byte(1)} BETWEEN '80' AND 'BF'
             THEN '{r}' ELSE '{r}{r}{r}' END
      END)"""


def is_object(v: str) -> str:
    """True when text ``v`` is exactly one JSON object."""
    return f"coalesce(try(json_type(CASE WHEN json_valid({v}) THEN {v} END)) = 'OBJECT', false)"


def long_field(v: str, field: str) -> tuple[str, str]:
    """``(ok, value)`` SQL for a 64-bit whole-number field of an object ``v``."""
    t = f"try(json_type({v}, '$.{field}'))"
    s = f"try(json_extract_string({v}, '$.{field}'))"
    value = (
        f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
        f"OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '[ \\t\\n\\r]*[+-]?[0-9]+[ \\t\\n\\r]*')) "
        f"THEN try_cast(trim({s}) AS BIGINT) END)"
    )
    ok = f"({t} IS NULL OR {t} = 'NULL' OR {value} IS NOT NULL)"
    return ok, value


def wrap64(expr: str) -> str:
    """Wrap a HUGEINT expression into the signed 64-bit range."""
    return f"CAST((({expr}) + 9223372036854775808) % 18446744073709551616 - 9223372036854775808 AS BIGINT)"


def decoded(table: str) -> str:
    """SELECT of a topic table with decoded key ``k`` and text ``v`` and UTC ``ts``."""
    return (
        f'SELECT "partition", "offset", topic, key, value, {utf8("key")} AS k, {utf8("value")} AS v, '
        f'timezone(\'UTC\', "timestamp") AS ts FROM {table}'
    )


def long_records(table: str, fields: list[str], require_key: bool = True) -> str:
    """Accepted JSON integer records of ``table`` with their field values."""
    oks, vals = [], []
    for f in fields:
        ok, val = long_field("v", f)
        oks.append(ok)
        vals.append(f"CASE WHEN {is_object('v')} THEN {val} END AS {f}")
    cond = " AND ".join([is_object("v")] + [f"(CASE WHEN {is_object('v')} THEN {o} ELSE false END)" for o in oks])
    key_cond = "key IS NOT NULL AND " if require_key else ""
    return f"SELECT *, {', '.join(vals)} FROM ({decoded(table)}) WHERE {key_cond}value IS NOT NULL AND {cond}"


_ELEM_TYPES = "list_transform(try(json_extract(v, '$.familyMemberRefs[*]')), lambda x: json_type(x))"


def snapshot_reason() -> str:
    """Reject reason of a family snapshot row of :func:`decoded` (null when accepted)."""
    obj = is_object("v")
    ftype = "try(json_type(v, '$.familyMemberRefs'))"
    types = _ELEM_TYPES
    number_or_text = "list_bool_and(list_transform({t}, lambda t: t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')))".format(t=types)
    return f"""(CASE WHEN key IS NULL OR value IS NULL THEN 'null_record'
      WHEN NOT {obj} THEN 'malformed'
      WHEN {ftype} IS NOT NULL AND {ftype} <> 'NULL' AND ({ftype} <> 'ARRAY' OR NOT coalesce({number_or_text}, true)) THEN 'malformed'
      WHEN len(list_filter(try(json_keys(v)), lambda k: k <> 'familyMemberRefs')) > 0 THEN 'unknown_field'
      WHEN {ftype} IS NULL OR {ftype} = 'NULL' OR list_contains({types}, 'NULL') THEN 'null_members'
      END)"""


def snapshots() -> str:
    """Accepted snapshots: family, partition, offset, ts, members (sorted, distinct)."""
    return f"""SELECT k AS family, "partition", "offset", ts,
        list_sort(list_distinct(try(json_extract_string(v, '$.familyMemberRefs[*]')))) AS members
      FROM (SELECT *, {snapshot_reason()} AS reason FROM ({decoded('family_snapshots')}))
      WHERE reason IS NULL"""


def arrival_union(left: str, right: str, payload: str) -> str:
    """Both sides with ``side`` and ``arrival`` (running max ts per key in offset order).

    ``left``/``right`` are SELECTs with ``k, topic, partition, offset, ts`` and
    the ``payload`` column.
    """
    def side(sql: str, n: int) -> str:
        return (
            f'SELECT k, {n} AS side, topic, "partition", "offset", ts, {payload}, '
            f'max(ts) OVER (PARTITION BY k ORDER BY "offset", "partition" ROWS UNBOUNDED PRECEDING) AS arrival FROM ({sql})'
        )

    return f"{side(left, 0)} UNION ALL {side(right, 1)}"


def pair_scan(union_sql: str, payload: str) -> str:
    """Each record with the other side's last payload before it in arrival order."""
    return f"""SELECT *,
        last_value(CASE WHEN side = 0 THEN struct_pack(p := {payload}) END IGNORE NULLS) OVER w AS ll,
        last_value(CASE WHEN side = 1 THEN struct_pack(p := {payload}) END IGNORE NULLS) OVER w AS lr
      FROM ({union_sql})
      WINDOW w AS (PARTITION BY k ORDER BY arrival, side, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def pairs(left: str, right: str, payload: str) -> str:
    """Pair-join rows: src columns, key, ``lp`` (left payload) and ``rp`` (right payload)."""
    scan = pair_scan(arrival_union(left, right, payload), payload)
    return f"""SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset, k AS key,
        CASE WHEN side = 0 THEN {payload} ELSE ll.p END AS lp,
        CASE WHEN side = 0 THEN lr.p ELSE {payload} END AS rp
      FROM ({scan}) WHERE (side = 0 AND lr IS NOT NULL) OR (side = 1 AND ll IS NOT NULL)"""


def text_records(table: str) -> str:
    """Text records with non-null key and value."""
    return f"SELECT * FROM ({decoded(table)}) WHERE key IS NOT NULL AND value IS NOT NULL"


def snapshot_changes(order: str = '"offset", "partition"') -> str:
    """Accepted snapshots with ``arrival``, ``prev``, ``added`` and ``removed`` in ``order``."""
    return f"""SELECT *,
        list_filter(members, lambda x: NOT list_contains(coalesce(prev, []::VARCHAR[]), x)) AS added,
        list_filter(coalesce(prev, []::VARCHAR[]), lambda x: NOT list_contains(members, x)) AS removed
      FROM (SELECT *, max(ts) OVER (PARTITION BY family ORDER BY "offset", "partition" ROWS UNBOUNDED PRECEDING) AS arrival,
                   lag(members) OVER (PARTITION BY family ORDER BY {order}) AS prev
            FROM ({snapshots()}))"""


def stage_one() -> str:
    """Stage-1 rows: person, family, ts, members (null for a tombstone), arrival, partition, offset."""
    c = snapshot_changes()
    return f"""SELECT unnest(removed) AS person, family, ts, NULL::VARCHAR[] AS members, arrival, "partition", "offset" FROM ({c})
      UNION ALL
      SELECT unnest(members) AS person, family, ts, members, arrival, "partition", "offset" FROM ({c})"""


def kept_rows() -> str:
    """Per (person, family) the row surviving the strictly-greater timestamp merge."""
    return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person, family
                    ORDER BY ts DESC, arrival DESC, "partition" DESC, "offset" DESC) AS rn FROM ({stage_one()})) WHERE rn = 1"""


def current_sets() -> str:
    """Each family's newest snapshot by record time, ties to the higher offset."""
    return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY family ORDER BY ts DESC, "offset" DESC, "partition" DESC) AS rn
      FROM ({snapshots()})) WHERE rn = 1"""
