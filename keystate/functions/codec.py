"""Record codecs as Spark column expressions.

Everything here is a :class:`~pyspark.sql.Column` builder, so decoding and
validation run inside the JVM's generated code rather than in Python.

* Keys and values arrive as bytes.  :func:`decode_utf8` turns them into text,
  replacing every invalid UTF-8 sequence with U+FFFD.
* A JSON value is accepted only when it is exactly one JSON object (white space
  around it allowed).  It is parsed once into a Variant and read as a map of
  field name to Variant, so field types can be checked without re-parsing.
* Integer fields accept JSON integers and numeric strings; missing or ``null``
  fields are null; fractions, booleans, objects and lists are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names (as printed by schema_of_variant) that hold integers.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons a family snapshot record is rejected, in the order they are tested.
SNAPSHOT_REASONS = ("null_record", "malformed", "unknown_field", "null_members")

MEMBERS_FIELD = "familyMemberRefs"

TWO_POW_63 = 9223372036854775808
TWO_POW_64 = 18446744073709551616


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes as text; each invalid UTF-8 sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def json_object(text: Column | str) -> Column:
    """``map<string, variant>`` of the top-level fields, or null.

    Null unless ``text`` is one JSON object, optionally surrounded by JSON
    white space.  Broken text, arrays, scalars, the literal ``null``, single
    quotes and empty strings all give null.

    The parser stops at the end of the first value and ignores what follows.
    The text is therefore parsed as the first element of a list that ends in a
    hash of the text: anything after the object changes the list.
    """
    t = _col(text)
    seal = F.xxhash64(t)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), seal.cast("string"), F.lit("]"))).try_cast("array<variant>")
    alone = (F.size(pair) == 2) & (F.get(pair, F.lit(1)).try_cast("bigint") == seal)
    return F.when(alone, F.get(pair, F.lit(0)).try_cast("map<string,variant>"))


def json_fields(text: Column | str) -> Column:
    """``array<struct<key, value>>``: name and Variant type name of each top-level field, or null.

    Null unless ``text`` is one JSON object (as in :func:`json_object`).  A repeated name is
    allowed here, and its last value counts.
    """
    t = _col(text)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    seal = F.xxhash64(t).cast("string")
    braced = F.ltrim(t, F.lit(" \t\n\r")).startswith("{")
    pair = F.from_json(F.concat(F.lit("["), t, F.lit(","), seal, F.lit("]")), "array<string>", strict)
    first = _once(pair, lambda p: F.when(braced & (F.size(p) == 2) & (F.get(p, F.lit(1)) == seal), F.get(p, F.lit(0))))
    entries = F.map_entries(F.from_json(first, "map<string,variant>", strict))
    typed = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), F.schema_of_variant(e["value"]).alias("value")))
    later = lambda all_, e, i: F.exists(F.slice(all_, i + 2, F.size(all_)), lambda other: other["key"] == e["key"])
    return _once(typed, lambda all_: F.filter(all_, lambda e, i: ~later(all_, e, i)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def variant_type(v: Column) -> Column:
    """The Variant's type name, e.g. ``STRING``, ``BIGINT``, ``VOID`` for JSON null."""
    return F.schema_of_variant(v)


def whole_long(field: Column) -> tuple[Column, Column]:
    """Read a Variant field as a 64-bit whole number.

    Returns ``(ok, value)``.  A missing field or JSON ``null`` is ok with a null
    value; an integer is taken as is; a string is ok when it casts to a 64-bit
    integer.  Anything else (fractions, exponents, out-of-range numbers,
    booleans, lists, objects, non-numeric strings) is not ok.
    """
    t = variant_type(field)
    as_text = field.cast("string")
    value = (
        F.when(t.isin(*INTEGER_TYPES), field.cast("bigint"))
        .when(t == "STRING", as_text.try_cast("bigint"))
    )
    ok = field.isNull() | (t == "VOID") | t.isin(*INTEGER_TYPES) | ((t == "STRING") & value.isNotNull())
    return ok, value


def long_fields(obj: Column, fields: list[str]) -> tuple[Column, dict[str, Column], dict[str, Column]]:
    """Read 64-bit integer ``fields`` from a parsed object (see :func:`json_object`).

    Returns ``(object_ok, field_ok, field_value)``; unknown fields are ignored.
    """
    oks, vals = {}, {}
    for f in fields:
        ok, val = whole_long(obj[f])
        oks[f], vals[f] = ok, val
    return obj.isNotNull(), oks, vals


def long_record_reason(value_bytes: Column, obj: Column, fields: list[str]) -> tuple[Column, dict[str, Column]]:
    """Validate a JSON record with integer fields, given its parsed object.

    Returns ``(reason, values)``: reason is null for a valid record, else the
    first of ``null_value``, ``not_object``, ``bad_field`` that applies.
    """
    obj_ok, oks, vals = long_fields(obj, fields)
    all_ok = F.lit(True)
    for f in fields:
        all_ok = all_ok & oks[f]
    reason = (
        F.when(value_bytes.isNull(), F.lit("null_value"))
        .when(~obj_ok, F.lit("not_object"))
        .when(~all_ok, F.lit("bad_field"))
    )
    return reason, vals


def member_elements(obj: Column) -> Column:
    """The ``familyMemberRefs`` field as ``array<variant>``, null if not a list."""
    return obj[MEMBERS_FIELD].try_cast("array<variant>")


def _number_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def snapshot_reason(key_bytes: Column, value_bytes: Column, obj: Column, elems: Column, types: Column) -> Column:
    """Why a family snapshot record is rejected, or null when it is valid.

    The first of these that applies:

    * ``null_record``: key or value is null;
    * ``malformed``: the value is not exactly one JSON object, or
      ``familyMemberRefs`` is present, not null and not a list of strings,
      numbers and nulls;
    * ``unknown_field``: the object has a field besides ``familyMemberRefs``;
    * ``null_members``: ``familyMemberRefs`` is missing, null or holds a null.

    ``obj``, ``elems`` and ``types`` are the parsed object, its member list
    (:func:`member_elements`) and the element types (:func:`element_types`),
    computed once by the caller.
    """
    field = obj[MEMBERS_FIELD]
    field_null = field.isNull() | (variant_type(field) == "VOID")
    elems_ok = F.forall(types, lambda t: (t == "STRING") | (t == "VOID") | _number_type(t))
    has_null = F.exists(types, lambda t: t == "VOID")
    unknown = F.exists(F.map_keys(obj), lambda k: k != F.lit(MEMBERS_FIELD))
    return (
        F.when(key_bytes.isNull() | value_bytes.isNull(), F.lit("null_record"))
        .when(obj.isNull(), F.lit("malformed"))
        .when(~field_null & (elems.isNull() | ~elems_ok), F.lit("malformed"))
        .when(unknown, F.lit("unknown_field"))
        .when(field_null | has_null, F.lit("null_members"))
    )


def element_texts(elems: Column) -> Column:
    """Member elements as written: strings as their text, numbers as JSON text."""
    return F.transform(elems, lambda e: e.cast("string"))


def element_types(elems: Column) -> Column:
    """Variant type name of each member element."""
    return F.transform(elems, lambda e: F.schema_of_variant(e))


def member_set(elems: Column) -> Column:
    """Distinct member texts sorted by code point (UTF-8 byte order)."""
    return F.sort_array(F.array_distinct(element_texts(elems)))


# Characters JSON requires to be escaped inside a string, with the escape used
# for each: quote, backslash, the five short control escapes, then every other
# control character below U+0020 as \u00xx.
_SHORT_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\b", "\\b"), ("\f", "\\f"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]
_OTHER_CONTROLS = [chr(c) for c in range(0x20) if chr(c) not in "\b\f\n\r\t"]


def json_string(text: Column | str) -> Column:
    """The JSON string literal for ``text``: quoted, escaping only quote,
    backslash and control characters; everything else is kept as is."""
    t = _col(text)
    escaped = t
    for raw, esc in _SHORT_ESCAPES:
        escaped = F.replace(escaped, F.lit(raw), F.lit(esc))
    for ch in _OTHER_CONTROLS:
        escaped = F.replace(escaped, F.lit(ch), F.lit("\\u%04x" % ord(ch)))
    needs = t.rlike('[\\x00-\\x1f"\\\\]')
    body = F.when(needs, escaped).otherwise(t)
    return F.when(t.isNotNull(), F.concat(F.lit('"'), body, F.lit('"')))


def _wrap64(d: Column) -> Column:
    two63 = F.lit(str(TWO_POW_63)).cast("decimal(38,0)")
    two64 = F.lit(str(TWO_POW_64)).cast("decimal(38,0)")
    return (F.pmod(d + two63, two64) - two63).cast("bigint")


def wrapping_add(a: Column, b: Column) -> Column:
    """64-bit ``a + b`` that wraps around on overflow, null if either is null."""
    exact = a.cast("decimal(19,0)") + b.cast("decimal(19,0)")
    return F.coalesce(F.try_add(a, b), _wrap64(exact))


def wrapping_multiply(a: Column, b: Column) -> Column:
    """64-bit ``a * b`` that wraps around on overflow, null if either is null."""
    exact = a.cast("decimal(19,0)") * b.cast("decimal(19,0)")
    return F.coalesce(F.try_multiply(a, b), _wrap64(exact))


def person_json(id_col: Column | str, states_col: Column | str) -> Column:
    """Compact JSON ``{"id":...,"familyStates":[[...],...]}``, non-ASCII kept."""
    return F.to_json(F.struct(_col(id_col).alias("id"), _col(states_col).alias("familyStates")))
