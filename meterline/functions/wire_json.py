"""Strict JSON message decoding and JSON message encoding, as native column expressions.

A payload is good when it is UTF-8 text holding exactly one JSON object (white space allowed around tokens),
every key is one of the declared fields (matched with case), and every field has its declared JSON type:

    string  a JSON string or null                     missing -> null
    double  a JSON number or null                     missing or null -> 0.0
    long    a JSON integer within signed 64 bits, or null   missing or null -> 0

Anything else is bad: a tombstone, empty or non-UTF-8 bytes, broken or trailing text, literal null, an array, an
unknown or wrongly cased key, a quoted number, a NaN token, an object or boolean value, a fractional timestamp.

A repeated field name is no error, here or where messages are stored without a schema: the last value counts. (A number
field's earlier values must be numbers, too.)

Everything is evaluated inside the JVM: one strict ``from_json`` parse gives the typed values (Jackson's own
double parsing, so ``-0.0`` keeps its sign) and flags type errors, ``json_object_keys`` lists the keys, and two
bracket-wrapped ``json_array_length`` checks prove nothing follows the object (Spark's JSON readers stop after
the first value and would otherwise accept trailing text). The strict full parse that tells *why* a message is
bad runs only on bad messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The device-reading payload: (name, kind) in the order producers write it.
READING_FIELDS = (("deviceId", "string"), ("value", "double"), ("timestamp", "long"))
# Keyed readings add the production line that downstream keys by.
KEYED_FIELDS = READING_FIELDS + (("keys", "string"),)
# Four-value readings.
QUAD_FIELDS = (
    ("deviceId", "string"),
    ("valueA", "double"),
    ("valueB", "double"),
    ("valueC", "double"),
    ("valueD", "double"),
    ("timestamp", "long"),
)

# Reasons a message is bad, in the order they are tested.
REASONS = ("tombstone", "not_json", "not_object", "unknown_field", "wrong_type")

_SQL_TYPE = {"string": "VARIANT", "double": "DOUBLE", "long": "BIGINT"}
_DEFAULT = {"string": None, "double": 0.0, "long": 0}
_CORRUPT = "_corrupt_record"
_STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def _schema_ddl(fields: Sequence[tuple[str, str]]) -> str:
    cols = [f"`{name}` {_SQL_TYPE[kind]}" for name, kind in fields]
    return ", ".join(cols + [f"`{_CORRUPT}` STRING"])


def nothing_follows(text: Column) -> Column:
    """True when ``text`` is one JSON value with only white space after it.

    ``[text]`` must be an array of one element and ``[text,0]`` one of two. Trailing text either breaks both
    parses, adds elements, or (starting with ``]``) closes the first wrapper early, which the second catches.
    The second parse runs only when the text contains a ``]`` at all.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return one & F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(two)


def is_strict_json(text: Column) -> Column:
    """True when ``text`` starts with one strict JSON value; repeated field names are allowed at any depth."""
    wrapped = F.concat(F.lit('{"v":'), text, F.lit("}"))
    options = {k: v for k, v in _STRICT_OPTIONS.items() if k.startswith("allow")}
    return F.from_json(wrapped, "MAP<STRING, STRING>", options).isNotNull()


def decode_strict(payload: Column, fields: Sequence[tuple[str, str]] = READING_FIELDS,
                  ignore_unknown: bool = False) -> Column:
    """Decode a binary JSON payload into a struct ``(ok, reason, <fields>)``.

    ``ok`` is true for a good message; ``reason`` is null for a good message and otherwise the first of
    ``REASONS`` that applies. Field values are filled (with their defaults) only on good messages. With
    ``ignore_unknown``, keys outside ``fields`` are passed over with their values instead of making a message bad.
    """
    names = [name for name, _ in fields]
    text = payload.cast("string")
    rec = F.from_json(text, _schema_ddl(fields), _STRICT_OPTIONS)
    keys = F.json_object_keys(text)
    unknown = F.lit(False) if ignore_unknown else F.size(F.array_except(keys, F.array(*[F.lit(n) for n in names]))) > 0
    types_ok = F.lit(True)
    for name, kind in fields:
        if kind == "string":
            t = F.schema_of_variant(rec[name])
            types_ok = types_ok & (rec[name].isNull() | t.isin("STRING", "VOID"))
    # Two cheap looks at the text spare most messages two more parses. An object that parsed and holds no more colons than
    # fields were found has no other keys, and if its first closing brace is the last character, nothing follows.
    starts = F.startswith(text, F.lit("{"))
    found = sum((rec[name].isNotNull().cast("int") for name in names), F.lit(0))
    colons = F.length(text) - F.length(F.replace(text, F.lit(":"), F.lit("")))
    ok = (
        payload.isNotNull()
        & F.is_valid_utf8(text)
        & rec.isNotNull()
        & rec[_CORRUPT].isNull()
        & types_ok
        & F.when(starts & (colons == found), F.lit(True)).otherwise(keys.isNotNull() & ~unknown)
        & F.when(starts & (F.instr(text, "}") == F.length(text)), F.lit(True)).otherwise(nothing_follows(text))
    )
    ok = F.coalesce(ok, F.lit(False))
    valid_json = (
        F.is_valid_utf8(text)
        & (F.length(F.trim(text)) > 0)
        & is_strict_json(text)
        & nothing_follows(text)
    )
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(payload.isNull(), F.lit("tombstone"))
        .when(~F.coalesce(valid_json, F.lit(False)), F.lit("not_json"))
        .when(keys.isNull(), F.lit("not_object"))
        .when(unknown, F.lit("unknown_field"))
        .otherwise(F.lit("wrong_type"))
    )
    out = [ok.alias("ok"), reason.alias("reason")]
    for name, kind in fields:
        if kind == "string":
            val = F.try_variant_get(rec[name], "$", "string")
        else:
            val = F.coalesce(rec[name], F.lit(_DEFAULT[kind]).cast("double" if kind == "double" else "bigint"))
        out.append(F.when(ok, val).alias(name))
    return F.struct(*out)


def is_json_object(payload: Column) -> Column:
    """True when the payload is UTF-8 text holding exactly one strict JSON object, with any keys and types."""
    text = payload.cast("string")
    return F.coalesce(
        payload.isNotNull()
        & F.is_valid_utf8(text)
        & F.json_object_keys(text).isNotNull()
        & is_strict_json(text)
        & nothing_follows(text),
        F.lit(False),
    )


def encode_object(*cols: Column | str) -> Column:
    """A JSON object text of the given columns, writing nulls as ``null`` rather than omitting them.

    Doubles are written by Spark's shortest round-trip form (``-0.0`` stays ``-0.0``); non-finite values,
    which JSON cannot hold, are written as the strings ``"NaN"`` / ``"Infinity"``.
    """
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_bare(col: Column | str) -> Column:
    """A bare JSON number or array payload for a single-column output (``34.56`` or ``[12.34,56.78]``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit("null")).otherwise(
        F.regexp_replace(F.to_json(F.array(c)), r"^\[(.*)\]$", "$1")
    )
