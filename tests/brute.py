"""Plain-Python versions of the decoding and sequence rules, used as brute-force references in tests.

They work message by message on small inputs and share no code with the Spark operators.
"""

from __future__ import annotations

import json
import math
import struct

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def _no_constants(token):
    raise ValueError(f"non-standard token {token}")


def decode(payload: bytes | None, fields: dict[str, str]):
    """Return (reason, record): reason None and the decoded dict for a good message."""
    if payload is None:
        return "tombstone", None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    try:
        obj = json.loads(text, parse_constant=_no_constants, object_pairs_hook=lambda pairs: ("obj", pairs))
    except (ValueError, RecursionError):
        return "not_json", None
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return "not_object", None
    pairs = obj[1]
    if any(k not in fields for k, _ in pairs):
        return "unknown_field", None
    rec = dict(pairs)
    out = {}
    for name, kind in fields.items():
        v = rec.get(name)
        if kind == "string":
            if v is not None and not isinstance(v, str):
                return "wrong_type", None
            out[name] = v
        elif kind == "double":
            if v is None:
                out[name] = 0.0
            elif isinstance(v, bool) or not isinstance(v, (int, float)) or isinstance(v, tuple):
                return "wrong_type", None
            else:
                out[name] = float(v)
        elif kind == "long":
            if v is None:
                out[name] = 0
            elif isinstance(v, bool) or not isinstance(v, int) or not (INT64_MIN <= v <= INT64_MAX):
                return "wrong_type", None
            else:
                out[name] = v
    return None, out


READING = {"deviceId": "string", "value": "double", "timestamp": "long"}
KEYED = {**READING, "keys": "string"}
QUAD = {"deviceId": "string", "valueA": "double", "valueB": "double", "valueC": "double", "valueD": "double",
        "timestamp": "long"}


def same_double(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return struct.pack("<d", a) == struct.pack("<d", b)


def zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def avro_reading(device: str, value: float, ts: int) -> bytes:
    """Avro binary body of (deviceId string, value double, timestamp long)."""
    raw = device.encode("utf-8")
    return zigzag_varint(len(raw)) + raw + struct.pack("<d", value) + zigzag_varint(ts)


def quantile_dropwizard(xs, q):
    """Interpolation at position q * (n + 1) over sorted xs, clamped to the ends."""
    xs = sorted(xs)
    n = len(xs)
    if n == 0:
        return None
    p = q * (n + 1)
    if p < 1:
        return float(xs[0])
    if p >= n:
        return float(xs[-1])
    lo = math.floor(p)
    return xs[lo - 1] + (p - lo) * (xs[lo] - xs[lo - 1])


def trunc_long(v: float) -> int:
    if math.isnan(v):
        return 0
    if v >= 2**63:
        return INT64_MAX
    if v <= -(2**63):
        return INT64_MIN
    return int(v)


def _varint(buf, pos):
    shift = acc = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("short")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7


def avro_message(msg, schemas):
    """(outcome, schema_id, record) of one framed Avro message; schemas map id -> list of (name, type)."""
    if msg is None or len(msg) < 5 or msg[0] != 0:
        return "no_frame", None, None
    sid = int.from_bytes(msg[1:5], "big")
    if sid not in schemas:
        return "unknown_schema", sid, None
    body, pos, rec = msg[5:], 0, {}
    try:
        for name, t in schemas[sid]:
            if t == "string":
                n, pos = _varint(body, pos)
                if n < 0 or pos + n > len(body):
                    raise ValueError("short")
                rec[name] = body[pos:pos + n].decode("utf-8")
                pos += n
            elif t == "double":
                if pos + 8 > len(body):
                    raise ValueError("short")
                rec[name] = struct.unpack("<d", body[pos:pos + 8])[0]
                pos += 8
            elif t == "long":
                rec[name], pos = _varint(body, pos)
        if pos != len(body):
            raise ValueError("left over")
    except (ValueError, UnicodeDecodeError):
        return "bad_body", sid, None
    return "good", sid, rec
