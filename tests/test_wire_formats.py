"""Avro batches against a decoder of single messages, and JSON objects that repeat a field name."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brute import avro_reading, zigzag_varint
from meterline.functions import wire_json as wj

READER = (("deviceId", "string"), ("value", "double"), ("timestamp", "long"))
WRITERS = {1: list(READER), 2: [("timestamp", "long"), ("note", "string"), ("value", "double"), ("deviceId", "string")],
           3: [("deviceId", "string"), ("value", "long")]}


def random_body(rnd, schema_id):
    """A made-up body, which in two of five cases is cut, extended or altered in one byte."""
    record = (rnd.choice(["", "a", "pümp-1", "x" * 200]), rnd.choice([0.0, -0.0, math.nan, 1.5e300]),
              rnd.choice([0, -1, 2**63 - 1, -2**63, 1_770_000_000_000]))
    if schema_id == 2:
        text = [zigzag_varint(len(s.encode())) + s.encode() for s in ("näh", record[0])]
        body = zigzag_varint(record[2]) + text[0] + avro_reading("", record[1], 0)[1:9] + text[1]
    else:
        body = avro_reading(*record)
    damage = rnd.randrange(7)
    at = rnd.randrange(len(body))
    return {0: body[:at], 1: body + b"\x00", 2: body[:at] + rnd.randbytes(1) + body[at + 1:]}.get(damage, body)


def test_repeated_field_names_are_one_rule(spark):
    payloads = ['{"deviceId":"a","deviceId":"b","value":1,"value":2}', '{"timestamp":5,"timestamp":null}', '{"x":{"a":1,"a":2}}',
                '{"value":1,"value":"2"}', '{"value":1,"value":NaN}']
    df = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "i int, m binary")
    got = df.select("i", wj.is_json_object(F.col("m")).alias("object"), wj.decode_strict(F.col("m")).alias("d")).orderBy("i").collect()
    assert [r["object"] for r in got] == [True, True, True, True, False]
    assert [r["d"]["reason"] for r in got] == [None, None, "unknown_field", "wrong_type", "not_json"]
    assert (got[0]["d"]["deviceId"], got[0]["d"]["value"], got[1]["d"]["timestamp"]) == ("b", 2.0, 0)


def test_messages_that_short_looks_could_mistake(spark):
    """Payloads made up for the test: other keys, white space, braces and colons in places where they mislead."""
    reasons = {
        '{"deviceId":"a","value":1,"timestamp":2}': None, ' {"value":1}': None, '{"value":1} ': None, '{"deviceId":"a:b}","value":1}': None,
        '{"value":1,"value":2}': None, '{}': None, '{"value":null,"x":1}': "unknown_field", '{"deviceId":null,"x":1}': "unknown_field",
        '{"DeviceId":"a"}': "unknown_field", '{"value":1}}': "not_json", '{"value":1}x}': "not_json", '{"value":1},{"value":2}': "not_json",
        '[{"value":1}]': "not_object", '{"value":{"value":1}}': "wrong_type"}
    df = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(reasons)], "i int, m binary")
    got = df.select("i", wj.decode_strict(F.col("m")).alias("d")).orderBy("i").collect()
    assert [r["d"]["reason"] for r in got] == list(reasons.values())
    assert [r["d"]["ok"] for r in got] == [reason is None for reason in reasons.values()]
