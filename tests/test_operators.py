"""Operator cases on small rows built here; payloads and values are made up for the tests."""

import datetime as dt
import json
import math
import struct

import pytest
from pyspark.sql import functions as F

from brute import avro_reading
from meterline.functions import avro_wire as av
from meterline.functions import wire_json as wj
from meterline.operators import keyed, metrics, transforms, validation
from meterline.sources import topics

T0 = dt.datetime(2026, 2, 2)


def topic(spark, payloads, partition=0):
    rows = []
    for i, p in enumerate(payloads):
        b = p.encode("utf-8") if isinstance(p, str) else p
        rows.append(("t", partition, 100 + i, T0 + dt.timedelta(seconds=i), None, b, None))
    return spark.createDataFrame(rows, topics.TOPIC_SCHEMA)


def decode_all(spark, payloads, fields=wj.READING_FIELDS):
    df = validation.decoded(topic(spark, payloads), fields)
    return [r.asDict() for r in df.orderBy("kafka_offset").collect()]


def test_strict_json_rejects_and_defaults(spark):
    bad = ['{oops', '', 'null', '[{"deviceId":"d"}]', '{"DeviceId":"d"}', '{"value":"1.5"}',
           '{"deviceId":"d","badField":"BadFieldValue"}', '{"value":NaN}', '{"timestamp":1.5}',
           '{"timestamp":12.0}', '{"timestamp":99999999999999999999}', '{"deviceId":5}', '{"value":true}',
           '{"value":{"v":1}}', '{"deviceId":"d"} junk', '{"deviceId":"d"}}', '{"deviceId":"d"}]', b"\xff\xfe{}",
           "{'deviceId':'d'}", '﻿{"deviceId":"d"}']
    rows = decode_all(spark, bad)
    assert [r["ok"] for r in rows] == [False] * len(bad)
    reasons = [r["reason"] for r in rows]
    assert reasons[:7] == ["not_json", "not_json", "not_object", "not_object", "unknown_field", "wrong_type",
                           "unknown_field"]
    assert reasons[7] == "not_json" and reasons[8] == reasons[9] == reasons[10] == "wrong_type"
    assert reasons[14] == reasons[15] == reasons[16] == reasons[17] == "not_json"
    good = decode_all(spark, ['{"deviceId":"d"}', "{}", ' {"value":55,"timestamp":-1} \n', '{"value":-0.0}',
                              '{"deviceId":"a\\u2010b","value":1.2340E+01}', '{"deviceId":null,"value":null}'])
    assert all(r["ok"] for r in good)
    assert (good[0]["deviceId"], good[0]["value"], good[0]["timestamp"]) == ("d", 0.0, 0)
    assert (good[1]["deviceId"], good[1]["value"], good[1]["timestamp"]) == (None, 0.0, 0)
    assert (good[2]["value"], good[2]["timestamp"]) == (55.0, -1)
    assert math.copysign(1.0, good[3]["value"]) == -1.0
    assert good[4]["deviceId"] == "a‐b" and good[4]["value"] == 12.34


def test_tombstone_is_a_dead_letter_with_its_bytes(spark):
    df = topic(spark, [None, '{"deviceId":"d1","value":12.34,"timestamp":0}',
                       '{"deviceId":"d1","value":111.34,"timestamp":0,"badField":"BadFieldValue"}'])
    out = {r["kafka_offset"]: r for r in validation.dead_letter_split(df).collect()}
    assert out[100]["outcome"] == "dead" and out[100]["msg_value"] is None
    assert out[101]["outcome"] == "good" and out[101]["deviceId"] == "d1"
    assert out[102]["outcome"] == "dead" and b"badField" in out[102]["msg_value"]
    good, obs = validation.drop_malformed(df)
    assert good.count() == 1
    assert obs.get["FailedMessagesProcessed"] == 2


def readings(spark, rows):
    """(deviceId, value, timestamp) rows in arrival order, with coordinates made up from the position."""
    data = [("t", 0, i, T0 + dt.timedelta(seconds=i), d, float(v), int(ts)) for i, (d, v, ts) in enumerate(rows)]
    return spark.createDataFrame(data, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                                       "deviceId string, value double, timestamp bigint")


def test_classify_thresholds(spark):
    df = readings(spark, [("d", v, 0) for v in (50, 50.01, 100, 100.01, float("nan"), 55, -0.0)])
    got = [r["status"] for r in transforms.classify_by_threshold(df).orderBy("kafka_offset").collect()]
    assert got == ["Value is too low", "Value is acceptable", "Value is acceptable", "Value is too high",
                   "Value is too high", "Value is acceptable", "Value is too low"]


def test_masked_line_and_event_time(spark):
    df = readings(spark, [("d1", 12.34, -5)]).union(
        spark.createDataFrame([("t", 0, 9, T0, None, 1.0, 0)], readings(spark, [("x", 0, 0)]).schema))
    lines = [r["line"] for r in transforms.masked_log_lines(df).orderBy("kafka_offset").collect()]
    assert lines == ["DeviceId: d1, Value: ***, Timestamp: -5", "DeviceId: null, Value: ***, Timestamp: 0"]
    et = transforms.with_event_time(df).orderBy("kafka_offset").collect()
    assert et[0]["event_time"] == dt.datetime(1969, 12, 31, 23, 59, 59, 995000)


def test_pairs_and_running_sums(spark):
    df = readings(spark, [("d1", 1.0, 0), ("d1", 2.0, 0), ("d2", 1.0, 0)])
    avg = keyed.count_windows(df).collect()
    assert [(r["deviceId"], r["average"], list(r["values"])) for r in avg] == [("d1", 1.5, [1.0, 2.0])]
    sums = {r["kafka_offset"]: r["total"] for r in keyed.running_sum(df).collect()}
    assert sums == {0: 1.0, 1: 3.0, 2: 1.0}
    sub = readings(spark, [("device", 1.0, 0), ("device2", 2.0, 0), ("device", 3.0, 0)])
    assert [r["total"] for r in keyed.running_sum(sub).orderBy("kafka_offset").collect()] == [1.0, 2.0, 4.0]
    fixture = readings(spark, [("d1", 12.34, 0), ("d1", 56.78, 0)])
    assert [round(r["total"], 2) for r in keyed.running_sum(fixture).orderBy("kafka_offset").collect()] == [12.34, 69.12]
    assert round(keyed.count_windows(fixture).first()["average"], 2) == 34.56


@pytest.mark.parametrize("second,counts", [((1, 2, 3, 4), (1, 1, 1)), ((1.5, 2, 3, 4), (2, 1, 1)),
                                           ((1, 2.5, 3, 4), (1, 2, 1)), ((1, 2, 3.5, 4), (1, 1, 2)),
                                           ((1, 2, 3, 4.5), (1, 1, 2)), ((1, 2, 3.5, 4.5), (1, 1, 2))])
def test_change_routing_cases(spark, second, counts):
    schema = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, deviceId string, "
              "valueA double, valueB double, valueC double, valueD double, timestamp bigint")
    rows = [("t", 0, 0, T0, "d", 1.0, 2.0, 3.0, 4.0, 0), ("t", 0, 1, T0, "d", *map(float, second), 0)]
    out = keyed.route_changes(spark.createDataFrame(rows, schema)).collect()
    assert tuple(sum(1 for r in out if r["output"] == o) for o in ("a", "b", "cd")) == counts


def test_change_detection_nan_and_signed_zero(spark):
    df = readings(spark, [("d", v, 0) for v in (1, 1, 2, 1)] + [("e", float("nan"), 0)] * 2 + [("f", 0.0, 0), ("f", -0.0, 0)])
    out = keyed.emit_on_change(df.withColumnRenamed("value", "valueA"), watch=("valueA",)).collect()
    per = {}
    for r in out:
        per[r["deviceId"]] = per.get(r["deviceId"], 0) + 1
    assert per == {"d": 3, "e": 2, "f": 1}


def test_spread_metrics_reference_case(spark):
    df = readings(spark, [("d", v, 0) for v in (12.34, 56.78, 56.78, 12.34)])
    stats = {r["statistic"]: r["value"] for r in metrics.recent_quantiles(df).collect()}
    assert stats["p50"] == 34.0 and stats["p99"] == 56.0 and stats["count"] == 4.0
    many = readings(spark, [("d", float(v), 0) for v in range(1, 601)])
    stats = {r["statistic"]: r["value"] for r in metrics.recent_quantiles(many).collect()}
    assert stats["p50"] == 350.5 and stats["min"] == 101.0


def test_truncation_guards(spark):
    df = spark.createDataFrame([(float("nan"),), (1e300,), (-1e300,), (-2.7,)], "v double")
    got = df.select(metrics.trunc_long(F.col("v")).alias("l"), metrics.trunc_int(F.col("v")).alias("i")).collect()
    assert [(r["l"], r["i"]) for r in got] == [(0, 0), (2**63 - 1, 2**31 - 1), (-(2**63), -(2**31)), (-2, -2)]


# Avro bodies of three records: known-good encodings of (deviceId, value, timestamp) under the reading schema.
AVRO_CASES = [(("deviceId-1", 12.34, 0), "1464657669636549642d31ae47e17a14ae284000"),
              (("d", -1.5, 1704067200000), "0264000000000000f8bf80d08fa59863"),
              (("", 0.0, -1), "00000000000000000001")]
SCHEMA_1 = json.dumps({"type": "record", "name": "Reading", "fields": [
    {"name": "deviceId", "type": "string"}, {"name": "value", "type": "double"}, {"name": "timestamp", "type": "long"}]})
SCHEMA_2 = json.dumps({"type": "record", "name": "Reading", "fields": [
    {"name": "timestamp", "type": "long"}, {"name": "deviceId", "type": "string"}, {"name": "value", "type": "double"}]})


def test_avro_bytes_and_round_trip(spark):
    for rec, hexbody in AVRO_CASES:
        assert avro_reading(*rec).hex() == hexbody
    df = spark.createDataFrame([rec for rec, _ in AVRO_CASES], "deviceId string, value double, timestamp bigint")
    framed = df.select(av.encode_framed(1, SCHEMA_1, [F.col("deviceId"), F.col("value"), F.col("timestamp")]).alias("m"))
    got = [r["m"] for r in framed.collect()]
    assert [g.hex() for g in got] == ["0000000001" + h for _, h in AVRO_CASES]
    back = framed.select(av.decode_column(av.frame_schema_id(F.col("m")), av.frame_body(F.col("m")),
                                          {1: SCHEMA_1}).alias("d")).select("d.*").collect()
    assert [(r["deviceId"], r["value"], r["timestamp"]) for r in back] == [rec for rec, _ in AVRO_CASES]


def test_avro_field_order_and_bad_frames(spark):
    body2 = bytes.fromhex("80d08fa59863") + b"\x02d" + struct.pack("<d", -1.5)
    msgs = [b"\x00\x00\x00\x00\x02" + body2, b"\x00\x00\x00\x00\x4d" + body2, b"\x01\x00\x00\x00\x02" + body2,
            b"\x00\x00\x00\x00\x02" + body2[:-1], b"", None, b'{"deviceId":"d"}']
    df = spark.createDataFrame([(m,) for m in msgs], "m binary")
    out = df.select(av.frame_schema_id(F.col("m")).alias("sid"),
                    av.decode_column(av.frame_schema_id(F.col("m")), av.frame_body(F.col("m")),
                                     {1: SCHEMA_1, 2: SCHEMA_2}).alias("d")).collect()
    assert out[0]["d"]["ok"] and (out[0]["d"]["deviceId"], out[0]["d"]["value"], out[0]["d"]["timestamp"]) == ("d", -1.5, 1704067200000)
    assert out[1]["sid"] == 77 and not out[1]["d"]["ok"]
    assert [r["d"]["ok"] for r in out[2:]] == [False] * 5
    assert [r["sid"] for r in out[2:]] == [None, 2, None, None, None]


def test_replay_offsets(spark):
    df = topic(spark, ['{"value":1}'] * 6)
    got = sorted(r["kafka_offset"] for r in topics.replay_topic(df.union(df), {0: 103}).collect())
    assert got == [103, 104, 105]
    assert topics.replay_topic(df, {0: 999}).count() == 0
    assert topics.replay_topic(df, {}, default="latest").count() == 0


def test_strict_mode_fails_on_first_bad_message(spark):
    good_only = topic(spark, ['{"deviceId":"d","value":1.0,"timestamp":1}'])
    assert validation.good_readings(good_only, on_bad="fail").count() == 1
    mixed = topic(spark, ['{"deviceId":"d","value":1.0,"timestamp":1}', '{"deviceId":"d","firmware":"x"}'])
    with pytest.raises(Exception, match="undecodable message at partition 0 offset 101"):
        validation.good_readings(mixed, on_bad="fail").collect()
    assert validation.good_readings(mixed).count() == 1


def test_stream_dedupe_with_horizon(spark, tmp_path):
    from meterline.plans import jobs

    df = topic(spark, ['{"deviceId":"d","value":1.0,"timestamp":1}', '{"deviceId":"d","value":2.0,"timestamp":2}'])
    folder = str(tmp_path / "topic")
    df.union(df).write.parquet(folder)
    msgs = jobs.stream_messages(spark, folder, dedupe_horizon="10 minutes", spread_partitions=4)
    q = msgs.writeStream.format("memory").queryName("dedupe_horizon_check").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.sql("SELECT kafka_offset FROM dedupe_horizon_check").collect()
    assert sorted(r[0] for r in rows) == [100, 101]


def test_copy_removal_keeps_negative_zero_everywhere(spark):
    rows = [("t", 0, 1, T0, -0.0, (-0.0, "a"), [-0.0])] * 2
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                                     "v double, s struct<x:double,y:string>, a array<double>")
    out = topics.distinct_messages(df).collect()
    assert len(out) == 1
    assert math.copysign(1.0, out[0]["v"]) == -1.0
    assert math.copysign(1.0, out[0]["s"]["x"]) == -1.0 and math.copysign(1.0, out[0]["a"][0]) == -1.0


def test_native_avro_encoder_matches(spark):
    rows = [rec for rec, _ in AVRO_CASES] + [("ü" * 70, float("nan"), -(2**63)), ("d", 1e-300, 2**63 - 1), ("x", -0.0, 0)]
    df = spark.createDataFrame(rows, "deviceId string, value double, timestamp bigint")
    out = df.select(av.encode_framed(1, SCHEMA_1, [F.col("deviceId"), F.col("value"), F.col("timestamp")]).alias("u"),
                    av.encode_framed_native(1, SCHEMA_1).alias("n")).collect()
    assert all(bytes(r["u"]) == bytes(r["n"]) for r in out)
    assert bytes(out[0]["n"]).hex() == "0000000001" + AVRO_CASES[0][1]
