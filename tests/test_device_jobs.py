"""Jobs that follow single devices over a stream in parts, with a stop and a repeated run, against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import model
from brute import QUAD, avro_message, same_double
from conftest import data_dir
from meterline.operators import silence
from meterline.plans import jobs, reports, streams
from meterline.streaming.batch_state import read_output
from test_stream_cuts import stage


@pytest.fixture(scope="module")
def good():
    return [r for r in model.good(model.load(data_dir("odd"), "reading_topic")) if r["deviceId"] is not None]


def expected_silences(rows, limit):
    clock = max(r["kafka_ts"] for r in rows)
    out = {}
    for device, readings in model.by_device(rows).items():
        for r, after in zip(readings, [*readings[1:], None]):
            if (after["kafka_ts"] if after else clock) - r["kafka_ts"] > limit:
                out[device, r["kafka_ts"]] = (r["value"], after and after["kafka_ts"])
    return out


def test_silent_devices_across_cuts_and_restarts(spark, tmp_path, good):
    topic, first, second = stage(spark, "reading_topic", str(tmp_path))
    folders = [str(tmp_path / name) for name in ("alerts", "returns", "checkpoint")]
    for step in (first, second, lambda: None):
        step()
        jobs.silent_device_job(spark, topic, *folders, max_files_per_trigger=1)
    got = streams.silences(spark, *folders[:2]).collect()
    want = expected_silences(good, timedelta(hours=6))
    assert len(got) == len(want) and any(back is None for _, back in want.values()) and any(back for _, back in want.values())
    for r in got:
        value, back = want[r["deviceId"], r["silent_since"]]
        assert same_double(r["last_value"], value) and r["back_at"] == back
    # A silence that began before a cut is reported in an earlier batch than the return.
    batches = {name: {(r["src_partition"], r["src_offset"]): r["batch_id"] for r in read_output(spark, name).collect()} for name in folders[:2]}
    assert any(batches[folders[0]][at] < batch for at, batch in batches[folders[1]].items())


def test_exactly_the_limit_is_no_silence(spark):
    rows = spark.createDataFrame([("a", 1.0, 0, 0), ("a", 2.0, 10, 1), ("a", 3.0, 21, 2), ("b", 4.0, 0, 3)], "deviceId string, value double, s int, o int")
    rows = rows.select("deviceId", "value", F.timestamp_seconds("s").alias("kafka_ts"), F.lit(0).alias("kafka_partition"),
                       F.col("o").cast("bigint").alias("kafka_offset"))
    for hot_rows in (1, 1000):
        ended = silence.ended_silences(silence.with_last_readings(rows, None), 10.0, hot_rows).collect()
        assert [(r["deviceId"], r["last_value"], r["alerted"]) for r in ended] == [("a", 2.0, False)]


def test_rekeyed_topic_does_not_depend_on_runs(spark, tmp_path, good):
    topic, first, second = stage(spark, "reading_topic", str(tmp_path))
    out, side, checkpoint = (str(tmp_path / name) for name in ("out", "side", "checkpoint"))
    for step in (first, second, lambda: None):
        step()
        jobs.rekey_topic_job(spark, topic, out, side, checkpoint, partitions=3, max_files_per_trigger=1)
    got = sorted(read_output(spark, out).collect(), key=lambda r: (r["kafka_partition"], r["kafka_offset"]))
    source = {(r["kafka_partition"], r["kafka_offset"]): r for r in model.distinct(model.load(data_dir("odd"), "reading_topic"))}
    device = {(r["kafka_partition"], r["kafka_offset"]): r["deviceId"] for r in good}
    assert Counter((r["src_partition"], r["src_offset"]) for r in got) == Counter(device.keys())
    places, partitions = defaultdict(list), defaultdict(set)
    for r in got:
        at = (r["src_partition"], r["src_offset"])
        assert r["msg_key"] == device[at].encode() and r["msg_value"] == source[at]["msg_value"]
        assert (r["headers"] is None) == (source[at]["headers"] is None)
        places[r["kafka_partition"]].append((r["kafka_offset"], model.arrival(source[at])))
        partitions[device[at]].add(r["kafka_partition"])
    assert len(places) == 3 and all(len(p) == 1 for p in partitions.values())
    for rows in places.values():
        assert [offset for offset, _ in rows] == list(range(len(rows)))
        assert [arrival for _, arrival in rows] == sorted(arrival for _, arrival in rows)
    rest = Counter((r["kafka_partition"], r["kafka_offset"]) for r in read_output(spark, side).collect())
    assert rest == Counter(source.keys() - device.keys())


def test_special_values_survive_json(spark):
    registry = {r["schema_id"]: r["schema_text"] for r in model.load(data_dir("odd"), "schema_registry")}
    writers = {i: reports.av.writer_fields(text) for i, text in registry.items()}
    want = {}
    for m in model.distinct(model.load(data_dir("odd"), "probe_topic")):
        outcome, _, record = avro_message(m["msg_value"], writers)
        if outcome == "good":
            want[m["kafka_partition"], m["kafka_offset"]] = record
    got = reports.avro_nan_values(spark, data_dir("odd")).collect()
    assert len(got) == len(want) and {r["special"] for r in got} == {None, "NaN", "Infinity", "-Infinity"}
    for r in got:
        record = want[r["kafka_partition"], r["kafka_offset"]]
        assert (r["deviceId"], r["timestamp"]) == (record["deviceId"], record["timestamp"])
        assert same_double(r["value"], record["value"])
        assert (f'"value":"{r["special"]}"' in r["payload"]) == (r["special"] is not None)
        assert (r["special"] is None) == (abs(record["value"]) < float("inf"))


def test_setting_history_across_cuts_and_restarts(spark, tmp_path):
    topic, first, second = stage(spark, "quad_topic", str(tmp_path))
    history, checkpoint = str(tmp_path / "history"), str(tmp_path / "checkpoint")
    for step in (first, second, lambda: None):
        step()
        jobs.setting_history_job(spark, topic, history, checkpoint, max_files_per_trigger=1)
    got = jobs.setting_history(spark, history).collect()
    readings = [r for r in model.good(model.load(data_dir("odd"), "quad_topic"), QUAD) if r["deviceId"] is not None]
    want = {}
    for device, rows in model.by_device(readings).items():
        for output, watched in (("a", ["valueA"]), ("b", ["valueB"]), ("cd", ["valueC", "valueD"])):
            starts = [i for i, r in enumerate(rows) if i == 0 or any(model.java_ne(r[c], rows[i - 1][c]) for c in watched)]
            for i, after in zip(starts, [*starts[1:], None]):
                r = rows[i]
                want[output, r["kafka_partition"], r["kafka_offset"]] = (
                    device, [r[c] for c in watched], r["kafka_ts"], None if after is None else rows[after]["kafka_ts"],
                    (len(rows) if after is None else after) - i)
    assert len(got) == len(want)
    for r in got:
        values = [r["valueC"], r["valueD"]] if r["output"] == "cd" else [r["value"]]
        device, held, *rest = want[r["output"], r["kafka_partition"], r["kafka_offset"]]
        assert r["deviceId"] == device and all(same_double(a, b) for a, b in zip(values, held))
        assert [r["valid_from"], r["valid_to"], r["readings"]] == rest


def test_state_is_taken_over_from_history(spark, tmp_path, good):
    topic, first, second = stage(spark, "reading_topic", str(tmp_path))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    cutover = datetime(2026, 2, 5, tzinfo=timezone.utc)
    for step in (first, second, lambda: None):
        step()
        jobs.state_handover_job(spark, topic, out, checkpoint, cutover=cutover, max_files_per_trigger=1)
    rows = read_output(spark, out).withColumn("p", F.from_json(F.col("msg_value").cast("string"), "deviceId STRING, total DOUBLE, pair ARRAY<DOUBLE>"))
    got = {(r["src_partition"], r["src_offset"]): r["p"] for r in rows.collect()}
    later = {(r["kafka_partition"], r["kafka_offset"]) for r in good if r["kafka_ts"] >= cutover.replace(tzinfo=None)}
    totals, pairs = model.running_sum(good), model.count_windows(good)
    assert got.keys() == later and len(later) < len(good) and rows.count() == len(later)
    for at, r in got.items():
        assert r["deviceId"] == totals[at][0] and r["total"] == pytest.approx(totals[at][1], rel=1e-9, abs=1e-6)
        assert r["pair"] == (list(pairs[at][1]) if at in pairs else None)
