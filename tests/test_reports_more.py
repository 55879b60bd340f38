"""More reports against plain-Python versions over the odd-row tables."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

import model
from brute import KEYED, READING, avro_message, decode, same_double
from conftest import data_dir
from meterline.plans import reports

ODD = "odd"
EPOCH = datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def raw():
    return model.load(data_dir(ODD), "reading_topic")


@pytest.fixture(scope="module")
def good(raw):
    return model.good(raw)


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def day_of(ms):
    return (EPOCH + timedelta(milliseconds=ms)).date()


def test_messages_per_device(spark, good):
    want = defaultdict(list)
    for g in good:
        if g["deviceId"] is not None:
            want[(g["deviceId"], day_of(g["timestamp"]))].append(g["timestamp"])
    got = {(r["deviceId"], r["day"]): (r["readings"], r["first_ts"], r["last_ts"])
           for r in rows(reports.messages_per_device(spark, data_dir(ODD)))}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_unknown_field_report(spark, raw):
    want = defaultdict(lambda: [set(), set(), []])
    for r in model.distinct(raw):
        v = r["msg_value"]
        try:
            obj = json.loads(v.decode("utf-8"), parse_constant=lambda t: (_ for _ in ()).throw(ValueError()))
        except (ValueError, UnicodeDecodeError, AttributeError):
            continue
        if not isinstance(obj, dict):
            continue
        for k in obj:
            if k not in READING:
                w = want[k]
                w[0].add((r["kafka_partition"], r["kafka_offset"]))
                if isinstance(obj.get("deviceId"), str):
                    w[1].add(obj["deviceId"])
                w[2].append(r["kafka_ts"])
    got = {r["field"]: (r["messages"], r["devices"], r["first_seen"], r["last_seen"])
           for r in rows(reports.unknown_field_report(spark, data_dir(ODD)))}
    assert got == {k: (len(w[0]), len(w[1]), min(w[2]), max(w[2])) for k, w in want.items()}


def test_redelivered_records(spark, raw):
    copies = Counter((r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in raw)
    groups = defaultdict(list)
    for m in model.distinct(raw):
        content = (m["msg_key"], m["msg_value"], repr(m["headers"]))
        groups[(m["kafka_partition"], content)].append(m)
    retry = {}
    for (part, _), ms in groups.items():
        ms.sort(key=lambda m: m["kafka_offset"])
        first = 0
        for i, m in enumerate(ms):
            # Broker time never goes back within a partition, so the earliest match only moves forward.
            while m["kafka_ts"] - ms[first]["kafka_ts"] > timedelta(seconds=5):
                first += 1
            if first < i:
                retry[(part, m["kafka_offset"])] = ms[first]["kafka_offset"]
    want = {}
    for (topic, part, off), n in copies.items():
        if n > 1 or (part, off) in retry:
            want[(part, off)] = (n - 1, retry.get((part, off)))
    got = {(r["kafka_partition"], r["kafka_offset"]): (r["copies"], r["retry_of"])
           for r in rows(reports.redelivered_records(spark, data_dir(ODD)))}
    assert got == want


def test_keyed_topic_and_line_windows(spark):
    keyed_good = model.good(model.load(data_dir(ODD), "keyed_topic"), KEYED)
    got = {(r["src_partition"], r["src_offset"]): r for r in rows(reports.write_keyed_topic(spark, data_dir(ODD)))}
    want = {(g["kafka_partition"], g["kafka_offset"]): g for g in keyed_good if g["keys"] is not None}
    assert got.keys() == want.keys()
    assert all(got[k]["msg_key"] == want[k]["keys"].encode("utf-8") for k in want)
    lines = defaultdict(list)
    for g in keyed_good:
        if g["keys"] is not None:
            lines[(g["keys"], g["timestamp"] - g["timestamp"] % 300_000)].append(g)
    got = {(r["keys"], r["startTime"]): r for r in rows(reports.line_window_collect(spark, data_dir(ODD)))}
    assert got.keys() == lines.keys()
    for k, gs in lines.items():
        assert got[k]["devices"] == len({g["deviceId"] for g in gs if g["deviceId"] is not None})
        assert all(same_double(a, b["value"]) for a, b in zip(got[k]["value"], gs))


def test_upserted_tables(spark, good):
    updates = model.good(model.load(data_dir(ODD), "update_topic"))
    last = {}
    for u in updates:
        if u["deviceId"] is not None:
            last[u["deviceId"]] = u
    got = {r["deviceId"]: r for r in rows(reports.latest_update_table(spark, data_dir(ODD)))}
    assert got.keys() == last.keys()
    assert all(got[d]["kafka_offset"] == u["kafka_offset"] and same_double(got[d]["value"], u["value"])
               for d, u in last.items())
    per = model.by_device(good)
    got = {r["deviceId"]: r for r in rows(reports.device_status_table(spark, data_dir(ODD)))}
    assert got.keys() == per.keys()
    for d, rs in per.items():
        assert got[d]["readings"] == len(rs) and got[d]["status"] == model.status(rs[-1]["value"])
        assert got[d]["timestamp"] == rs[-1]["timestamp"]


def test_enrichment_first_update(spark, good):
    updates = model.good(model.load(data_dir(ODD), "update_topic"))
    first = {}
    for u in updates:
        if u["deviceId"] is not None:
            first[u["deviceId"]] = min(first.get(u["deviceId"], u["kafka_ts"]), u["kafka_ts"])
    got = rows(reports.enrichment_match_rate(spark, data_dir(ODD)))
    assert all(r["first_update_ts"] == first.get(r["deviceId"]) for r in got)


def test_late_counts_by_device(spark, good):
    marks = model.late_marks(good)
    want = defaultdict(lambda: [0, 0, None])
    for g in good:
        if g["deviceId"] is None:
            continue
        _, ts, _, wm, late = marks[(g["kafka_partition"], g["kafka_offset"])]
        w = want[(g["deviceId"], g["kafka_ts"].date())]
        w[0] += 1
        if late:
            w[1] += 1
            w[2] = max(w[2] if w[2] is not None else wm - ts, wm - ts)
    got = {(r["deviceId"], r["day"]): [r["readings"], r["late"], r["max_lateness_ms"]]
           for r in rows(reports.late_events_by_device(spark, data_dir(ODD)))}
    assert got == {k: v for k, v in want.items()}


def test_storage_reports(spark, good):
    docs = rows(reports.write_time_indexed(spark, data_dir(ODD)))
    assert len(docs) == len(good)
    counts = Counter((d["index"], d["status"]) for d in docs)
    got = {(r["index"], r["status"]): r["documents"] for r in rows(reports.status_counts_by_index(spark, data_dir(ODD)))}
    assert got == dict(counts)
    years = {(g["kafka_partition"], g["kafka_offset"]): "transformandstore-index_%04d" % day_of(g["timestamp"]).year
             for g in good}
    assert all(years[(d["kafka_partition"], d["kafka_offset"])] == d["index"] for d in docs)


def test_histogram(spark, good):
    def t32(v):
        if math.isnan(v):
            return 0
        return max(-2**31, min(2**31 - 1, int(v))) if abs(v) < 1e300 else (2**31 - 1 if v > 0 else -2**31)

    xs = sorted(t32(g["value"]) for g in good)
    got = {(r["kind"], r["bound"], r["q"]): r["value"] for r in rows(reports.bucket_histogram(spark, data_dir(ODD)))}
    for b in (0, 25, 50, 75, 100, 125, 150):
        assert got[("bucket", float(b), None)] == sum(1 for x in xs if x <= b)
    assert got[("bucket", None, None)] == len(xs)
    for q in (0.05, 0.25, 0.5, 0.75, 0.95):
        p = q * (len(xs) - 1)
        lo = math.floor(p)
        want = xs[lo] + (p - lo) * (xs[min(lo + 1, len(xs) - 1)] - xs[lo])
        assert math.isclose(got[("quantile", None, q)], want, rel_tol=1e-12, abs_tol=1e-9)


def test_counts_lines_and_event_time(spark, good):
    got = {r["metric"]: r["value"] for r in rows(reports.count_messages(spark, data_dir(ODD)))}
    assert got == {"CountOfMessages": len(good), "MessagesProcessed": len(good)}
    lines = {(r["kafka_partition"], r["kafka_offset"]): r["line"] for r in rows(reports.masked_log_lines(spark, data_dir(ODD)))}
    for g in good:
        dev = "null" if g["deviceId"] is None else g["deviceId"]
        assert lines[(g["kafka_partition"], g["kafka_offset"])] == f"DeviceId: {dev}, Value: ***, Timestamp: {g['timestamp']}"
    et = {(r["kafka_partition"], r["kafka_offset"]): r["event_time"] for r in rows(reports.with_event_time(spark, data_dir(ODD)))}
    for g in good:
        assert et[(g["kafka_partition"], g["kafka_offset"])] == EPOCH + timedelta(milliseconds=g["timestamp"])


def test_json_topic_round_trip(spark, good):
    out = {(r["src_partition"], r["src_offset"]): r for r in rows(reports.write_json_topic(spark, data_dir(ODD)))}
    assert len(out) == len(good)
    for g in good:
        r = out[(g["kafka_partition"], g["kafka_offset"])]
        assert r["msg_key"] is None
        reason, rec = decode(r["payload"].encode("utf-8"), READING)
        assert reason is None and rec["deviceId"] == g["deviceId"] and rec["timestamp"] == g["timestamp"]
        assert same_double(rec["value"], g["value"])
        assert set(json.loads(r["payload"])) == {"deviceId", "value", "timestamp"}


def test_replays(spark, raw):
    distinct = model.distinct(raw)
    cut = datetime(2026, 2, 10)
    got = {(r["kafka_partition"], r["kafka_offset"]) for r in rows(reports.replay_from_time(spark, data_dir(ODD)))}
    assert got == {(r["kafka_partition"], r["kafka_offset"]) for r in distinct if r["kafka_ts"] >= cut}
    low = min(r["kafka_partition"] for r in distinct)
    offs = sorted(r["kafka_offset"] for r in distinct if r["kafka_partition"] == low)
    start = offs[(len(offs) + 1) // 2 - 1]
    got = {(r["kafka_partition"], r["kafka_offset"]) for r in rows(reports.replay_topic(spark, data_dir(ODD)))}
    assert got == {(r["kafka_partition"], r["kafka_offset"]) for r in distinct
                   if r["kafka_partition"] != low or r["kafka_offset"] >= start}


def test_avro_reports(spark):
    raw = model.load(data_dir(ODD), "avro_topic")
    reg = model.load(data_dir(ODD), "schema_registry")
    schemas = {r["schema_id"]: [(f["name"], f["type"]) for f in json.loads(r["schema_text"])["fields"]] for r in reg}
    subjects = {r["schema_id"]: r["subject"] for r in reg}
    want, usage = {}, Counter()
    for m in model.distinct(raw):
        outcome, sid, rec = avro_message(m["msg_value"], schemas)
        usage[(sid, outcome)] += 1
        if outcome == "good":
            want[(m["kafka_partition"], m["kafka_offset"])] = (sid, rec["deviceId"], rec["value"], rec["timestamp"])
    got = {(r["kafka_partition"], r["kafka_offset"]): (r["schema_id"], r["deviceId"], r["value"], r["timestamp"])
           for r in rows(reports.read_avro_topic(spark, data_dir(ODD)))}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and got[k][3] == want[k][3] and same_double(got[k][2], want[k][2]) for k in want)
    got = {(r["schema_id"], r["outcome"]): (r["messages"], r["subject"]) for r in rows(reports.avro_schema_usage(spark, data_dir(ODD)))}
    assert got == {k: (n, subjects.get(k[0])) for k, n in usage.items()}
    split = rows(reports.avro_dead_letter_split(spark, data_dir(ODD)))
    assert len(split) == sum(usage.values()) and sum(r["outcome"] == "good" for r in split) == len(want)
    back = rows(reports.avro_to_json(spark, data_dir(ODD)))
    assert all(json.loads(r["payload"])["deviceId"] == r["deviceId"] for r in back)


def test_json_to_avro_law(spark, good):
    reg = model.load(data_dir(ODD), "schema_registry")
    schemas = {r["schema_id"]: [(f["name"], f["type"]) for f in json.loads(r["schema_text"])["fields"]] for r in reg}
    got = {(r["kafka_partition"], r["kafka_offset"]): r["avro_value"] for r in rows(reports.json_to_avro(spark, data_dir(ODD)))}
    want = {(g["kafka_partition"], g["kafka_offset"]): g for g in good if g["deviceId"] is not None}
    assert got.keys() == want.keys()
    for k, g in want.items():
        outcome, sid, rec = avro_message(got[k], schemas)
        assert outcome == "good" and sid == 4 and rec["deviceId"] == g["deviceId"] and rec["timestamp"] == g["timestamp"]
        assert same_double(rec["value"], g["value"])


def test_dead_avro_rows_have_no_decoded_columns(spark):
    rows = reports.avro_dead_letter_split(spark, data_dir("odd")).collect()
    dead = [r for r in rows if r["outcome"] == "dead"]
    assert dead and all(r[c] is None for r in dead for c in ("schema_id", "deviceId", "value", "timestamp"))
    assert all(r["schema_id"] is not None for r in rows if r["outcome"] == "good")
