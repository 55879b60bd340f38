"""Start positions, delivery horizons, repairs of published output and reports over several topics, against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import model
from brute import QUAD, same_double
from conftest import data_dir
from meterline.operators import keyed, sequence
from meterline.plans import jobs, reports, streams
from meterline.sources import topics


@pytest.fixture(scope="module")
def good():
    return model.good(model.load(data_dir("odd"), "reading_topic"))


def test_no_slice_exceeds_its_limit_when_all_rows_share_one_time(spark):
    rows = spark.range(1000).selectExpr("if(id % 10 = 0, 'quiet', 'pump') as deviceId", "id as kafka_offset", "0 as kafka_partition",
                                        "cast(id as double) as value", "timestamp_seconds(1770000000) as kafka_ts")
    for group in (1, 2, 7):
        sliced = sequence.assign_slices(rows, ["deviceId"], hot_rows=101, group=group)
        sizes = {(r["deviceId"], r["_slice"]): r["count"] for r in sliced.groupBy("deviceId", "_slice").count().collect()}
        assert sizes.pop(("quiet", -1)) == 100 and max(sizes.values()) == 101 - 101 % group and sum(sizes.values()) == 900
        last = max(s for _, s in sizes)
        assert all(n % group == 0 for (_, s), n in sizes.items() if s < last)
    whole = sequence.assign_slices(rows, [], hot_rows=101)
    assert max(r["count"] for r in whole.groupBy("_slice").count().collect()) == 101


def test_nothing_is_written_when_no_key_is_busy(spark, monkeypatch):
    monkeypatch.setattr(sequence, "materialize", lambda df: pytest.fail("written"))
    rows = spark.range(10).selectExpr("'pump' as deviceId", "id as kafka_offset", "0 as kafka_partition", "1.0D as value",
                                      "timestamp_seconds(id) as kafka_ts")
    assert keyed.running_sum(rows).agg(F.max("total")).first()[0] == 10.0


def test_hot_device_slices(spark, good):
    got = {(r["kafka_partition"], r["kafka_offset"]): r for r in reports.hot_device_slices(spark, data_dir("odd")).collect()}
    totals, pairs = model.running_sum(good), model.count_windows(good)
    assert got.keys() == totals.keys()
    for at, r in got.items():
        assert r["deviceId"] == totals[at][0] and r["total"] == pytest.approx(totals[at][1], rel=1e-9, abs=1e-6)
        assert same_double(r["average"], pairs[at][2]) if at in pairs else r["average"] is None


def expected_deliveries(rows, horizon):
    newest, seen, out = None, set(), {}
    for r in sorted(rows, key=lambda r: (r["received_ts"], r["delivery_id"])):
        message = (r["topic"], r["kafka_partition"], r["kafka_offset"], r["kafka_ts"])
        if newest is not None and r["kafka_ts"] < newest - horizon:
            out[r["delivery_id"]] = "expired"
        elif message not in seen:
            seen.add(message)
            out[r["delivery_id"]] = "message"
        newest = r["kafka_ts"] if newest is None else max(newest, r["kafka_ts"])
    return out


@pytest.mark.parametrize("cuts", [[], ["2026-02-04", "2026-02-04 06:00:00", "2026-02-10"]])
def test_first_deliveries_do_not_depend_on_batches(spark, tmp_path, cuts):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "delivery_log.parquet"))
    log, out, expired, ckpt = (str(tmp_path / n) for n in ("log", "out", "expired", "ckpt"))
    bounds = [F.lit(c).cast("timestamp") for c in ["1970-01-01", *cuts, "2100-01-01"]]
    for low, high in zip(bounds, bounds[1:]):
        src.filter((F.col("received_ts") >= low) & (F.col("received_ts") < high)).coalesce(1).write.mode("append").parquet(log)
        jobs.first_deliveries_job(spark, log, out, expired, ckpt, horizon_seconds=600)
    got = [(r["delivery_id"], r["outcome"]) for f in (out, expired) for r in spark.read.parquet(f).collect()]
    want = expected_deliveries(model.load(data_dir("odd"), "delivery_log"), timedelta(minutes=10))
    assert len(got) == len(want) and dict(got) == want and "expired" in want.values()


def messages(spark, rows):
    """Made-up messages: (partition, offset, second)."""
    return spark.createDataFrame([("t", p, o, datetime.fromtimestamp(s, timezone.utc), None, b"{}", None) for p, o, s in rows],
                                 topics.TOPIC_SCHEMA)


def test_a_stream_started_at_latest_delivers_what_arrives_later(spark, tmp_path):
    topic, out, ckpt = (str(tmp_path / n) for n in ("topic", "out", "ckpt"))
    runs = [[(0, 1, 10), (1, 5, 10)], [(0, 2, 20), (0, 1, 10), (1, 9, 20)], [(2, 0, 30)]]
    for run, default in zip(runs, ("latest", "earliest", "earliest")):
        messages(spark, run).coalesce(1).write.mode("append").parquet(topic)
        jobs.mirror_topic_job(spark, topic, out, ckpt, start_default=default)
    got = Counter((r["kafka_partition"], r["kafka_offset"]) for r in spark.read.parquet(out).collect())
    assert got == Counter([(0, 2), (1, 9), (2, 0)])


def test_start_positions(spark):
    rows = messages(spark, [(p, o, 10 * o) for p in range(4) for o in (1, 2, 4)])
    at = lambda s: datetime.fromtimestamp(s, timezone.utc)
    fixed = topics.start_positions(rows, {0: 2, 1: at(30), 2: at(99)}, "latest")
    assert fixed == [(0, 2, None), (1, 4, None), (2, None, at(99)), (3, 5, None)]
    later = rows.unionByName(messages(spark, [(2, 9, 98), (2, 10, 99), (3, 5, 50), (7, 0, 0)]))
    got = sorted((r["kafka_partition"], r["kafka_offset"]) for r in topics.from_positions(later, fixed).collect())
    assert got == [(0, 2), (0, 4), (1, 4), (2, 10), (3, 5), (7, 0)]
    with pytest.raises(ValueError):
        topics.start_positions(rows, {}, "newest")


def test_multi_topic_ingest_equals_each_topic_alone(spark):
    d = data_dir("odd")
    got = defaultdict(Counter)
    for r in streams.multi_topic_ingest_job(spark, d).collect():
        fields = (r["deviceId"], r["value"], r["timestamp"], r["keys"])
        assert r["outcome"] == "good" or fields == (None,) * 4
        got[r["source"], r["outcome"]][(r["kafka_partition"], r["kafka_offset"], *fields)] += 1
    alone = {"reading_topic": reports.readings(spark, d), "update_topic": reports.readings(spark, d, "update_topic"),
             "keyed_topic": reports.readings(spark, d, "keyed_topic", reports.wj.KEYED_FIELDS), "avro_topic": reports.read_avro_topic(spark, d)}
    for source, df in alone.items():
        want = Counter((r["kafka_partition"], r["kafka_offset"], r["deviceId"], r["value"], r["timestamp"], r["keys"] if "keys" in r else None)
                       for r in df.collect())
        assert got[source, "good"] == want
        assert sum(got[source, "good"].values()) + sum(got[source, "dead"].values()) == len(model.distinct(model.load(d, source)))


def test_device_daily_report(spark, good):
    d, want = data_dir("odd"), defaultdict(lambda: [0, 0, 0, 0, None])
    updates = model.good(model.load(d, "update_topic"))
    quad = model.good(model.load(d, "quad_topic"), QUAD)
    changed = {(r[2], r[3]) for r in model.route_changes(quad)}
    avro = reports.read_avro_topic(spark, d).select("deviceId", F.col("kafka_ts").cast("string").alias("t")).collect()
    for place, rows in ((0, good), (1, updates), (3, quad)):
        for r in rows:
            if r["deviceId"] is not None:
                day = want[r["deviceId"], str(r["kafka_ts"].date())]
                day[place] += place != 3 or (r["kafka_partition"], r["kafka_offset"]) in changed
                if place == 0:
                    day[4] = r["value"]
    for r in avro:
        if r["deviceId"] is not None:
            want[r["deviceId"], r["t"][:10]][2] += 1
    in_force = defaultdict(dict)
    for r in updates:
        in_force[r["deviceId"]][str(r["kafka_ts"].date())] = r["value"]
    got = reports.device_daily_report(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        key = (r["deviceId"], str(r["day"]))
        assert [r["readings"], r["updates"], r["avro_readings"], r["changes"]] == want[key][:4]
        assert same_double(r["last_value"], want[key][4]) if want[key][4] is not None else r["last_value"] is None
        days = [day for day in in_force[key[0]] if day <= key[1]]
        assert r["calibration"] == (in_force[key[0]][max(days)] if days else None)


def test_all_topics_are_decoded_in_one_pass(spark):
    calls = []

    def rule(payload):
        calls.append(payload)
        return jobs.json_rule()(payload)

    rows = spark.createDataFrame([("x", 0, 1, '{"deviceId":"a","value":1.5}'), ("y", 0, 1, '{"deviceId":"b"}'), ("y", 0, 2, "[")],
                                 "topic string, kafka_partition int, kafka_offset long, msg_value string")
    rows = rows.selectExpr("*", "timestamp_seconds(0) as kafka_ts", "cast(null as binary) as msg_key").withColumn(
        "msg_value", F.col("msg_value").cast("binary"))
    rules = {"x": ("first", rule), "y": ("second", rule)}
    found = jobs._decoded_by_topic(rows, rules, ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]).collect()
    assert len(calls) == 1
    assert [(r["source"], r["outcome"], r["deviceId"], r["value"], r["msg_value"]) for r in found] == [
        ("first", "good", "a", 1.5, None), ("second", "good", "b", 0.0, None), ("second", "dead", None, None, b"[")]
