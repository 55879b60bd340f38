"""Chained, corrected and dead-letter jobs over calibrations and Avro readings, against plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import model
from brute import avro_message, same_double
from conftest import data_dir
from meterline.plans import jobs, reports, streams
from meterline.sources import topics


@pytest.fixture(scope="module")
def both():
    return [model.good(model.load(data_dir("odd"), name)) for name in ("reading_topic", "update_topic")]


def at(r):
    return r["kafka_partition"], r["kafka_offset"]


def test_hourly_means_before_and_after_calibration(spark, both):
    enriched, _ = model.enrich(*both)
    hours = defaultdict(list)
    for r in both[0]:
        if at(r) in enriched:
            device, value, update = enriched[at(r)]
            hours[device, r["timestamp"] // 3_600_000 * 3_600_000].append((value, value + update))
    got = streams.calibrated_hourly_job(spark, data_dir("odd")).collect()
    assert len(got) == len(hours) and any(hour < 0 for _, hour in hours)
    for r in got:
        values = hours[r["deviceId"], r["hour_start"]]
        assert r["readings"] == len(values)
        for mean, column in zip((r["mean_value"], r["mean_calibrated"]), zip(*values)):
            assert mean == pytest.approx(sum(column) / len(column), rel=1e-9, abs=1e-9)


def test_hourly_sums_count_a_rewritten_batch_once(spark, tmp_path):
    enriched, sums, ckpt = (str(tmp_path / n) for n in ("enriched", "sums", "ckpt"))
    # Made-up readings: the second file repeats one of the first and adds a later one of the same hour.
    for batch, offsets in enumerate(([1, 2], [2, 3])):
        spark.createDataFrame([("pump", 10.0 * o, 1.0, 5 - o, 0, o) for o in offsets],
                              "deviceId string, value double, enrichValue double, timestamp long, kafka_partition int, kafka_offset long"
                              ).select(*jobs.json_message("output", "deviceId", "value", "enrichValue", "timestamp")).write.parquet(
            f"{enriched}/batch_id={batch}")
        jobs.calibrated_hours_job(spark, topics.follow_output(spark, enriched), sums, ckpt)
    assert [tuple(r) for r in jobs.calibrated_hours(spark, sums).collect()] == [("pump", 0, 3, 20.0, 21.0)]


def corrections(readings, updates, published):
    out = {}
    by_device = model.by_device(updates)
    for r in readings:
        valid = [u for u in by_device[r["deviceId"]] if u["timestamp"] <= r["timestamp"]] if r["deviceId"] is not None else []
        if valid:
            value = max(valid, key=lambda u: (u["timestamp"], model.arrival(u)))["value"]
            before = published.get(at(r), (None, None, None))[2]
            if before is None or before != value:
                out[at(r)] = (r["deviceId"], r["value"], before, value)
    return out


def test_correction_job_equals_the_batch_form(spark, both):
    got = {at(r): (r["deviceId"], r["value"], r["published"], r["corrected"])
           for r in streams.enrichment_correction_job(spark, data_dir("odd")).collect()}
    assert got == corrections(*both, model.enrich(*both)[0])


def test_avro_dead_letters_keep_their_bytes(spark):
    writers = {r["schema_id"]: reports.av.writer_fields(r["schema_text"]) for r in model.load(data_dir("odd"), "schema_registry")}
    messages = model.distinct(model.load(data_dir("odd"), "avro_topic"))
    rows = streams.avro_dead_letter_job(spark, data_dir("odd")).collect()
    got = {at(r): r for r in rows}
    assert len(rows) == len(got) == len(messages)
    for m in messages:
        outcome, _, record = avro_message(m["msg_value"], writers)
        r = got[at(m)]
        if outcome == "good":
            assert r["sink"] == "output" and r["dead_key"] is None and r["dead_value"] is None
            assert (r["deviceId"], r["timestamp"]) == (record["deviceId"], record["timestamp"]) and same_double(r["value"], record["value"])
        else:
            assert r["sink"] == "dead_letter" and r["deviceId"] is None
            assert (r["dead_key"], r["dead_value"]) == (m["msg_key"], m["msg_value"])


def test_dead_avro_messages_are_counted_once_over_a_restart(spark, tmp_path):
    topic, out, dead, ckpt, counters = (str(tmp_path / n) for n in ("topic", "out", "dead", "ckpt", "counters"))
    d = data_dir("odd")
    source = spark.read.parquet(os.path.join(d, "avro_topic.parquet"))
    for part in (F.col("kafka_ts") < "2026-02-07", F.lit(True)):
        source.filter(part).write.mode("append").parquet(topic)
        jobs.avro_to_json_job(spark, topic, os.path.join(d, "schema_registry.parquet"), out, ckpt, dead_letter_topic=dead,
                              counter="un_parsed_events", metrics_dir=counters)
    letters = spark.read.parquet(dead)
    assert letters.count() == letters.select("src_partition", "src_offset").distinct().count() == jobs.counter_value(
        spark, counters, "un_parsed_events") > 0
    assert letters.count() + spark.read.parquet(out).count() == len(model.distinct(model.load(d, "avro_topic")))
