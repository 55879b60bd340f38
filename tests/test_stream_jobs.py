"""Each streaming job, run over the odd-row tables, writes exactly what the batch report computes."""

import math
from collections import Counter

import model
from brute import same_double
from conftest import data_dir
from meterline.plans import reports, streams

ODD = "odd"


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_window_job_equals_closed_windows(spark):
    d = data_dir(ODD)
    cols = ["deviceId", "startTime", "endTime", "value"]
    got = {(r["deviceId"], r["startTime"]): r for r in streams.window_job(spark, d).collect()}
    want = {(r["deviceId"], r["startTime"]): r for r in reports.closed_windows_batch(spark, d).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k]["endTime"] == want[k]["endTime"]
        assert all(same_double(a, b) for a, b in zip(got[k]["value"], want[k]["value"]))


def test_enrich_job_equals_enrich_latest(spark):
    d = data_dir(ODD)
    cols = ["kafka_partition", "kafka_offset", "deviceId", "value", "enrichValue"]
    assert bag(streams.enrich_job(spark, d), cols) == bag(reports.enrich_latest(spark, d), cols)


def test_device_state_job_outputs(spark):
    d = data_dir(ODD)
    out = streams.device_state_job(spark, d)
    rows = out.collect()
    by = lambda name: {(r["kafka_partition"], r["kafka_offset"]): r for r in rows if r["output"] == name}
    avg = {(r["kafka_partition"], r["kafka_offset"]): r["average"] for r in reports.count_window_average(spark, d).collect()}
    assert {k: v["number"] for k, v in by("value").items()} == avg
    pairs = {(r["kafka_partition"], r["kafka_offset"]): list(r["values"]) for r in reports.count_window_collect(spark, d).collect()}
    assert {k: list(v["pair"]) for k, v in by("list").items()} == pairs
    totals = {(r["kafka_partition"], r["kafka_offset"]): r["total"] for r in reports.running_sum(spark, d).collect()}
    for name in ("reducing", "aggregating", "map"):
        got = {k: v["number"] for k, v in by(name).items()}
        assert got.keys() == totals.keys()
        assert all(math.isclose(got[k], totals[k], rel_tol=1e-9, abs_tol=1e-6) for k in totals)


def test_change_routing_job_equals_route_changes(spark):
    d = data_dir(ODD)
    cols = ["output", "deviceId", "kafka_partition", "kafka_offset", "value", "valueC", "valueD", "timestamp"]
    assert bag(streams.change_routing_job(spark, d), cols) == bag(reports.route_changes(spark, d), cols)


def test_drop_and_count_and_dead_letter_jobs(spark):
    d = data_dir(ODD)
    cols = ["kafka_partition", "kafka_offset", "deviceId", "value", "timestamp", "extraField"]
    tagged = bag(reports.tag_events(spark, d), cols)
    assert bag(streams.drop_and_count_job(spark, d), cols) == tagged
    dl = streams.dead_letter_job(spark, d)
    split = reports.dead_letter_split(spark, d)
    assert dl.count() == split.count()
    dead_want = bag(split.filter("outcome = 'dead'"), ["kafka_partition", "kafka_offset", "msg_value"])
    dead_got = bag(dl.filter("sink = 'dead_letter'").withColumnRenamed("dead_value", "msg_value"),
                   ["kafka_partition", "kafka_offset", "msg_value"])
    assert dead_got == dead_want


def test_avro_jobs_and_chain(spark):
    d = data_dir(ODD)
    cols = ["kafka_partition", "kafka_offset", "avro_value"]
    assert bag(streams.json_to_avro_job(spark, d), cols) == bag(reports.json_to_avro(spark, d), cols)
    cols = ["kafka_partition", "kafka_offset", "deviceId", "value", "timestamp"]
    assert bag(streams.avro_to_json_job(spark, d), cols) == bag(reports.read_avro_topic(spark, d), cols)
    chain = bag(streams.json_avro_json_chain(spark, d), ["deviceId", "value", "timestamp"])
    want = bag(reports.device_readings(spark, d), ["deviceId", "value", "timestamp"])
    assert chain == want


def test_keyed_output_job(spark):
    d = data_dir(ODD)
    cols = ["kafka_partition", "kafka_offset", "msg_key", "deviceId", "value", "timestamp", "keys"]
    want = bag(reports.write_keyed_topic(spark, d).withColumnRenamed("src_partition", "kafka_partition")
               .withColumnRenamed("src_offset", "kafka_offset"), cols)
    got = streams.keyed_output_job(spark, d)
    assert bag(got, cols) == want
    assert {r["extraField"] for r in got.collect()} == {"ExtraFieldValue"}


def test_observability_job_metrics(spark):
    d = data_dir(ODD)
    got = {r["metric"]: r["value"] for r in streams.observability_job(spark, d).collect()}
    n = reports.readings(spark, d).count()
    assert got["CountOfMessages"] == got["MessagesProcessed"] == n
    for r in reports.recent_quantiles(spark, d).collect():
        assert math.isclose(got["ValueSpread_" + r["statistic"]], r["value"], rel_tol=1e-12, abs_tol=1e-9)
    for r in reports.bucket_histogram(spark, d).collect():
        if r["kind"] == "bucket":
            key = "Histogram_all" if r["bound"] is None else f"Histogram_le_{int(r['bound'])}"
        else:
            key = f"Histogram_q{r['q']}"
        assert math.isclose(got[key], r["value"], rel_tol=1e-12, abs_tol=1e-9), key


def test_storage_jobs(spark):
    d = data_dir(ODD)
    stored = streams.classify_and_store_job(spark, d)
    assert stored.count() == reports.readings(spark, d).count()
    cols = ["index", "kafka_partition", "kafka_offset", "status"]
    assert bag(stored, cols) == bag(reports.write_time_indexed(spark, d), cols)
    docs = streams.topic_storage_job(spark, d)
    assert docs.count() == docs.select("kafka_partition", "kafka_offset").distinct().count()


def test_approx_quantiles_rank_error(spark):
    d = data_dir(ODD)
    got = streams.approx_value_quantiles(spark, d).collect()
    good = [g for g in model.good(model.load(d, "reading_topic")) if g["deviceId"] is not None]
    groups = {}
    for g in good:
        groups.setdefault((g["deviceId"], g["timestamp"] - g["timestamp"] % 3_600_000), []).append(g["value"])
    assert {(r["deviceId"], r["hour_start"]) for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[(r["deviceId"], r["hour_start"])])
        n = len(vals)
        assert r["n"] == n
        for name, q in (("q05", .05), ("q25", .25), ("q50", .5), ("q75", .75), ("q95", .95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name] or (math.isnan(v) and math.isnan(r[name]))]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (name, r)


def test_job_counters_survive_restart(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    from meterline.plans import jobs

    src = spark.read.parquet(os.path.join(data_dir(ODD), "reading_topic.parquet"))
    topic, out, dead, ckpt = (str(tmp_path / n) for n in ("topic", "out", "dead", "ckpt"))
    cut = F.lit("2026-02-08").cast("timestamp")
    for part in (src.filter(F.col("kafka_ts") < cut), src.filter(F.col("kafka_ts") >= cut)):
        part.write.mode("append").parquet(topic)
        jobs.drop_and_count_job(spark, topic, out, ckpt + "-drop")
        jobs.dead_letter_job(spark, topic, out + "-good", dead, ckpt + "-dead")
    bad = sum(1 for r in model.distinct(model.load(data_dir(ODD), "reading_topic"))
              if model.decode(r["msg_value"], model.READING)[0] is not None)
    assert jobs.counter_value(spark, os.path.join(ckpt + "-drop", "metrics"), "FailedMessagesProcessed") == bad
    assert jobs.counter_value(spark, os.path.join(ckpt + "-dead", "metrics"), "un_parsed_events") == bad


def test_start_offsets_for_time(spark):
    import os

    from meterline.sources import topics

    df = spark.read.parquet(os.path.join(data_dir(ODD), "reading_topic.parquet"))
    starts = {r["kafka_partition"]: r["start_offset"] for r in topics.start_offsets_for_time(df, "2026-02-10").collect()}
    replay = topics.replay_topic(df, starts, default="latest")
    assert bag(replay, ["kafka_partition", "kafka_offset"]) == bag(reports.replay_from_time(spark, data_dir(ODD)),
                                                                    ["kafka_partition", "kafka_offset"])


def test_window_job_logs_every_good_reading_and_metrics_go_where_asked(spark, tmp_path):
    from meterline.plans import jobs

    topic = streams._src(data_dir("odd"), "reading_topic")
    audit = str(tmp_path / "audit")
    jobs.window_job(spark, topic, str(tmp_path / "windows"), str(tmp_path / "ckpt"), audit_topic=audit)
    assert spark.read.parquet(audit).count() == reports.masked_log_lines(spark, data_dir("odd")).count()
    jobs.observability_job(spark, topic, str(tmp_path / "metrics"), str(tmp_path / "ckpt2"))
    assert spark.read.parquet(str(tmp_path / "metrics" / "metrics")).count() > 0
