"""Streams cut into many micro-batches, with a stop and restart in the middle, equal the whole-table reports.

The odd-row topics are re-staged as several files split by broker time (arrival order across files), each read
as its own micro-batch. Half of the files are processed, the job stops, the rest are added and the job resumes
from its checkpoint.
"""

import math
import os
import tempfile
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from brute import same_double
from conftest import data_dir
from meterline import session
from meterline.operators import keyed, sequence
from meterline.plans import jobs, reports
from meterline.sources import topics
from meterline.streaming.batch_state import read_output

CUTS = ["2026-02-04", "2026-02-06", "2026-02-08", "2026-02-10", "2026-02-12"]


def stage(spark, name, root):
    """Topic files split at CUTS, returned as (first half, second half) of write steps."""
    src = spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
    bounds = [None] + [F.lit(c).cast("timestamp") for c in CUTS] + [None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("kafka_ts") >= lo)
        if hi is not None:
            cond = cond & (F.col("kafka_ts") < hi)
        parts.append(src.filter(cond).coalesce(1))
    folder = os.path.join(root, name)

    def write(ps):
        for p in ps:
            p.write.mode("append").parquet(folder)

    half = len(parts) // 2
    return folder, (lambda: write(parts[:half])), (lambda: write(parts[half:]))


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="meterline-cuts-")


def payload(df, ddl, coords=True):
    parsed = df.withColumn("_p", F.from_json(F.col("msg_value").cast("string"), ddl))
    return parsed.select("_p.*", "src_partition", "src_offset") if coords else parsed.select("_p.*")


def test_window_job_across_cuts_and_restart(spark, root):
    topic, first, second = stage(spark, "reading_topic", root)
    out, ckpt = os.path.join(root, "windows"), os.path.join(root, "ckpt")
    for step in (first, second):
        step()
        jobs.window_job(spark, topic, out, ckpt, max_files_per_trigger=1)
    got = {(r["deviceId"], r["startTime"]): r["value"] for r in payload(read_output(spark, out),
           "deviceId STRING, startTime BIGINT, endTime BIGINT, value ARRAY<DOUBLE>", coords=False).collect()}
    want = {(r["deviceId"], r["startTime"]): r["value"] for r in reports.closed_windows_batch(spark, data_dir("odd")).collect()}
    assert got.keys() == want.keys()
    assert all(len(got[k]) == len(want[k]) and all(same_double(a, b) for a, b in zip(got[k], want[k])) for k in want)
    assert read_output(spark, out).count() == len(want)


def test_keyed_jobs_across_cuts_and_restart(spark, root):
    readings, r1, r2 = stage(spark, "reading_topic", root)
    updates, u1, u2 = stage(spark, "update_topic", root)
    quad, q1, q2 = stage(spark, "quad_topic", root)
    enriched, ck_e = os.path.join(root, "enriched"), os.path.join(root, "ck_e")
    states = {n: os.path.join(root, "state_" + n) for n in jobs.DEVICE_STATE_OUTPUTS}
    routes = {n: os.path.join(root, "route_" + n) for n in jobs.CHANGE_OUTPUTS}
    for steps in ((r1, u1, q1), (r2, u2, q2)):
        for s in steps:
            s()
        jobs.enrich_job(spark, readings, updates, enriched, ck_e, max_files_per_trigger=1)
        jobs.device_state_job(spark, readings, states, os.path.join(root, "ck_s"), max_files_per_trigger=1)
        jobs.change_routing_job(spark, quad, routes, os.path.join(root, "ck_r"), max_files_per_trigger=1)
    d = data_dir("odd")
    got = Counter((r["src_partition"], r["src_offset"], r["deviceId"], r["enrichValue"])
                  for r in payload(read_output(spark, enriched), "deviceId STRING, value DOUBLE, enrichValue DOUBLE").collect())
    want = Counter((r["kafka_partition"], r["kafka_offset"], r["deviceId"], r["enrichValue"])
                   for r in reports.enrich_latest(spark, d).collect())
    assert got == want
    pairs = Counter((r["src_partition"], r["src_offset"], float(r["msg_value"].decode()))
                    for r in read_output(spark, states["value"]).collect())
    assert pairs == Counter((r["kafka_partition"], r["kafka_offset"], r["average"])
                            for r in reports.count_window_average(spark, d).collect())
    routed = Counter()
    for name, path in routes.items():
        for r in read_output(spark, path).collect():
            routed[(name, r["src_partition"], r["src_offset"])] += 1
    assert routed == Counter((r["output"], r["kafka_partition"], r["kafka_offset"]) for r in reports.route_changes(spark, d).collect())


@pytest.mark.parametrize("hot_rows", [8, 1_000_000])
def test_pairs_and_totals_come_from_one_read(spark, root, monkeypatch, hot_rows):
    monkeypatch.setattr(keyed, "totals_and_groups", partial(keyed.totals_and_groups, hot_rows=hot_rows))
    topic, first, second = stage(spark, "reading_topic", root)
    pairs, totals, ckpt = [os.path.join(root, name) for name in ("pairs", "totals", "ckpt")]
    for step in (first, second):
        step()
        jobs.pairs_and_totals_job(spark, topic, pairs, totals, ckpt, max_files_per_trigger=2)
    assert sum(os.path.isdir(os.path.join(ckpt, name, "offsets")) for name in os.listdir(ckpt)) == 1
    d = data_dir("odd")
    for folder, field, report in ((pairs, "average", reports.count_window_average), (totals, "total", reports.running_sum)):
        got = {(r["src_partition"], r["src_offset"], r["deviceId"]): r[field]
               for r in payload(read_output(spark, folder), f"deviceId STRING, {field} DOUBLE").collect()}
        want = {(r["kafka_partition"], r["kafka_offset"], r["deviceId"]): r[field] for r in report(spark, d).collect()}
        assert read_output(spark, folder).count() == len(want) and got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6) for k in want)


def test_observability_metrics_across_cuts_and_restart(spark, root):
    from meterline.streaming.batch_state import BatchState

    topic, first, second = stage(spark, "reading_topic", root)
    ckpt = os.path.join(root, "ckpt_obs")
    for step in (first, second):
        step()
        jobs.observability_job(spark, topic, os.path.join(root, "metrics"), ckpt, max_files_per_trigger=1)
    got = {r["metric"]: r["value"] for r in BatchState(spark, os.path.join(root, "metrics")).latest("metrics").collect()}
    assert len(os.listdir(os.path.join(root, "metrics", "metrics"))) <= 4  # two versions from each of the two runs
    d = data_dir("odd")
    n = reports.readings(spark, d).count()
    assert got["CountOfMessages"] == got["MessagesProcessed"] == n
    for r in reports.recent_quantiles(spark, d).collect():
        assert math.isclose(got["ValueSpread_" + r["statistic"]], r["value"], rel_tol=1e-12, abs_tol=1e-9)


def test_streams_over_small_topics_keep_few_state_files(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "topic"))
    assert session.for_streams_over(spark, [str(tmp_path / "topic")]).conf.get("spark.sql.shuffle.partitions") == "1"


def test_topics_are_read_in_splits_of_bounded_size(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
        session.configure(spark)
        assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) == session.READ_BYTES
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_larger_topic_is_replayed_in_more_tasks(spark):
    messages = spark.range(0, 400, 1, 40).selectExpr("'t' as topic", "0 as kafka_partition", "id as kafka_offset", "binary(string(id)) as msg_value")
    replayed = topics.replay_topic(messages.unionByName(messages), {0: 100})
    assert replayed.rdd.getNumPartitions() >= 80 and replayed.count() == 300
