"""Splitting hot keys into arrival-time slices must not change any result.

Each operator runs with a tiny hot-key threshold, so every device (and the whole table for global scans) is cut
into many slices, and is compared with the plain-Python model.
"""

import math

import pytest

import model
from brute import QUAD, same_double
from conftest import data_dir
from meterline.operators import keyed, metrics, sequence
from meterline.plans import reports

HOT = 7


@pytest.fixture(scope="module")
def good():
    return model.good(model.load(data_dir("odd"), "reading_topic"))


@pytest.fixture(scope="module")
def devices(spark):
    return reports.device_readings(spark, data_dir("odd")).cache()


def keyed_rows(df, *cols):
    return {(r["kafka_partition"], r["kafka_offset"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_slices_are_assigned_to_hot_keys_only(spark, devices):
    sliced = sequence.assign_slices(devices, ["deviceId"], hot_rows=HOT)
    per_dev = sliced.groupBy("deviceId").agg({"_slice": "max", "*": "count"}).collect()
    for r in per_dev:
        assert (r["max(_slice)"] >= 0) == (r["count(1)"] > HOT)


def test_running_sum_sliced(devices, good):
    want = model.running_sum(good)
    got = keyed_rows(keyed.running_sum(devices, hot_rows=HOT), "deviceId", "total")
    assert got.keys() == want.keys()
    for k, (dev, total) in want.items():
        assert got[k][0] == dev and math.isclose(got[k][1], total, rel_tol=1e-9, abs_tol=1e-6)


def test_count_windows_sliced(devices, good):
    want = model.count_windows(good)
    got = keyed_rows(keyed.count_windows(devices, hot_rows=HOT), "deviceId", "values", "average")
    assert got.keys() == want.keys()
    for k, (dev, vals, mean) in want.items():
        assert got[k][0] == dev and same_double(got[k][2], mean)


def test_status_changes_sliced(devices, good):
    from meterline.operators import transforms

    want = model.status_alerts(good)
    got = keyed_rows(keyed.status_changes(transforms.classify_by_threshold(devices), hot_rows=HOT),
                     "deviceId", "timestamp", "status", "previous_status")
    assert got == want


def test_route_changes_sliced(spark):
    quad = model.good(model.load(data_dir("odd"), "quad_topic"), QUAD)
    want = sorted(model.route_changes(quad), key=lambda t: (t[0], t[2], t[3]))
    df = reports._quad(spark, data_dir("odd"))
    got = sorted((tuple(r) for r in keyed.route_changes(df, hot_rows=HOT).collect()), key=lambda t: (t[0], t[2], t[3]))
    assert got == want


def test_recent_quantiles_by_device_sliced(devices, good):
    got = {r["deviceId"]: r for r in metrics.recent_quantiles_by_key(devices, last_n=20, parts=3).collect()}
    for dev, rs in model.by_device(good).items():
        want = model.recent_stats([r["value"] for r in rs[-20:]])
        assert got[dev]["n"] == min(20, len(rs))
        assert math.isclose(got[dev]["p50"], want["p50"], rel_tol=1e-12, abs_tol=1e-9)


def test_a_burst_is_cut_by_row_count(spark):
    """Nine tenths of a device's rows arrive within five minutes of a week; no slice holds twice the target."""
    rows = spark.range(5000).selectExpr(
        "'pump' as deviceId", "id as kafka_offset", "0 as kafka_partition", "1.0D as value",
        "timestamp_seconds(1770000000 + if(id < 500, id * 1000, 500000 + (id - 500) div 15)) as kafka_ts")
    sliced = sequence.assign_slices(rows, ["deviceId"], hot_rows=100)
    sizes = [r["count"] for r in sliced.groupBy("_slice").count().collect()]
    assert max(sizes) <= 200 and len(sizes) >= 40
    ordered = [r["_slice"] for r in sliced.orderBy("kafka_ts", "kafka_offset").collect()]
    assert ordered == sorted(ordered)
    totals = [r["total"] for r in keyed.running_sum(rows, hot_rows=100).orderBy("kafka_offset").collect()]
    assert totals == [float(i) for i in range(1, 5001)]


def test_a_persisted_table_is_not_written_again(spark, monkeypatch):
    written, materialize = [], sequence.materialize

    def record(df):
        out = materialize(df)
        written.append(out.count())
        return out

    monkeypatch.setattr(sequence, "materialize", record)
    rows = spark.range(100).selectExpr(
        "if(id < 30, 'busy', concat('d', id)) as deviceId", "id as kafka_offset", "0 as kafka_partition", "1.0D as value",
        "timestamp_seconds(id) as kafka_ts").persist()
    totals = keyed.running_sum(rows, hot_rows=10, stored=True).collect()
    rows.unpersist()
    assert sorted(r["total"] for r in totals) == [1.0] * 71 + [float(i) for i in range(2, 31)]
    assert max(written) == 30  # the rows of the busy device
