"""What reports write beside the rows they return, read back from their output folders."""

import json
from collections import Counter

import pytest

import model
from brute import KEYED, QUAD, avro_message
from conftest import data_dir
from meterline.plans import reports

ODD = data_dir("odd")


def at(r, prefix="kafka"):
    return r[f"{prefix}_partition"], r[f"{prefix}_offset"]


@pytest.fixture(scope="module")
def raw():
    messages = model.distinct(model.load(ODD, "reading_topic"))
    good = {at(r): r for r in model.good(messages)}
    return good, {at(m): m for m in messages if at(m) not in good}


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path / "outputs")


def test_dropped_messages_are_counted(spark, raw, out):
    good, bad = raw
    assert reports.drop_malformed(spark, ODD, out).count() == spark.read.parquet(f"{out}/readings").count() == len(good)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/metrics").collect()] == [("FailedMessagesProcessed", len(bad))]


def test_dead_letters_have_their_own_output(spark, raw, out):
    good, bad = raw
    reports.dead_letter_split(spark, ODD, out)
    letters = spark.read.parquet(f"{out}/messages/outcome=dead").collect()
    assert len(letters) == len(bad) and all((r["msg_key"], r["msg_value"]) == (bad[at(r)]["msg_key"], bad[at(r)]["msg_value"]) for r in letters)
    assert Counter(map(at, spark.read.parquet(f"{out}/messages/outcome=good").collect())) == Counter(good.keys())
    assert [tuple(r) for r in spark.read.parquet(f"{out}/metrics").collect()] == [("un_parsed_events", len(bad))]


def test_dead_avro_letters_have_their_own_output(spark, out):
    writers = {r["schema_id"]: reports.av.writer_fields(r["schema_text"]) for r in model.load(ODD, "schema_registry")}
    dead = {at(m): m["msg_value"] for m in model.distinct(model.load(ODD, "avro_topic")) if avro_message(m["msg_value"], writers)[0] != "good"}
    reports.avro_dead_letter_split(spark, ODD, out)
    letters = spark.read.parquet(f"{out}/outcome=dead").collect()
    assert len(letters) == len(dead) and {at(r): r["msg_value"] for r in letters} == dead


def test_audit_log_holds_every_line(spark, raw, out):
    lines = reports.masked_log_lines(spark, ODD, out).count()
    assert spark.read.parquet(out).count() == lines == len(raw[0])


def test_readings_without_a_key_go_aside(spark, out):
    reports.write_keyed_topic(spark, ODD, out)
    want = {True: Counter(), False: Counter()}
    for r in model.good(model.load(ODD, "keyed_topic"), KEYED):
        want[r["keys"] is None][at(r)] += 1
    for topic, unkeyed in (("keyed", False), ("unkeyed", True)):
        rows = spark.read.parquet(f"{out}/topic={topic}").collect()
        assert want[unkeyed] and Counter(at(r, "src") for r in rows) == want[unkeyed]
        assert all((r["msg_key"] is None) == unkeyed and json.loads(r["msg_value"]).keys() == KEYED.keys() for r in rows)


def test_each_group_of_changes_has_its_own_topic_and_fields(spark, out):
    reports.route_changes(spark, ODD, out)
    want = Counter(r[0] for r in model.route_changes(model.good(model.load(ODD, "quad_topic"), QUAD)))
    for topic, values in (("a", ["value"]), ("b", ["value"]), ("cd", ["valueC", "valueD"])):
        rows = spark.read.parquet(f"{out}/topic={topic}").collect()
        assert len(rows) == want[topic] > 0
        assert all(list(json.loads(r["msg_value"])) == ["deviceId", *values, "timestamp"] for r in rows)


def test_readings_that_avro_cannot_hold_go_aside(spark, raw, out):
    encoded = reports.json_to_avro(spark, ODD, out).count()
    aside = spark.read.parquet(f"{out}/unencodable").collect()
    assert Counter(map(at, aside)) == Counter(k for k, r in raw[0].items() if r["deviceId"] is None)
    assert aside and encoded + len(aside) == len(raw[0])
