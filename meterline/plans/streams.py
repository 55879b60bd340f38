"""Stream-job reports: run a job over the topic tables, then read back what it wrote.

Each function is ``(spark, tables_dir) -> DataFrame``. The job runs as a Structured Streaming query with
``availableNow`` into a fresh folder under ``spark.checkpoint.dir``; the returned rows are its output topics
decoded again, which is what a downstream consumer would see.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import session
from meterline.functions import avro_wire as av
from meterline.functions import wire_json as wj
from meterline.operators import store
from meterline.plans import jobs, repairs, reports
from meterline.sources import topics
from meterline.streaming.batch_state import BatchState, read_output

READINGS, UPDATES, KEYED, QUAD, AVRO, REGISTRY = (
    "reading_topic", "update_topic", "keyed_topic", "quad_topic", "avro_topic", "schema_registry")


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    session.configure(spark)
    root = session.scratch_dir(spark, name)
    return root, os.path.join(root, "checkpoint")


def _spread(spark: SparkSession, tables_dir: str, *names: str) -> int | None:
    """Over how many tasks to spread the decoding of topic tables.

    A small table is one file, read as a single split, and is spread over the cluster's cores. Tables with as many splits as
    cores are decoded where they are read, so that their payloads are not shuffled.
    """
    cores = spark.sparkContext.defaultParallelism
    splits = spark.read.parquet(*[_src(tables_dir, name) for name in names]).rdd.getNumPartitions()
    return cores if splits < cores else None


def _src(tables_dir: str, name: str) -> str:
    return topics.table_path(tables_dir, name)


def _payload(df: DataFrame, ddl: str) -> DataFrame:
    return df.withColumn("_p", F.from_json(F.col("msg_value").cast("string"), ddl))


def window_job(spark, tables_dir):
    root, ckpt = _paths(spark, "window_job")
    out = os.path.join(root, "windows")
    jobs.window_job(spark, _src(tables_dir, READINGS), out, ckpt, audit_topic=os.path.join(root, "audit"),
                    spread_partitions=_spread(spark, tables_dir, READINGS))
    p = _payload(read_output(spark, out), "deviceId STRING, startTime BIGINT, endTime BIGINT, value ARRAY<DOUBLE>")
    return p.select("_p.deviceId", "_p.startTime", "_p.endTime", "_p.value")


def closed_windows_stream(spark, tables_dir):
    """Windows closed by a zero-delay watermark, emitted once each, from the reading topic read as a stream."""
    return window_job(spark, tables_dir)


def enrich_job(spark, tables_dir):
    root, ckpt = _paths(spark, "enrich_job")
    out = os.path.join(root, "enriched")
    jobs.enrich_job(spark, _src(tables_dir, READINGS), _src(tables_dir, UPDATES), out, ckpt,
                    spread_partitions=_spread(spark, tables_dir, READINGS))
    p = _payload(read_output(spark, out), "deviceId STRING, value DOUBLE, enrichValue DOUBLE")
    return p.select(F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset"),
                    "_p.deviceId", "_p.value", "_p.enrichValue")


def device_state_job(spark, tables_dir):
    root, ckpt = _paths(spark, "device_state_job")
    outs = {name: os.path.join(root, name) for name in jobs.DEVICE_STATE_OUTPUTS}
    jobs.device_state_job(spark, _src(tables_dir, READINGS), outs, ckpt, spread_partitions=_spread(spark, tables_dir, READINGS))
    frames = []
    for name, path in outs.items():
        df = read_output(spark, path)
        text = F.col("msg_value").cast("string")
        number = F.when(F.lit(name != "list"), text.cast("double"))
        pair = F.when(F.lit(name == "list"), F.from_json(text, "ARRAY<DOUBLE>"))
        frames.append(df.select(F.col("topic").alias("output"), "deviceId",
                                F.col("src_partition").alias("kafka_partition"),
                                F.col("src_offset").alias("kafka_offset"), number.alias("number"), pair.alias("pair")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def change_routing_job(spark, tables_dir):
    root, ckpt = _paths(spark, "change_routing_job")
    outs = {name: os.path.join(root, name) for name in jobs.CHANGE_OUTPUTS}
    jobs.change_routing_job(spark, _src(tables_dir, QUAD), outs, ckpt, spread_partitions=_spread(spark, tables_dir, QUAD))
    frames = []
    for name, path in outs.items():
        p = _payload(read_output(spark, path),
                     "deviceId STRING, value DOUBLE, valueC DOUBLE, valueD DOUBLE, timestamp BIGINT")
        frames.append(p.select(F.col("topic").alias("output"), "_p.deviceId",
                               F.col("src_partition").alias("kafka_partition"),
                               F.col("src_offset").alias("kafka_offset"), "_p.value", "_p.valueC", "_p.valueD",
                               "_p.timestamp"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def classify_and_store_job(spark, tables_dir):
    root, ckpt = _paths(spark, "classify_and_store_job")
    stored = os.path.join(root, "store")
    jobs.classify_and_store_job(spark, _src(tables_dir, READINGS), stored, ckpt, spread_partitions=_spread(spark, tables_dir, READINGS))
    return spark.read.parquet(stored).select("index", "kafka_partition", "kafka_offset", "deviceId", "value",
                                             "timestamp", "status")


def drop_and_count_job(spark, tables_dir):
    root, ckpt = _paths(spark, "drop_and_count_job")
    out = os.path.join(root, "output")
    jobs.drop_and_count_job(spark, _src(tables_dir, READINGS), out, ckpt, spread_partitions=_spread(spark, tables_dir, READINGS))
    p = _payload(read_output(spark, out), "deviceId STRING, value DOUBLE, timestamp BIGINT, extraField STRING")
    return p.select(F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset"),
                    "_p.deviceId", "_p.value", "_p.timestamp", "_p.extraField")


def dead_letter_job(spark, tables_dir):
    root, ckpt = _paths(spark, "dead_letter_job")
    out, dead = os.path.join(root, "output"), os.path.join(root, "dead_letter")
    jobs.dead_letter_job(spark, _src(tables_dir, READINGS), out, dead, ckpt, spread_partitions=_spread(spark, tables_dir, READINGS))
    p = _payload(read_output(spark, out), "deviceId STRING, value DOUBLE, timestamp BIGINT, extraField STRING")
    good = p.select(F.lit("output").alias("sink"), F.col("src_partition").alias("kafka_partition"),
                    F.col("src_offset").alias("kafka_offset"), "_p.deviceId", "_p.value", "_p.timestamp",
                    "_p.extraField", F.lit(None).cast("binary").alias("dead_value"))
    d = read_output(spark, dead).select(
        F.lit("dead_letter").alias("sink"), F.col("src_partition").alias("kafka_partition"),
        F.col("src_offset").alias("kafka_offset"), F.lit(None).cast("string").alias("deviceId"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("bigint").alias("timestamp"),
        F.lit(None).cast("string").alias("extraField"), F.col("msg_value").alias("dead_value"))
    return good.unionByName(d)


def json_to_avro_job(spark, tables_dir):
    root, ckpt = _paths(spark, "json_to_avro_job")
    out, side = os.path.join(root, "avro"), os.path.join(root, "unencodable")
    jobs.json_to_avro_job(spark, _src(tables_dir, READINGS), _src(tables_dir, REGISTRY), out, side, ckpt,
                          spread_partitions=_spread(spark, tables_dir, READINGS))
    return read_output(spark, out).select(F.col("src_partition").alias("kafka_partition"),
                                          F.col("src_offset").alias("kafka_offset"),
                                          F.col("msg_value").alias("avro_value"))


def avro_to_json_job(spark, tables_dir):
    root, ckpt = _paths(spark, "avro_to_json_job")
    out = os.path.join(root, "json")
    jobs.avro_to_json_job(spark, _src(tables_dir, AVRO), _src(tables_dir, REGISTRY), out, ckpt,
                          spread_partitions=_spread(spark, tables_dir, AVRO))
    p = _payload(read_output(spark, out), "deviceId STRING, value DOUBLE, timestamp BIGINT")
    return p.select(F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset"),
                    "_p.deviceId", "_p.value", "_p.timestamp")


def json_avro_json_chain(spark, tables_dir):
    """JSON readings to Avro on a kept middle topic, then back to JSON, each job with its own checkpoint."""
    root, _ = _paths(spark, "json_avro_json_chain")
    middle, side, final = (os.path.join(root, n) for n in ("middle", "unencodable", "final"))
    staged = os.path.join(root, "middle_topic")

    def publish_middle():
        # The broker's part: the written messages become a topic with coordinates and broker time.
        topics.write_topic(spark.read.parquet(middle).select(
            F.lit("middle").alias("topic"), F.col("src_partition").alias("kafka_partition"),
            F.col("src_offset").alias("kafka_offset"), F.current_timestamp().alias("kafka_ts"), "msg_key",
            "msg_value", F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers")), staged,
            mode="overwrite")

    jobs.chain_jobs([
        lambda: jobs.json_to_avro_job(spark, _src(tables_dir, READINGS), _src(tables_dir, REGISTRY), middle, side,
                                      os.path.join(root, "checkpoint-encode")),
        publish_middle,
        lambda: jobs.avro_to_json_job(spark, staged, _src(tables_dir, REGISTRY), final,
                                      os.path.join(root, "checkpoint-decode")),
    ])
    p = _payload(read_output(spark, final), "deviceId STRING, value DOUBLE, timestamp BIGINT")
    return p.select("_p.deviceId", "_p.value", "_p.timestamp")


def keyed_output_job(spark, tables_dir):
    root, ckpt = _paths(spark, "keyed_output_job")
    out, side = os.path.join(root, "keyed"), os.path.join(root, "unkeyed")
    jobs.keyed_output_job(spark, _src(tables_dir, KEYED), out, side, ckpt, spread_partitions=_spread(spark, tables_dir, KEYED))
    p = _payload(read_output(spark, out),
                 "deviceId STRING, value DOUBLE, timestamp BIGINT, keys STRING, extraField STRING")
    return p.select(F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset"),
                    "msg_key", "_p.deviceId", "_p.value", "_p.timestamp", "_p.keys", "_p.extraField")


def observability_job(spark, tables_dir):
    root, ckpt = _paths(spark, "observability_job")
    jobs.observability_job(spark, _src(tables_dir, READINGS), os.path.join(root, "metrics"), ckpt,
                           spread_partitions=_spread(spark, tables_dir, READINGS))
    return BatchState(spark, os.path.join(root, "metrics")).latest("metrics")


def topic_storage_job(spark, tables_dir):
    root, ckpt = _paths(spark, "topic_storage_job")
    stored = os.path.join(root, "store")
    jobs.topic_storage_job(spark, _src(tables_dir, READINGS), stored, os.path.join(root, "rejected"), ckpt,
                           spread_partitions=_spread(spark, tables_dir, READINGS))
    return spark.read.parquet(stored).select("index", "topic", "kafka_partition", "kafka_offset", "kafka_ts",
                                             "document")


def approx_value_quantiles(spark, tables_dir):
    root, ckpt = _paths(spark, "approx_value_quantiles")
    mdir = os.path.join(root, "metrics")
    jobs.approx_quantiles_job(spark, _src(tables_dir, READINGS), mdir, ckpt, spread_partitions=_spread(spark, tables_dir, READINGS))
    return BatchState(spark, mdir).latest("approx_quantiles")


def dedupe_horizon(spark, tables_dir):
    """First deliveries of messages and expired deliveries of a consumer's log, within ten minutes of broker time."""
    root, ckpt = _paths(spark, "dedupe_horizon")
    outs = [os.path.join(root, name) for name in ("messages", "expired")]
    jobs.first_deliveries_job(spark, _src(tables_dir, "delivery_log"), *outs, ckpt, horizon_seconds=600.0)
    return spark.read.parquet(*[os.path.join(out, "batch_id=*") for out in outs]).select(
        "delivery_id", "outcome", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_value")


def _subscription(spark, tables_dir, names) -> DataFrame:
    """Several topics as one stream with the columns of Spark's Kafka source."""
    streams = [topics.read_topic(spark, _src(tables_dir, name), stream=True).select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "topic", F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"), F.col("kafka_ts").alias("timestamp"), "headers") for name in names]
    both = streams[0]
    for stream in streams[1:]:
        both = both.unionByName(stream)
    spread = _spread(spark, tables_dir, *names)
    return both.repartition(spread) if spread else both


def multi_topic_ingest_job(spark, tables_dir):
    """Readings of four topics, each decoded by its own rule, from one subscription."""
    root, ckpt = _paths(spark, "multi_topic_ingest_job")
    out = os.path.join(root, "readings")
    reading = jobs.json_rule()
    rules = {READINGS: reading, UPDATES: reading, KEYED: jobs.json_rule(wj.KEYED_FIELDS),
             AVRO: jobs.avro_rule(av.read_registry(spark.read.parquet(_src(tables_dir, REGISTRY))))}
    names = {name: spark.read.parquet(_src(tables_dir, name)).select("topic").first() for name in rules}
    by_topic = {names[name]["topic"]: (name, rule) for name, rule in rules.items() if names[name]}
    jobs.multi_topic_ingest_job(spark, _subscription(spark, tables_dir, rules), by_topic, out, os.path.join(root, "dead"), ckpt)
    return read_output(spark, out).select("source", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "outcome",
                                          "deviceId", "value", "timestamp", "keys")


def window_repair_job(spark, tables_dir):
    """Windows that lacked late readings, recomputed and merged into those that the window job published."""
    published = window_job(spark, tables_dir)
    table = session.scratch_dir(spark, "published_windows")
    store.upsert(spark, table, published)
    repaired = repairs.seq.materialize(repairs.repaired_windows(reports.device_readings(spark, tables_dir)))
    repairs.merge_windows(spark, table, repaired)
    return repaired


def dead_letter_recovery_job(spark, tables_dir):
    """Dead letters of the dead-letter job, decoded again by a rule that passes over unknown fields."""
    root, ckpt = _paths(spark, "dead_letter_recovery_job")
    out, dead, rest = (os.path.join(root, name) for name in ("output", "dead_letter", "remaining"))
    jobs.dead_letter_job(spark, _src(tables_dir, READINGS), out, dead, ckpt, spread_partitions=_spread(spark, tables_dir, READINGS))
    return repairs.recover_dead_letters(spark, dead, out, rest)


def silent_device_job(spark, tables_dir):
    """Silences of more than six hours: since when, the last value, and when the device came back."""
    root, ckpt = _paths(spark, "silent_device_job")
    alerts, returns = os.path.join(root, "alerts"), os.path.join(root, "returns")
    jobs.silent_device_job(spark, _src(tables_dir, READINGS), alerts, returns, ckpt, spread_partitions=_spread(spark, tables_dir, READINGS))
    return silences(spark, alerts, returns)


def silences(spark: SparkSession, alert_topic: str, return_topic: str) -> DataFrame:
    """Each alert of the silent-device job with the return that ended it, if there is one."""
    source = ["src_partition", "src_offset"]
    alert = _payload(read_output(spark, alert_topic), "deviceId STRING, silent_since BIGINT, last_value DOUBLE")
    back = _payload(read_output(spark, return_topic), "back_at BIGINT").select(*source, F.timestamp_micros("_p.back_at").alias("back_at"))
    return alert.join(back, source, "left").select("_p.deviceId", F.timestamp_micros("_p.silent_since").alias("silent_since"),
                                                   "_p.last_value", "back_at")


def rekey_topic_job(spark, tables_dir):
    """The reading topic rewritten to eight partitions, each device's messages in one of them."""
    root, ckpt = _paths(spark, "rekey_topic_job")
    out = os.path.join(root, "keyed")
    jobs.rekey_topic_job(spark, _src(tables_dir, READINGS), out, os.path.join(root, "unkeyed"), ckpt, spread_partitions=_spread(spark, tables_dir, READINGS))
    return read_output(spark, out).select(
        F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset"),
        F.col("kafka_partition").alias("new_partition"), F.col("kafka_offset").alias("new_offset"), "msg_key", "msg_value")


def setting_history_job(spark, tables_dir):
    """Periods of each device's settings over the four-value topic."""
    root, ckpt = _paths(spark, "setting_history_job")
    history = os.path.join(root, "history")
    jobs.setting_history_job(spark, _src(tables_dir, QUAD), history, ckpt, spread_partitions=_spread(spark, tables_dir, QUAD))
    return jobs.setting_history(spark, history)


def state_handover_job(spark, tables_dir):
    """Totals and pairs from 9 February 2026 on, continued from a state built out of all earlier readings."""
    root, ckpt = _paths(spark, "state_handover_job")
    out = os.path.join(root, "state")
    jobs.state_handover_job(spark, _src(tables_dir, READINGS), out, ckpt, cutover=datetime(2026, 2, 9, tzinfo=timezone.utc),
                            spread_partitions=_spread(spark, tables_dir, READINGS))
    p = _payload(read_output(spark, out), "deviceId STRING, total DOUBLE, pair ARRAY<DOUBLE>")
    return p.select("_p.deviceId", F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset"),
                    "_p.total", "_p.pair")


def avro_dead_letter_job(spark, tables_dir):
    """Avro readings as JSON, and the messages that could not be decoded, with their own bytes."""
    root, ckpt = _paths(spark, "avro_dead_letter_job")
    out, dead = os.path.join(root, "output"), os.path.join(root, "dead_letter")
    jobs.avro_to_json_job(spark, _src(tables_dir, AVRO), _src(tables_dir, REGISTRY), out, ckpt, dead_letter_topic=dead,
                          counter="un_parsed_events", spread_partitions=_spread(spark, tables_dir, AVRO))
    source = [F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset")]
    good = _payload(read_output(spark, out), "deviceId STRING, value DOUBLE, timestamp BIGINT").select(
        F.lit("output").alias("sink"), *source, "_p.deviceId", "_p.value", "_p.timestamp")
    letters = read_output(spark, dead).select(F.lit("dead_letter").alias("sink"), *source, F.col("msg_key").alias("dead_key"),
                                              F.col("msg_value").alias("dead_value"))
    return good.unionByName(letters, allowMissingColumns=True)


def calibrated_hourly_job(spark, tables_dir):
    """Hourly means per device before and after calibration, from the enriched readings on a kept middle topic."""
    root, _ = _paths(spark, "calibrated_hourly_job")
    enriched, sums = os.path.join(root, "enriched"), os.path.join(root, "hourly_sums")
    jobs.chain_jobs([
        lambda: jobs.enrich_job(spark, _src(tables_dir, READINGS), _src(tables_dir, UPDATES), enriched,
                                os.path.join(root, "checkpoint-enrich"), keep=["timestamp"], spread_partitions=_spread(spark, tables_dir, READINGS)),
        lambda: jobs.calibrated_hours_job(spark, topics.follow_output(spark, enriched), sums,
                                          os.path.join(root, "checkpoint-hours")),
    ])
    return jobs.calibrated_hours(spark, sums)


def enrichment_correction_job(spark, tables_dir):
    """Published enriched readings whose calibration arrived late, corrected and merged into the published ones."""
    table = session.scratch_dir(spark, "published_enrichments")
    store.upsert(spark, table, enrich_job(spark, tables_dir))
    corrections = repairs.seq.materialize(repairs.enrichment_corrections(
        reports.readings(spark, tables_dir), reports.readings(spark, tables_dir, UPDATES), store.read_table(spark, table)))
    repairs.merge_corrections(spark, table, corrections)
    return corrections
