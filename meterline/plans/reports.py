"""Batch reports over the topic tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables named after their topics (``reading_topic.parquet`` ...). Every
report reads whole tables; filters and projections are declared so Catalyst pushes them into the scans.

Reports that also write something take ``outputs``, a new folder for it (by default one below ``spark.checkpoint.dir``).
Outputs that differ by the value of a column are its partition folders, such as ``outcome=dead``, written in one pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import session
from meterline.functions import avro_wire as av
from meterline.functions import wire_json as wj
from meterline.operators import enrich, keyed, metrics, store, transcode, transforms, validation, windows
from meterline.operators import sequence as seq
from meterline.sources import topics

READINGS = "reading_topic"
UPDATES = "update_topic"
KEYED = "keyed_topic"
QUAD = "quad_topic"
AVRO = "avro_topic"
PROBES = "probe_topic"
REGISTRY = "schema_registry"
OUTPUT_SCHEMA_ID = 4
REPLAY_INSTANT = "2026-02-10 00:00:00"


def _topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    return topics.read_topic(spark, topics.table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str, name: str = READINGS, fields=wj.READING_FIELDS,
             distinct: bool = True) -> DataFrame:
    """Good readings of a JSON topic with their coordinates, re-delivered copies removed unless ``distinct`` is off."""
    return validation.good_readings(_topic(spark, tables_dir, name), fields, distinct=distinct)


def device_readings(spark: SparkSession, tables_dir: str, name: str = READINGS, fields=wj.READING_FIELDS,
                    distinct: bool = True) -> DataFrame:
    return readings(spark, tables_dir, name, fields, distinct).filter(F.col("deviceId").isNotNull())


def _write_split(rows: DataFrame, by: str, outputs: str) -> DataFrame:
    """Write rows to one output per value of ``by`` and return them read back."""
    rows.write.partitionBy(by).parquet(outputs)
    return rows.sparkSession.read.schema(rows.schema).parquet(outputs).select(rows.columns)


def _save_count(spark: SparkSession, outputs: str, metric: str, value: int) -> None:
    spark.createDataFrame([(metric, value)], "metric string, value bigint").write.parquet(os.path.join(outputs, "metrics"))


# --- ingestion -------------------------------------------------------------------------------------------


def read_json_topic(spark, tables_dir):
    return readings(spark, tables_dir)


def drop_malformed(spark, tables_dir, outputs=None):
    """Good readings, written to ``readings``; ``metrics`` holds the number of dropped messages."""
    metric = "FailedMessagesProcessed"
    good, dropped = validation.drop_malformed(_topic(spark, tables_dir, READINGS), metric=metric)
    outputs = outputs or session.scratch_dir(spark, "drop_malformed")
    path = os.path.join(outputs, "readings")
    good.write.parquet(path)
    _save_count(spark, outputs, metric, dropped.get[metric])
    return spark.read.parquet(path)


def dead_letter_split(spark, tables_dir, outputs=None):
    """Good readings and dead letters, each in an output of its own below ``messages``; ``metrics`` counts dead letters."""
    rows = validation.dead_letter_split(_topic(spark, tables_dir, READINGS))
    outputs = outputs or session.scratch_dir(spark, "dead_letter_split")
    written = _write_split(rows, "outcome", os.path.join(outputs, "messages"))
    _save_count(spark, outputs, "un_parsed_events", written.filter("outcome = 'dead'").count())
    return written


def rejected_messages_by_partition(spark, tables_dir):
    return validation.rejected_by_partition(_topic(spark, tables_dir, READINGS))


def unknown_field_report(spark, tables_dir):
    return validation.unknown_fields(_topic(spark, tables_dir, READINGS))


def redelivered_records(spark, tables_dir):
    return validation.redelivered(_topic(spark, tables_dir, READINGS))


def replay_topic(spark, tables_dir):
    """Replay with the lowest partition starting at its lower median distinct offset, the rest at earliest."""
    df = _topic(spark, tables_dir, READINGS)
    low = df.agg(F.min("kafka_partition")).first()[0]
    start = (df.filter(F.col("kafka_partition") == low).select("kafka_offset").distinct()
             .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY kafka_offset)")).first()[0])
    return topics.replay_topic(df, {int(low): int(start)}, default="earliest")


def replay_from_time(spark, tables_dir):
    return topics.replay_from_time(_topic(spark, tables_dir, READINGS), REPLAY_INSTANT)


# --- projections ----------------------------------------------------------------------------------------


def tag_events(spark, tables_dir):
    r = readings(spark, tables_dir)
    return transforms.tag_events(r, extraField="ExtraFieldValue").select(
        "kafka_partition", "kafka_offset", "deviceId", "value", "timestamp", "extraField")


def classify_by_threshold(spark, tables_dir):
    r = readings(spark, tables_dir)
    return transforms.classify_by_threshold(r).select(
        "kafka_partition", "kafka_offset", "deviceId", "value", "timestamp", "status")


def masked_log_lines(spark, tables_dir, outputs=None):
    """Audit lines of the good readings with hidden values, as the audit log at ``outputs`` holds them."""
    outputs = outputs or session.scratch_dir(spark, "audit_log")
    transforms.masked_log_lines(readings(spark, tables_dir)).write.parquet(outputs)
    return spark.read.parquet(outputs)


def with_event_time(spark, tables_dir):
    r = readings(spark, tables_dir)
    return transforms.with_event_time(r).select("kafka_partition", "kafka_offset", "timestamp", "event_time")


def write_json_topic(spark, tables_dir):
    """JSON messages of the good readings with null keys, written to a topic and read back."""
    r = readings(spark, tables_dir)
    msgs = r.select(F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset"),
                    F.lit(None).cast("binary").alias("msg_key"),
                    wj.encode_object("deviceId", "value", "timestamp").alias("payload"))
    path = session.scratch_dir(spark, "write_json_topic")
    msgs.write.parquet(path)
    return spark.read.parquet(path)


def write_keyed_topic(spark, tables_dir, outputs=None):
    """Messages keyed by production line, read back from topic ``keyed``; readings without a line go to ``unkeyed``."""
    fields = [name for name, _ in wj.KEYED_FIELDS]
    messages = topics.json_messages(readings(spark, tables_dir, KEYED, wj.KEYED_FIELDS), fields, key=F.encode("keys", "UTF-8"))
    messages = messages.withColumn("topic", F.when(F.col("msg_key").isNull(), "unkeyed").otherwise("keyed"))
    written = _write_split(messages, "topic", outputs or session.scratch_dir(spark, "write_keyed_topic"))
    payload = F.from_json(F.col("msg_value").cast("string"), "deviceId STRING, value DOUBLE, timestamp BIGINT, keys STRING")
    return written.filter("topic = 'keyed'").withColumn("_p", payload).select("src_partition", "src_offset", "msg_key", "_p.*")


# --- windows ---------------------------------------------------------------------------------------------


def tumbling_collect(spark, tables_dir):
    """Every value of each device and five minutes; copies collapse while the values are collected."""
    return windows.tumbling_collect(device_readings(spark, tables_dir, distinct=False), size_ms=windows.FIVE_MINUTES_MS)


def tumbling_collect_daily(spark, tables_dir):
    """Every value of each device and day; copies collapse while the values are collected."""
    return windows.tumbling_collect(device_readings(spark, tables_dir, distinct=False), size_ms=windows.ONE_DAY_MS)


def device_window_summary(spark, tables_dir):
    return windows.window_summary(device_readings(spark, tables_dir))


def line_window_collect(spark, tables_dir):
    """Values per production line and five-minute window, with the number of distinct devices."""
    r = readings(spark, tables_dir, KEYED, wj.KEYED_FIELDS, distinct=False).filter(F.col("keys").isNotNull())
    start = windows.window_start(F.col("timestamp"), windows.FIVE_MINUTES_MS)
    entry = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic", F.col("value").alias("_v"),
                     F.col("deviceId").alias("_d"))
    agg = r.groupBy("keys", start.alias("startTime")).agg(F.collect_set(entry).alias("_e"))
    e = F.array_sort(F.col("_e"))
    devices = F.size(F.array_distinct(F.filter(F.transform(e, lambda x: x["_d"]), lambda d: d.isNotNull())))
    return agg.select("keys", "startTime", (F.col("startTime") + windows.FIVE_MINUTES_MS).alias("endTime"),
                      devices.cast("bigint").alias("devices"), F.transform(e, lambda x: x["_v"]).alias("value"))


def drop_late_events(spark, tables_dir):
    marked = windows.mark_late(device_readings(spark, tables_dir))
    return marked.select("kafka_partition", "kafka_offset", "deviceId", "timestamp", "window_end",
                         "watermark_before", "late")


def late_events_by_device(spark, tables_dir):
    marked = windows.mark_late(device_readings(spark, tables_dir))
    lateness = F.when(F.col("late"), F.col("watermark_before") - F.col("timestamp"))
    return marked.groupBy("deviceId", F.to_date("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("late").alias("late"),
        F.max(lateness).alias("max_lateness_ms"))


def closed_windows_batch(spark, tables_dir):
    """Whole-table form of the closed-window stream: the same rows, computed in one batch."""
    return windows.closed_windows(windows.mark_late(device_readings(spark, tables_dir)))


# --- keyed sequences -------------------------------------------------------------------------------------


def count_window_average(spark, tables_dir):
    return keyed.count_window_average(device_readings(spark, tables_dir)).select(
        "deviceId", "kafka_partition", "kafka_offset", "average")


def count_window_collect(spark, tables_dir):
    return keyed.count_window_collect(device_readings(spark, tables_dir)).select(
        "deviceId", "kafka_partition", "kafka_offset", "values")


def running_sum(spark, tables_dir):
    return keyed.running_sum(device_readings(spark, tables_dir)).select(
        "deviceId", "kafka_partition", "kafka_offset", "total")


def running_sum_by_subkey(spark, tables_dir):
    r = device_readings(spark, tables_dir, KEYED, wj.KEYED_FIELDS)
    return keyed.running_sum(r, keys=("deviceId", "keys")).select(
        "deviceId", "keys", "kafka_partition", "kafka_offset", "total")


def hot_device_slices(spark, tables_dir):
    """Running totals and pair averages with busy devices cut into slices of a tenth of the busiest one's readings.

    The same rows are also computed with uncut devices, and a difference fails the run.
    """
    r = seq.materialize(device_readings(spark, tables_dir).select("deviceId", *topics.ARRIVAL_ORDER, "value"))
    busiest = r.groupBy("deviceId").count().agg(F.max("count")).first()[0] or 0
    most = max(2, -(-busiest // 10))  # a pair cannot be cut
    cols = ["deviceId", "kafka_partition", "kafka_offset", "total", "average"]
    split = seq.materialize(keyed.totals_and_groups(r, hot_rows=most).select(cols))
    whole = keyed.totals_and_groups(r, hot_rows=max(2, busiest)).select(cols)
    near = F.abs(F.col("s.total") - F.col("w.total")) <= 1e-9 * F.greatest(F.abs("s.total"), F.abs("w.total"), F.lit(1e3))
    same = F.coalesce(F.col("s.total").eqNullSafe(F.col("w.total")) | near, F.lit(False)) & F.col("s.average").eqNullSafe(F.col("w.average"))
    both = split.alias("s").join(whole.alias("w"), ["deviceId", "kafka_partition", "kafka_offset"], "full")
    if not both.filter(~same).isEmpty():
        raise ValueError("cutting busy devices into slices changed a total or an average")
    return split


def _quad(spark, tables_dir):
    return device_readings(spark, tables_dir, QUAD, wj.QUAD_FIELDS)


def emit_on_change(spark, tables_dir):
    return keyed.emit_on_change(_quad(spark, tables_dir), watch=("valueA",)).select(
        "deviceId", "kafka_partition", "kafka_offset", F.col("valueA").alias("value"), "timestamp")


def route_changes(spark, tables_dir, outputs=None):
    """Changes of each group of settings, read back from topics ``a``, ``b`` and ``cd``, whose messages have their own fields."""
    one = wj.encode_object("deviceId", "value", "timestamp")
    two = wj.encode_object("deviceId", "valueC", "valueD", "timestamp")
    messages = keyed.route_changes(_quad(spark, tables_dir)).select(
        F.col("output").alias("topic"), F.lit(None).cast("binary").alias("msg_key"),
        F.encode(F.when(F.col("output") == "cd", two).otherwise(one), "UTF-8").alias("msg_value"),
        F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset"))
    written = _write_split(messages, "topic", outputs or session.scratch_dir(spark, "route_changes"))
    payload = F.from_json(F.col("msg_value").cast("string"),
                          "deviceId STRING, value DOUBLE, valueC DOUBLE, valueD DOUBLE, timestamp BIGINT")
    return written.withColumn("_p", payload).select(
        F.col("topic").alias("output"), "_p.deviceId", F.col("src_partition").alias("kafka_partition"),
        F.col("src_offset").alias("kafka_offset"), "_p.value", "_p.valueC", "_p.valueD", "_p.timestamp")


def change_counts_by_device(spark, tables_dir):
    return keyed.change_counts(_quad(spark, tables_dir))


def status_change_alerts(spark, tables_dir):
    r = transforms.classify_by_threshold(device_readings(spark, tables_dir))
    return keyed.status_changes(r).select("deviceId", "kafka_partition", "kafka_offset", "timestamp", "status",
                                          "previous_status")


def device_daily_report(spark, tables_dir):
    """Per device and day of arrival: messages of each topic, setting changes, the last value and the calibration in force."""
    def part(rows, kind, value=None):
        return rows.select("deviceId", F.to_date("kafka_ts").alias("day"), F.lit(kind).alias("kind"),
                           F.struct(*topics.ARRIVAL_ORDER).alias("at"), (F.lit(None) if value is None else F.col(value)).cast("double").alias("v"))

    flagged = keyed.change_flags(_quad(spark, tables_dir), {f"_{k}": list(v) for k, v in keyed.QUAD_GROUPS.items()})
    flagged = flagged.withColumn("_any", F.when(F.col("_a") | F.col("_b") | F.col("_cd"), 1.0))
    avro = transcode.read_avro_topic(_topic(spark, tables_dir, AVRO), _registry(spark, tables_dir))
    rows = (part(device_readings(spark, tables_dir), "reading", "value")
            .unionByName(part(device_readings(spark, tables_dir, UPDATES), "update", "value"))
            .unionByName(part(flagged, "setting", "_any"))
            .unionByName(part(avro.filter(F.col("deviceId").isNotNull()), "avro")))
    is_kind = {kind: F.col("kind") == kind for kind in ("reading", "update", "setting", "avro")}
    last = {kind: F.max_by("v", F.when(is_kind[kind], F.col("at"))) for kind in ("reading", "update")}
    days = rows.groupBy("deviceId", "day").agg(
        F.count_if(is_kind["reading"]).alias("readings"), F.count_if(is_kind["update"]).alias("updates"),
        F.count_if(is_kind["avro"]).alias("avro_readings"),
        F.count_if(is_kind["setting"] & F.col("v").isNotNull()).alias("changes"),
        last["reading"].alias("last_value"), last["update"].alias("_update"))
    # At most one row per device and day remains here.
    so_far = Window.partitionBy("deviceId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("calibration", F.last("_update", ignorenulls=True).over(so_far)).drop("_update")


# --- enrichment and keyed tables -------------------------------------------------------------------------


def enrich_latest(spark, tables_dir):
    return enrich.enrich_latest(readings(spark, tables_dir), readings(spark, tables_dir, UPDATES))


def enrichment_match_rate(spark, tables_dir):
    return enrich.match_rate(readings(spark, tables_dir), readings(spark, tables_dir, UPDATES))


def latest_update_table(spark, tables_dir):
    """Upsert the update topic into a keyed table and return the table."""
    ups = device_readings(spark, tables_dir, UPDATES)
    path = session.scratch_dir(spark, "latest_update_table")
    return store.merge_latest(spark, path, ups, ["deviceId"], topics.ARRIVAL_ORDER,
                              ["value", "timestamp", "kafka_ts", "kafka_partition", "kafka_offset"])


def device_status_table(spark, tables_dir):
    """Upsert the reading topic into a table of each device's latest reading, status and count."""
    r = device_readings(spark, tables_dir)
    path = session.scratch_dir(spark, "device_status_table")
    table = store.merge_counted_latest(spark, path, r, ["deviceId"], topics.ARRIVAL_ORDER,
                                       ["value", "timestamp", "kafka_ts", "kafka_partition", "kafka_offset"])
    return transforms.classify_by_threshold(table).select("deviceId", "value", "timestamp", "kafka_ts", "status",
                                                          "readings")


# --- metrics ---------------------------------------------------------------------------------------------


def count_messages(spark, tables_dir):
    return metrics.count_messages(readings(spark, tables_dir))


def recent_quantiles(spark, tables_dir):
    return metrics.recent_quantiles(readings(spark, tables_dir))


def recent_quantiles_by_device(spark, tables_dir):
    return metrics.recent_quantiles_by_key(device_readings(spark, tables_dir))


def bucket_histogram(spark, tables_dir):
    return metrics.bucket_histogram(readings(spark, tables_dir))


def messages_per_device(spark, tables_dir):
    return metrics.messages_per_day(device_readings(spark, tables_dir))


# --- storage ---------------------------------------------------------------------------------------------


def _indexed_docs(spark, tables_dir):
    r = transforms.classify_by_threshold(readings(spark, tables_dir))
    return store.time_indexed(r, coords=("topic", "kafka_partition", "kafka_offset"))


def write_time_indexed(spark, tables_dir):
    """Store classified readings in yearly indexes and read the stored documents back."""
    path = session.scratch_dir(spark, "write_time_indexed")
    store.append_new_documents(spark, _indexed_docs(spark, tables_dir), path)
    return spark.read.parquet(path).select("index", "kafka_partition", "kafka_offset", "deviceId", "value",
                                           "timestamp", "status")


def status_counts_by_index(spark, tables_dir):
    docs = _indexed_docs(spark, tables_dir)
    return docs.groupBy("index", "status").agg(F.count(F.lit(1)).alias("documents"),
                                               F.min("value").alias("min_value"), F.max("value").alias("max_value"))


# --- Avro ------------------------------------------------------------------------------------------------


def _registry(spark, tables_dir):
    return av.read_registry(spark.read.parquet(topics.table_path(tables_dir, REGISTRY)))


def read_avro_topic(spark, tables_dir):
    return transcode.read_avro_topic(_topic(spark, tables_dir, AVRO), _registry(spark, tables_dir))


def avro_dead_letter_split(spark, tables_dir, outputs=None):
    """Avro readings and dead letters, each in an output of its own."""
    d = transcode.decode_avro_topic(_topic(spark, tables_dir, AVRO), _registry(spark, tables_dir))
    good = F.col("outcome") == "good"
    rows = d.select("kafka_partition", "kafka_offset",
                    F.when(good, F.lit("good")).otherwise(F.lit("dead")).alias("outcome"),
                    F.when(good, F.col("schema_id")).alias("schema_id"), "deviceId", "value", "timestamp", "msg_value")
    return _write_split(rows, "outcome", outputs or session.scratch_dir(spark, "avro_dead_letter_split"))


def avro_schema_usage(spark, tables_dir):
    d = transcode.decode_avro_topic(_topic(spark, tables_dir, AVRO), _registry(spark, tables_dir))
    reg = spark.read.parquet(topics.table_path(tables_dir, REGISTRY)).select("schema_id", "subject")
    counts = d.groupBy("schema_id", "outcome").agg(F.count(F.lit(1)).alias("messages"))
    # The registry is a small dimension table: a broadcast lookup.
    return counts.join(F.broadcast(reg), "schema_id", "left").select("schema_id", "outcome", "subject", "messages")


def avro_to_json(spark, tables_dir):
    return transcode.avro_to_json(_topic(spark, tables_dir, AVRO), _registry(spark, tables_dir))


def avro_nan_values(spark, tables_dir):
    """Avro readings as JSON, where values that JSON has no number for are quoted; ``value`` is read back from the payload."""
    d = transcode.avro_to_json(_topic(spark, tables_dir, PROBES), _registry(spark, tables_dir))
    value = F.from_json("payload", "value DOUBLE")["value"]
    special = F.when(F.isnan("value"), "NaN").when(F.abs("value") == float("inf"), F.when(F.col("value") > 0, "Infinity").otherwise("-Infinity"))
    return d.withColumn("value", value).select("kafka_partition", "kafka_offset", "payload", "deviceId", "value", "timestamp",
                                               special.alias("special"))


def json_to_avro(spark, tables_dir, outputs=None):
    """Readings as Avro messages, written to ``avro``; readings that the schema cannot hold go to ``unencodable``."""
    schemas = _registry(spark, tables_dir)
    outputs = outputs or session.scratch_dir(spark, "json_to_avro")
    good = readings(spark, tables_dir).persist()
    for name, rows in zip(("avro", "unencodable"), transcode.json_to_avro(good, OUTPUT_SCHEMA_ID, schemas[OUTPUT_SCHEMA_ID])):
        rows.write.parquet(os.path.join(outputs, name))
    good.unpersist()
    return spark.read.parquet(os.path.join(outputs, "avro"))
