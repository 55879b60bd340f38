"""The streaming jobs. Each reads its topics as streams and writes output topics.

Every job is a function taking input topics, output folders, a checkpoint folder and options; it starts a
Structured Streaming query and returns it. ``once=True`` processes what is available and stops (a backfill or a
test); otherwise it keeps running on ``trigger_interval``. Restarting with the same checkpoint resumes where the
previous run stopped: the source remembers what it has read, and every ``foreachBatch`` write replaces its own
batch folder, so a replayed batch never duplicates output.

Further options of a job go to ``stream_topic`` (where to start, how much to read per batch) and ``without_copies``
(how long to remember messages). An input topic is a path, or a stream with the topic columns such as
``topics.from_kafka`` returns. An output topic is a Parquet folder with ``topic, msg_key, msg_value`` and the source
coordinates ``src_partition, src_offset`` (what a broker sink would carry in headers).
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline.functions import avro_wire as av
from meterline.functions import wire_json as wj
from meterline.operators import deliveries, enrich, metrics, silence, store, transforms, windows
from meterline.operators import sequence as seq
from meterline.operators.validation import decoded
from meterline.sources import topics
from meterline.streaming import carried_rows
from meterline.streaming.batch_state import BatchState, write_batch


def _has_run(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a stream has already begun to read under this checkpoint folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(checkpoint, "*", "offsets", "*"))
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def _starting(spark: SparkSession, raw: DataFrame, topic: str | DataFrame, starts: Mapping, default,
              checkpoint: str | None) -> DataFrame:
    """The part of a stream from its start positions on, which the first run fixes for all later ones."""
    if isinstance(topic, DataFrame):
        return topics.from_offsets(raw, starts, default)
    state = BatchState(spark, os.path.join(checkpoint, "start_positions")) if checkpoint else None
    name = hashlib.sha256(topic.encode()).hexdigest()[:12]
    saved = state.latest(name) if state else None
    if saved is not None:
        return topics.from_positions(raw, [tuple(row) for row in saved.collect()])
    if checkpoint and _has_run(spark, checkpoint):
        return raw
    if not starts and default == "earliest":
        return raw
    positions = topics.start_positions(spark.read.schema(topics.TOPIC_SCHEMA).parquet(topic), starts, default)
    if state:
        state.save(name, 0, spark.createDataFrame(positions, topics.POSITIONS))
    return topics.from_positions(raw, positions)


def stream_topic(spark: SparkSession, topic: str | DataFrame, *, max_files_per_trigger: int | None = None,
                 start_offsets: Mapping[int, int | str | datetime] | None = None, start_default: str | datetime = "earliest",
                 spread_partitions: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """The messages of a topic as a stream.

    ``start_offsets`` says where partitions start and ``start_default`` where the others do: at an offset, an instant,
    ``'earliest'`` or ``'latest'`` (see ``topics.start_positions``). The first run under ``checkpoint`` fixes these
    positions; later runs resume there, whatever they are told. A topic given as a stream starts by its own source's
    options, and only offsets narrow it further. ``spread_partitions`` round-robins an under-partitioned source (few topic
    partitions, many cores) before decoding.
    """
    raw = topic if isinstance(topic, DataFrame) else topics.read_topic(
        spark, topic, stream=True, max_files_per_trigger=max_files_per_trigger)
    raw = _starting(spark, raw, topic, start_offsets or {}, start_default, checkpoint)
    return raw.repartition(spread_partitions) if spread_partitions else raw


def without_copies(messages: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Each message of a stream once.

    Without ``dedupe_horizon`` every message id seen is kept in state, which is exact for any delay between a
    message and its copy. With a horizon such as ``"10 minutes"`` of broker time the state stays bounded; copies
    arriving later than the horizon are then no longer recognised.
    """
    if dedupe_horizon is None:
        return messages.dropDuplicates(topics.MESSAGE_ID)
    return messages.withWatermark("kafka_ts", dedupe_horizon).dropDuplicatesWithinWatermark(topics.MESSAGE_ID)


def stream_messages(spark: SparkSession, topic: str | DataFrame, fields=wj.READING_FIELDS, *,
                    metrics_name: str | None = None, dedupe_horizon: str | None = None, **source) -> DataFrame:
    """A topic read as a stream, decoded strictly, each message once.

    Live per-batch counts of good and bad messages are observed as ``metrics_name`` (by default named after the
    topic) and appear in ``lastProgress['observedMetrics']``.
    """
    name = os.path.basename(topic.rstrip("/")) if isinstance(topic, str) else "stream"
    keep = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value"]
    d = without_copies(decoded(stream_topic(spark, topic, **source), fields, keep), dedupe_horizon)
    return d.observe(metrics_name or "decode_" + re.sub(r"\W+", "_", name),
                     F.count_if(F.col("ok")).alias("MessagesProcessed"),
                     F.count_if(~F.col("ok")).alias("FailedMessagesProcessed"))


def chain_jobs(stages: list[Callable[[], StreamingQuery]]) -> list[StreamingQuery]:
    """Run jobs in series, each reading the topic the one before wrote; every stage has its own checkpoint.

    Each stage is a zero-argument callable that starts its job (with ``once=True`` it returns after the input
    available to it is processed), so the middle topics are kept and each job restarts on its own.
    """
    return [stage() for stage in stages]


def json_message(topic: str, *cols: str | Column, key: Column | None = None) -> list[Column]:
    """Output-topic columns of a JSON object message built from ``cols``."""
    return [F.lit(topic).alias("topic"), (key if key is not None else F.lit(None).cast("binary")).alias("msg_key"),
            F.encode(wj.encode_object(*cols), "UTF-8").alias("msg_value"),
            F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset")]


def unchanged_message(topic: str) -> list[Column]:
    """Output-topic columns of a message passed on with its own key and payload bytes."""
    return [F.lit(topic).alias("topic"), F.col("msg_key"), F.col("msg_value"),
            F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset")]


def _start(df: DataFrame, name: str, checkpoint: str, once: bool, trigger_interval: str, *,
           sink: str | None = None, batch_fn: Callable[[DataFrame, int], None] | None = None,
           output_mode: str = "append") -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", os.path.join(checkpoint, name))
    w = w.outputMode(output_mode)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=trigger_interval)
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").option("path", sink).start()


def _run(q: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        q.awaitTermination()
    return q


@contextmanager
def _persisted(*frames: DataFrame) -> Iterator[None]:
    """Keep tables that are read several times until the block ends."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def fan_out(outputs: Mapping[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """A ``foreachBatch`` function feeding one micro-batch to several outputs, each with its own folder.

    ``outputs`` maps a name to ``(folder, select)``; the batch is persisted once so upstream work runs once, and each
    output replaces its own ``batch_id`` folder, so a replay never duplicates.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with _persisted(batch):
            for folder, select in outputs.values():
                write_batch(select(batch), folder, batch_id)

    return run


# --- one-output jobs ----------------------------------------------------------------------------------------


def drop_and_count_job(spark, input_topic, output_topic, checkpoint, *, metrics_dir=None, once=True,
                       trigger_interval="10 seconds", extra_field=("extraField", "ExtraFieldValue"), **source):
    """Drop and count undecodable messages (FailedMessagesProcessed), tag the rest, write them as JSON."""
    state = BatchState(spark, metrics_dir or os.path.join(checkpoint, "metrics"))
    msgs = stream_messages(spark, input_topic, checkpoint=checkpoint, **source)
    name, value = extra_field

    def run(batch, batch_id):
        with _persisted(batch):
            good = transforms.tag_events(batch.filter("ok"), **{name: value})
            write_batch(good.select(*json_message("output", "deviceId", "value", "timestamp", name)), output_topic,
                        batch_id)
            _add_counter(spark, state, batch_id, "FailedMessagesProcessed", batch.filter(~F.col("ok")).count())

    return _run(_start(msgs, "drop_and_count", checkpoint, once, trigger_interval, batch_fn=run), once)


def _add_counter(spark: SparkSession, state: BatchState, batch_id: int, metric: str, n: int) -> None:
    prev = state.previous(metric, batch_id)
    before = prev.first()["value"] if prev is not None else 0
    state.save(metric, batch_id, spark.createDataFrame([(metric, int(before) + int(n))], "metric string, value bigint"))


def counter_value(spark: SparkSession, metrics_dir: str, metric: str) -> int:
    """The running total of a counter kept by a job across batches and restarts."""
    latest = BatchState(spark, metrics_dir).latest(metric)
    return int(latest.first()["value"]) if latest is not None else 0


def dead_letter_job(spark, input_topic, output_topic, dead_letter_topic, checkpoint, *, metrics_dir=None, once=True,
                    trigger_interval="10 seconds", **source):
    """Good readings, tagged, to the output topic; bad messages unchanged to the dead-letter topic; count them."""
    state = BatchState(spark, metrics_dir or os.path.join(checkpoint, "metrics"))
    msgs = stream_messages(spark, input_topic, checkpoint=checkpoint, **source)

    def run(batch, batch_id):
        with _persisted(batch):
            good = transforms.tag_events(batch.filter("ok"))
            write_batch(good.select(*json_message("output", "deviceId", "value", "timestamp", "extraField")),
                        output_topic, batch_id)
            dead = batch.filter(~F.col("ok"))
            write_batch(dead.select(*unchanged_message("dead_letter")), dead_letter_topic, batch_id)
            _add_counter(spark, state, batch_id, "un_parsed_events", dead.count())

    return _run(_start(msgs, "dead_letter", checkpoint, once, trigger_interval, batch_fn=run), once)


def mirror_topic_job(spark, input_topic, output_topic, checkpoint, *, once=True, trigger_interval="10 seconds",
                     dedupe_horizon=None, **source):
    """Pass every message on unchanged, once, with its coordinates and broker time."""
    raw = without_copies(stream_topic(spark, input_topic, checkpoint=checkpoint, **source), dedupe_horizon)
    run = fan_out({"out": (output_topic, lambda b: b)})
    return _run(_start(raw, "mirror_topic", checkpoint, once, trigger_interval, batch_fn=run), once)


def rekey_topic_job(spark, input_topic, output_topic, side_topic, checkpoint, *, partitions=8, fields=wj.READING_FIELDS,
                    key="deviceId", once=True, trigger_interval="10 seconds", dedupe_horizon=None, **source):
    """Rewrite a topic so that all messages of a device lie in one partition, in order of arrival.

    The partition follows from a hash of ``key``. Offsets count on from one batch to the next; the next offset of each
    partition is the only state. Payload and headers stay as they are. Messages that cannot be decoded or lack the key go
    unchanged to ``side_topic``. A partition's messages are numbered over the whole cluster, so a busy device is no burden.
    """
    state = BatchState(spark, os.path.join(checkpoint, "rekey_state"))
    message = [*topics.MESSAGE_ID, "kafka_ts", "msg_key", "msg_value", "headers"]
    raw = stream_topic(spark, input_topic, checkpoint=checkpoint, **source)
    msgs = without_copies(decoded(raw, fields, message), dedupe_horizon)
    usable = F.col("ok") & F.col(key).isNotNull()

    def run(batch, batch_id):
        with _persisted(batch):
            write_batch(batch.filter(~usable).select(message), side_topic, batch_id)
            keyed = batch.filter(usable).withColumn("_to", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int"))
            placed, _ = seq.with_rank(keyed, ["_to"], topics.ARRIVAL_ORDER, "_place")
            before = state.previous("next", batch_id)
            if before is None:
                before = spark.createDataFrame([(p, 0) for p in range(partitions)], "_to int, next bigint")
            write_batch(placed.join(F.broadcast(before), "_to").select(
                "topic", F.col("_to").alias("kafka_partition"), (F.col("next") + F.col("_place")).alias("kafka_offset"), "kafka_ts",
                F.encode(key, "UTF-8").alias("msg_key"), "msg_value", "headers",
                F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset")), output_topic, batch_id)
            fresh = keyed.groupBy("_to").agg(F.count(F.lit(1)).alias("next"))
            state.save("next", batch_id, before.unionByName(fresh).groupBy("_to").agg(F.sum("next").alias("next")))

    return _run(_start(msgs, "rekey_topic", checkpoint, once, trigger_interval, batch_fn=run), once)


def first_deliveries_job(spark, delivery_log, output_topic, expired_topic, checkpoint, *, horizon_seconds=600.0, once=True,
                         trigger_interval="10 seconds", max_files_per_trigger=None):
    """Pass on the first delivery of each message; deliveries older than the horizon go aside (see ``deliveries``).

    Between batches only the newest broker time and the ids within the horizon are kept.
    """
    state = BatchState(spark, os.path.join(checkpoint, "delivery_state"))
    log = topics.read_topic(spark, delivery_log, stream=True, max_files_per_trigger=max_files_per_trigger,
                            schema=topics.DELIVERY_SCHEMA)

    def run(batch, batch_id):
        with _persisted(batch):
            before, seen = state.previous("newest", batch_id), state.previous("seen", batch_id)
            newest = before.first()["newest"] if before is not None else None
            passed = deliveries.first_deliveries(batch, horizon_seconds, None if newest is None else F.lit(newest), seen)
            with _persisted(passed):
                for outcome, folder in (("message", output_topic), ("expired", expired_topic)):
                    write_batch(passed.filter(F.col("outcome") == outcome), folder, batch_id)
                top = batch.agg(F.max("kafka_ts").alias("newest"))
                if before is not None:
                    top = top.unionByName(before).agg(F.max("newest").alias("newest"))
                top = state.save("newest", batch_id, top).first()["newest"]
                state.save("seen", batch_id, deliveries.remembered(passed, seen, F.lit(top), horizon_seconds))

    return _run(_start(log, "first_deliveries", checkpoint, once, trigger_interval, batch_fn=run), once)


INGESTED = "deviceId STRING, value DOUBLE, timestamp BIGINT, keys STRING"


def json_rule(fields=wj.READING_FIELDS) -> Callable[[Column], Column]:
    """Decode the payloads of a JSON topic (see ``wire_json.decode_strict``)."""
    return lambda payload: wj.decode_strict(payload, fields)


def avro_rule(schemas: Mapping[int, str]) -> Callable[[Column], Column]:
    """Decode the payloads of a registry-framed Avro topic with the writer schema of each."""
    return lambda payload: av.decode_column(av.frame_schema_id(payload), av.frame_body(payload), schemas)


def _decoded_by_topic(messages: DataFrame, rules: Mapping[str, tuple[str, Callable]], keep: list[str]) -> DataFrame:
    """Messages with ``source``, ``outcome`` and the fields of a reading, in one pass over all topics.

    Each rule gets the payloads of its own topics and null for all others, which it passes over. Only dead messages keep
    their key and payload from here on.
    """
    topics_of = {}
    for topic, (_, rule) in rules.items():
        topics_of.setdefault(rule, []).append(topic)
    found = [rule(F.when(F.col("topic").isin(names), F.col("msg_value"))).alias(f"_{i}") for i, (rule, names) in enumerate(topics_of.items())]
    names = [f"_{i}" for i in range(len(found))]
    # As in ``decoded``, a generator keeps later steps from decoding again.
    rows = messages.select(*keep, "msg_key", "msg_value", *found)
    rows = rows.select(*keep, "msg_key", "msg_value", F.inline(F.array(F.struct(*names))))
    good = reduce(Column.__or__, [F.coalesce(F.col(n)["ok"], F.lit(False)) for n in names])
    source = F.create_map(*[F.lit(text) for topic, (name, _) in rules.items() for text in (topic, name)])
    fields = []
    for field in T.StructType.fromDDL(INGESTED).fields:
        having = [F.col(n)[field.name] for n in names if field.name in rows.schema[n].dataType.names]
        fields.append(F.coalesce(*having, F.lit(None)).cast(field.dataType).alias(field.name))
    return rows.select(source[F.col("topic")].alias("source"), *keep, F.when(good, "good").otherwise("dead").alias("outcome"), *fields,
                       *[F.when(~good, F.col(c)).alias(c) for c in ("msg_key", "msg_value")])


def multi_topic_ingest_job(spark, subscription: DataFrame, rules: Mapping[str, tuple[str, Callable]], output, dead_letter_topic,
                           checkpoint, *, once=True, trigger_interval="10 seconds", dedupe_horizon=None):
    """One table of readings from one subscription to several topics, each decoded by its own rule.

    ``subscription`` is a stream in the column layout of Spark's Kafka source. ``rules`` maps a topic's name to the
    ``source`` that its rows are labelled with and its decoding rule. Messages that a rule rejects have outcome
    ``'dead'`` in the table and go unchanged to the dead-letter topic. Messages of other topics are left out.
    """
    messages = topics.from_kafka(subscription).filter(F.col("topic").isin(list(rules)))
    keep = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]
    readings = without_copies(_decoded_by_topic(messages, rules, keep), dedupe_horizon)

    def run(batch, batch_id):
        with _persisted(batch):
            write_batch(batch.drop("msg_key", "msg_value"), output, batch_id)
            dead = batch.filter(F.col("outcome") == "dead")
            write_batch(dead.select("source", *keep, "msg_key", "msg_value"), dead_letter_topic, batch_id)

    return _run(_start(readings, "multi_topic_ingest", checkpoint, once, trigger_interval, batch_fn=run), once)


def _load_name(checkpoint: str) -> str:
    """A short name for the stream with this checkpoint, for the partitions it stores."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:12]


def classify_and_store_job(spark, input_topic, store_path, checkpoint, *, base_name=store.READING_INDEX_BASE,
                           once=True, trigger_interval="10 seconds", **source):
    """Label readings by threshold and store each as a document in the index of its event year, once."""
    msgs = stream_messages(spark, input_topic, checkpoint=checkpoint, **source).filter("ok")

    def run(batch, batch_id):
        docs = store.time_indexed(transforms.classify_by_threshold(batch), base_name, coords=store.DOC_ID)
        store.write_batch_documents(docs, store_path, _load_name(checkpoint), batch_id)

    return _run(_start(msgs, "classify_and_store", checkpoint, once, trigger_interval, batch_fn=run), once)


def topic_storage_job(spark, input_topic, store_path, rejected_topic, checkpoint, *, base_name="plant-readings",
                      once=True, trigger_interval="20 seconds", dedupe_horizon=None, **source):
    """Store every message whose payload is one JSON object, unchanged, under ``base_name``; reject the rest."""
    raw = without_copies(stream_topic(spark, input_topic, checkpoint=checkpoint, **source), dedupe_horizon)

    def run(batch, batch_id):
        with _persisted(batch):
            stored, rejected = store.stored_documents(batch, base_name)
            store.write_batch_documents(stored, store_path, _load_name(checkpoint), batch_id)
            write_batch(rejected.select(*unchanged_message("rejected")), rejected_topic, batch_id)

    return _run(_start(raw, "topic_storage", checkpoint, once, trigger_interval, batch_fn=run), once)


def keyed_output_job(spark, input_topic, output_topic, side_topic, checkpoint, *, once=True,
                     trigger_interval="10 seconds", **source):
    """Tag keyed readings and write each with its ``keys`` field as the message key; null keys go aside."""
    msgs = transforms.tag_events(stream_messages(spark, input_topic, wj.KEYED_FIELDS, checkpoint=checkpoint, **source).filter("ok"))
    cols = ("deviceId", "value", "timestamp", "keys", "extraField")
    run = fan_out({
        "out": (output_topic, lambda b: b.filter(F.col("keys").isNotNull()).select(
            *json_message("output", *cols, key=F.encode("keys", "UTF-8")))),
        "side": (side_topic, lambda b: b.filter(F.col("keys").isNull()).select(*json_message("unkeyed", *cols))),
    })
    return _run(_start(msgs, "keyed_output", checkpoint, once, trigger_interval, batch_fn=run), once)


def json_to_avro_job(spark, input_topic, registry_path, output_topic, side_topic, checkpoint, *, schema_id=4,
                     once=True, trigger_interval="10 seconds", **source):
    """Re-encode JSON readings as registry-framed Avro under ``schema_id``; null device ids go aside."""
    schemas = av.read_registry(spark.read.parquet(registry_path))
    fields = [n for n, _ in av.writer_fields(schemas[schema_id])]
    framed = av.encode_framed(schema_id, schemas[schema_id], [F.col(n) for n in fields])
    msgs = stream_messages(spark, input_topic, checkpoint=checkpoint, **source).filter("ok")
    out_cols = [F.lit("avro").alias("topic"), F.lit(None).cast("binary").alias("msg_key"), framed.alias("msg_value"),
                F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset")]
    run = fan_out({
        "out": (output_topic, lambda b: b.filter(F.col("deviceId").isNotNull()).select(*out_cols)),
        "side": (side_topic, lambda b: b.filter(F.col("deviceId").isNull()).select(
            *json_message("unencodable", "deviceId", "value", "timestamp"))),
    })
    return _run(_start(msgs, "json_to_avro", checkpoint, once, trigger_interval, batch_fn=run), once)


def avro_to_json_job(spark, input_topic, registry_path, output_topic, checkpoint, *, dead_letter_topic=None,
                     counter="SkippedUndecodable", metrics_dir=None, once=True, trigger_interval="10 seconds",
                     dedupe_horizon=None, **source):
    """Decode registry-framed Avro (writer schema by id) and write JSON.

    Undecodable messages are counted under the name ``counter`` and go unchanged to the dead-letter topic (by default
    below the checkpoint).
    """
    state = BatchState(spark, metrics_dir or os.path.join(checkpoint, "metrics"))
    dead_letter_topic = dead_letter_topic or os.path.join(checkpoint, "dead_letter")
    schemas = av.read_registry(spark.read.parquet(registry_path))
    raw = without_copies(stream_topic(spark, input_topic, checkpoint=checkpoint, **source), dedupe_horizon)
    message = ["kafka_partition", "kafka_offset", "msg_key", "msg_value"]
    sid = av.frame_schema_id(F.col("msg_value"))
    dec = raw.select(*message, av.decode_column(sid, av.frame_body(F.col("msg_value")), schemas).alias("_d"))
    dec = dec.select(*message, "_d.*")

    def run(batch, batch_id):
        with _persisted(batch):
            write_batch(batch.filter("ok").select(*json_message("output", "deviceId", "value", "timestamp")),
                        output_topic, batch_id)
            dead = batch.filter(~F.col("ok"))
            write_batch(dead.select(*unchanged_message("dead_letter")), dead_letter_topic, batch_id)
            _add_counter(spark, state, batch_id, counter, dead.count())

    return _run(_start(dec, "avro_to_json", checkpoint, once, trigger_interval, batch_fn=run), once)


def external_lookup_job(spark, input_topic, output_topic, checkpoint, lookup, *, timeout_ms=1000, capacity=100,
                        on_timeout="fail", once=True, trigger_interval="10 seconds", **source):
    """Add one external lookup per reading as ``extraField`` and write the readings as JSON."""
    msgs = stream_messages(spark, input_topic, checkpoint=checkpoint, **source).filter("ok").select(
        "kafka_partition", "kafka_offset", "deviceId", "value", "timestamp")
    looked = enrich.lookup_external(msgs, lookup, timeout_ms=timeout_ms, capacity=capacity, on_timeout=on_timeout,
                                    columns=["deviceId", "value", "timestamp"])
    out = looked.select(*json_message("output", "deviceId", "value", "timestamp", "extraField"))
    return _run(_start(out, "external_lookup", checkpoint, once, trigger_interval, sink=output_topic), once)


# --- keyed-state jobs ------------------------------------------------------------------------------------------


def _device_messages(spark, topic, fields=wj.READING_FIELDS, **source) -> DataFrame:
    """Good readings that name a device, with their fields and arrival columns."""
    msgs = stream_messages(spark, topic, fields, **source).filter("ok").filter(F.col("deviceId").isNotNull())
    return msgs.select(*[name for name, _ in fields], *topics.ARRIVAL_ORDER)


def enrich_job(spark, reading_topic, update_topic, output_topic, checkpoint, *, keep=(), update_source=None, once=True,
               trigger_interval="10 seconds", **source):
    """Enrich each reading with its device's latest calibration update; the update is state across restarts.

    ``keep`` names further fields of the reading to write. ``update_source`` overrides source options for the update topic:
    with ``start_default="latest"`` and ``update_source={"start_default": "earliest"}`` only new readings are enriched, but
    all earlier updates count.
    """
    state = BatchState(spark, os.path.join(checkpoint, "enrich_state"))
    events = _device_messages(spark, reading_topic, metrics_name="decode_readings", checkpoint=checkpoint, **source)
    updates = _device_messages(spark, update_topic, metrics_name="decode_updates", checkpoint=checkpoint,
                               **source | (update_source or {}))
    both = events.withColumn("is_update", F.lit(False)).unionByName(updates.withColumn("is_update", F.lit(True)))

    def run(batch, batch_id):
        with _persisted(batch):
            before = state.previous("updates", batch_id)
            fresh = batch.filter("is_update")
            out = carried_rows.enriched(batch.filter("not is_update"), fresh, before, keep)
            write_batch(out.select(*json_message("output", "deviceId", "value", "enrichValue", *keep)), output_topic, batch_id)
            state.save("updates", batch_id, carried_rows.latest_updates(fresh, before))

    return _run(_start(both, "enrich", checkpoint, once, trigger_interval, batch_fn=run), once)


ENRICHED_FIELDS = (("deviceId", "string"), ("value", "double"), ("enrichValue", "double"), ("timestamp", "long"))


def calibrated_hours_job(spark, enriched_topic, hourly_sums, checkpoint, *, once=True, trigger_interval="10 seconds", **source):
    """Add up each device's values per hour of event time, as measured and with their calibration added.

    ``enriched_topic`` is the output of ``enrich_job`` with ``keep=["timestamp"]``, as a stream. A batch writes the sums of
    its own readings and looks at nothing older, so that late readings cost no more than others. ``calibrated_hours``
    puts the batches together.
    """
    readings = _device_messages(spark, enriched_topic, ENRICHED_FIELDS, checkpoint=checkpoint, **source)

    def run(batch, batch_id):
        write_batch(batch.groupBy("deviceId", windows.window_start(F.col("timestamp"), windows.HOUR_MS).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("value").alias("measured"),
            F.sum(F.col("value") + F.col("enrichValue")).alias("calibrated")), hourly_sums, batch_id)

    return _run(_start(readings, "calibrated_hours", checkpoint, once, trigger_interval, batch_fn=run), once)


def calibrated_hours(spark: SparkSession, hourly_sums: str) -> DataFrame:
    """Means per device and hour over all batches of ``calibrated_hours_job``."""
    hours = spark.read.parquet(hourly_sums).groupBy("deviceId", "hour_start").agg(
        *[F.sum(c).alias(c) for c in ("readings", "measured", "calibrated")])
    return hours.select("deviceId", "hour_start", "readings", (F.col("measured") / F.col("readings")).alias("mean_value"),
                        (F.col("calibrated") / F.col("readings")).alias("mean_calibrated"))


DEVICE_STATE_OUTPUTS = ("value", "list", "reducing", "aggregating", "map")


def device_state_job(spark, input_topic, output_topics: Mapping[str, str], checkpoint, *, once=True,
                     trigger_interval="10 seconds", **source):
    """Five keyed outputs from one read of the reading topic, each to its own topic as bare JSON.

    Pair averages (``value``), pairs (``list``) and running totals: of all readings (``reducing``, ``aggregating``)
    and per sub-key (``map``), the sub-key being the device id itself.
    """
    state = BatchState(spark, os.path.join(checkpoint, "device_state_tables"))
    readings = _device_messages(spark, input_topic, checkpoint=checkpoint, **source)

    def run(batch, batch_id):
        with _persisted(batch):
            before = state.previous("devices", batch_id)
            rows = carried_rows.totals_and_pairs(batch, before)
            with _persisted(rows):
                fresh = carried_rows.delivered(rows)
                pairs = fresh.filter(F.col("values").isNotNull())
                for name in DEVICE_STATE_OUTPUTS:
                    out, col = {"value": (pairs, "average"), "list": (pairs, "values")}.get(name, (fresh, "total"))
                    write_batch(out.select(
                        F.lit(name).alias("topic"), F.lit(None).cast("binary").alias("msg_key"),
                        F.encode(wj.encode_bare(col), "UTF-8").alias("msg_value"),
                        F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset"),
                        "deviceId"), output_topics[name], batch_id)
                state.save("devices", batch_id, carried_rows.totals_reached(rows))

    return _run(_start(readings, "device_state", checkpoint, once, trigger_interval, batch_fn=run), once)


def state_handover_job(spark, input_topic, output_topic, checkpoint, *, cutover: datetime, once=True,
                       trigger_interval="10 seconds", **source):
    """Go on with running totals and pairs of a job whose checkpoint is not at hand.

    The first run builds each device's total and half-filled pair from all messages before ``cutover`` (broker time) in one
    batch, which writes nothing. Later messages are streamed from there. Once saved, the state is this job's own, and history
    is not read again. ``input_topic`` must be a path.
    """
    state = BatchState(spark, os.path.join(checkpoint, "handover_state"))
    if state.latest("devices") is None:
        old = decoded(topics.read_topic(spark, input_topic).filter(F.col("kafka_ts") < F.lit(cutover)), keep=[*topics.MESSAGE_ID, "kafka_ts"])
        old = topics.distinct_messages(old.filter(F.col("ok") & F.col("deviceId").isNotNull()).select(
            *topics.MESSAGE_ID, "kafka_ts", "deviceId", "value"))
        state.save("devices", -1, carried_rows.device_totals(old, None))
    readings = _device_messages(spark, input_topic, checkpoint=checkpoint, **source).filter(F.col("kafka_ts") >= F.lit(cutover))

    def run(batch, batch_id):
        with _persisted(batch):
            before = state.previous("devices", batch_id)
            rows = carried_rows.totals_and_pairs(batch, before).withColumnRenamed("values", "pair")
            with _persisted(rows):
                write_batch(carried_rows.delivered(rows).select(*json_message("state", "deviceId", "total", "pair")), output_topic, batch_id)
                state.save("devices", batch_id, carried_rows.totals_reached(rows))

    return _run(_start(readings, "state_handover", checkpoint, once, trigger_interval, batch_fn=run), once)


def pair_average_job(spark, input_topic, output_topic, checkpoint, *, once=True, trigger_interval="10 seconds",
                     **source):
    """Pair averages per device as a stream; a half-filled pair waits in state across a stop and restart."""
    return _device_totals_job(spark, input_topic, output_topic, checkpoint, "pair_average", carried_rows.pairs,
                              json_message("value", "deviceId", "average"), once, trigger_interval, source)


def running_total_job(spark, input_topic, output_topic, checkpoint, *, once=True, trigger_interval="10 seconds",
                      **source):
    """The running total of each device's values as a stream, going on across a stop and restart."""
    return _device_totals_job(spark, input_topic, output_topic, checkpoint, "running_total", carried_rows.running_totals,
                              json_message("total", "deviceId", "total"), once, trigger_interval, source)


def pairs_and_totals_job(spark, input_topic, pair_topic, total_topic, checkpoint, *, once=True,
                         trigger_interval="10 seconds", **source):
    """The outputs of ``pair_average_job`` and ``running_total_job``, from one read of the topic and one state."""
    state = BatchState(spark, os.path.join(checkpoint, "pairs_and_totals_state"))
    readings = _device_messages(spark, input_topic, checkpoint=checkpoint, **source)

    def run(batch, batch_id):
        with _persisted(batch):
            rows = carried_rows.totals_and_pairs(batch, state.previous("devices", batch_id)).drop("values")
            with _persisted(rows):
                fresh = carried_rows.delivered(rows)
                write_batch(fresh.filter(F.col("average").isNotNull()).select(*json_message("value", "deviceId", "average")),
                            pair_topic, batch_id)
                write_batch(fresh.select(*json_message("total", "deviceId", "total")), total_topic, batch_id)
                state.save("devices", batch_id, carried_rows.totals_reached(rows))

    return _run(_start(readings, "pairs_and_totals", checkpoint, once, trigger_interval, batch_fn=run), once)


def _device_totals_job(spark, input_topic, output_topic, checkpoint, name, operator, message, once, trigger_interval,
                       source) -> StreamingQuery:
    state = BatchState(spark, os.path.join(checkpoint, f"{name}_state"))

    def run(batch, batch_id):
        with _persisted(batch):
            before = state.previous("devices", batch_id)
            write_batch(operator(batch, before).select(*message), output_topic, batch_id)
            state.save("devices", batch_id, carried_rows.device_totals(batch, before))

    readings = _device_messages(spark, input_topic, checkpoint=checkpoint, **source)
    return _run(_start(readings, name, checkpoint, once, trigger_interval, batch_fn=run), once)


CHANGE_OUTPUTS = {"a": ("deviceId", "value", "timestamp"), "b": ("deviceId", "value", "timestamp"),
                  "cd": ("deviceId", "valueC", "valueD", "timestamp")}


def change_routing_job(spark, input_topic, output_topics: Mapping[str, str], checkpoint, *, once=True,
                       trigger_interval="10 seconds", **source):
    """Write, per field group, the readings where that group changed, each group to its own topic and schema."""
    state = BatchState(spark, os.path.join(checkpoint, "change_routing_state"))
    quad = _device_messages(spark, input_topic, wj.QUAD_FIELDS, checkpoint=checkpoint, **source)

    def run(batch, batch_id):
        with _persisted(batch):
            before = state.previous("devices", batch_id)
            routed = carried_rows.routed_changes(batch, before)
            with _persisted(routed):
                for name, cols in CHANGE_OUTPUTS.items():
                    write_batch(routed.filter(F.col("output") == name).select(*json_message(name, *cols)),
                                output_topics[name], batch_id)
            state.save("devices", batch_id, carried_rows.last_quads(batch, before))

    return _run(_start(quad, "change_routing", checkpoint, once, trigger_interval, batch_fn=run), once)


def setting_history_job(spark, input_topic, history, checkpoint, *, once=True, trigger_interval="10 seconds", **source):
    """Keep, in the table ``history``, which settings a device had from when until when, and for how many readings.

    Every row that ``change_routing_job`` would write starts a period. A period that a later one ends is added to the ended
    ones and never touched again; only the current periods, one per device and output, are written anew. Read the table with
    ``setting_history``.
    """
    state = BatchState(spark, os.path.join(checkpoint, "setting_state"))
    current = BatchState(spark, os.path.join(history, "current"))
    quad = _device_messages(spark, input_topic, wj.QUAD_FIELDS, checkpoint=checkpoint, **source)

    def run(batch, batch_id):
        with _persisted(batch):
            before, open_periods = state.previous("devices", batch_id), current.previous("periods", batch_id)
            devices = state.save("devices", batch_id, carried_rows.counted_quads(batch, before))
            periods = carried_rows.started_periods(batch, before)
            if open_periods is not None:
                periods = periods.unionByName(open_periods.select(periods.columns))
            with _persisted(periods):
                write_batch(carried_rows.ended_periods(periods), os.path.join(history, "ended"), batch_id)
                lasting = carried_rows.current_periods(periods).join(devices.select("deviceId", "readings"), "deviceId")
                current.save("periods", batch_id, lasting.withColumns({
                    "readings": F.col("readings") - F.col("place") + 1, "valid_to": F.lit(None).cast("timestamp"),
                    "as_of": F.lit(batch_id)}))

    return _run(_start(quad, "setting_history", checkpoint, once, trigger_interval, batch_fn=run), once)


def setting_history(spark: SparkSession, history: str) -> DataFrame:
    """The table of ``setting_history_job`` as its last complete batch left it; ``valid_to`` is null for current periods."""
    current = BatchState(spark, os.path.join(history, "current")).latest("periods")
    ended = spark.read.parquet(os.path.join(history, "ended"))
    newest = current.agg(F.max("as_of")).first()[0]
    rows = ended.filter(F.col("batch_id") <= F.lit(newest)).drop("batch_id").unionByName(current.drop("as_of"))
    return rows.select("output", "deviceId", "kafka_partition", "kafka_offset", "value", "valueC", "valueD",
                       F.col("kafka_ts").alias("valid_from"), "valid_to", "readings")


def silent_device_job(spark, input_topic, alert_topic, return_topic, checkpoint, *, limit_seconds=21_600.0, once=True,
                      trigger_interval="10 seconds", **source):
    """Report devices that send nothing for longer than a limit, and their return.

    The clock is the newest broker time of all devices' readings. As soon as it passes a device's limit, an alert is written,
    and the device's next reading writes a return; both carry the coordinates of the last reading before the silence. State
    is each device's last reading and whether its silence was reported. Times in payloads are microseconds.
    """
    state = BatchState(spark, os.path.join(checkpoint, "silence_state"))
    readings = _device_messages(spark, input_topic, checkpoint=checkpoint, **source)

    def message(topic, *times):
        return json_message(topic, "deviceId", *[F.unix_micros(t).alias(t) for t in times], "last_value")

    def run(batch, batch_id):
        rows = silence.with_last_readings(batch, state.previous("devices", batch_id))
        with _persisted(rows):
            last = silence.last_readings(rows)
            clock = F.timestamp_micros(F.lit(last.agg(F.max(F.unix_micros("kafka_ts"))).first()[0]).cast("bigint"))
            ended = silence.ended_silences(rows, limit_seconds)
            quiet = silence.too_long(F.col("kafka_ts"), clock, limit_seconds)
            lasting = last.filter(quiet & ~F.coalesce("alerted", F.lit(False))).withColumnsRenamed(
                {"kafka_ts": "silent_since", "value": "last_value"})
            with _persisted(ended):
                alerts = ended.filter("not alerted").select(silence.SILENCE).unionByName(lasting.select(silence.SILENCE))
                write_batch(alerts.select(*message("alert", "silent_since")), alert_topic, batch_id)
                write_batch(ended.select(*message("return", "silent_since", "back_at")), return_topic, batch_id)
            state.save("devices", batch_id, last.withColumn("alerted", quiet))

    return _run(_start(readings, "silent_device", checkpoint, once, trigger_interval, batch_fn=run), once)


# --- event-time windows ------------------------------------------------------------------------------------------


def window_job(spark, input_topic, output_topic, checkpoint, *, audit_topic=None, size_ms=windows.FIVE_MINUTES_MS,
               delay_ms=0, once=True, trigger_interval="10 seconds", hot_rows=None, **source):
    """Each device's values per closed event-time window, as JSON; every reading is logged with its value masked.

    The watermark before a reading is the largest timestamp of all earlier readings (minus ``delay_ms``),
    carried across batches in a one-row state table; open windows are carried in another. A reading whose window
    already closed is dropped; a window is written once, when the watermark reaches its end. Both state tables
    are versioned by batch id, so a replayed or restarted batch recomputes exactly the same output.
    """
    state = BatchState(spark, os.path.join(checkpoint, "window_state"))
    audit_topic = audit_topic or os.path.join(checkpoint, "audit")
    hot = hot_rows or windows.seq.DEFAULT_HOT_ROWS
    msgs = stream_messages(spark, input_topic, checkpoint=checkpoint, **source).filter("ok").select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "deviceId", "value", "timestamp")

    def run(everything, batch_id):
        with _persisted(everything):
            write_batch(transforms.masked_log_lines(everything), audit_topic, batch_id)
            batch = everything.filter(F.col("deviceId").isNotNull())
            prev_wm = state.previous("watermark", batch_id)
            prev_windows = state.previous("windows", batch_id)
            wm_before = prev_wm.first()["watermark"] if prev_wm is not None else None
            seed = F.lit(wm_before).cast("bigint") if wm_before is not None else None
            top, rows = batch.agg(F.max("timestamp"), F.count(F.lit(1))).first()
            marked = windows.mark_late(batch, size_ms=size_ms, delay_ms=delay_ms, hot_rows=hot,
                                       prior_watermark=seed, rows=rows)
            start = windows.window_start(F.col("timestamp"), size_ms)
            entry = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic", F.col("value").alias("_v"))
            fresh = (marked.filter(~F.col("late")).groupBy("deviceId", start.alias("startTime"))
                     .agg(F.collect_set(entry).alias("entries")))
            if prev_windows is not None:
                still_open = prev_windows.filter(~F.col("closed")).drop("closed")
                fresh = fresh.unionByName(still_open).groupBy("deviceId", "startTime").agg(
                    F.array_distinct(F.flatten(F.collect_list("entries"))).alias("entries"))
            candidates = [x for x in (wm_before, top) if x is not None]
            wm_now = max(candidates) if candidates else None
            state.save("watermark", batch_id, spark.createDataFrame([(wm_now,)], "watermark bigint"))
            limit = (wm_now - delay_ms) if wm_now is not None else None
            closes = F.col("startTime") + F.lit(size_ms) <= F.lit(limit) if limit is not None else F.lit(False)
            emitted = state.save("windows", batch_id, fresh.withColumn("closed", closes)).filter("closed").select(
                "deviceId", "startTime", (F.col("startTime") + F.lit(size_ms)).alias("endTime"),
                F.transform(F.array_sort("entries"), lambda e: e["_v"]).alias("value"))
            write_batch(emitted.select(
                F.lit("windows").alias("topic"), F.lit(None).cast("binary").alias("msg_key"),
                F.encode(wj.encode_object("deviceId", "startTime", "endTime", "value"), "UTF-8").alias("msg_value")),
                output_topic, batch_id)

    return _run(_start(msgs, "window", checkpoint, once, trigger_interval, batch_fn=run), once)


# --- metrics ---------------------------------------------------------------------------------------------------------


def observability_job(spark, input_topic, metrics_dir, checkpoint, *, last_n=500, once=True,
                      trigger_interval="10 seconds", **source):
    """Message counts, ValueSpread of the last ``last_n`` values and a value histogram, as metric tables.

    State carried across batches: the count, the last ``last_n`` readings (a distributed top-k merge of the
    previous ones with the batch) and the histogram's count per truncated value. No topic is written; each batch adds
    a version of the table ``metrics`` below ``metrics_dir``, where the newest two stay.
    """
    state = BatchState(spark, os.path.join(checkpoint, "observability_state"))
    published = BatchState(spark, metrics_dir)
    msgs = stream_messages(spark, input_topic, checkpoint=checkpoint, **source).filter("ok").select(*topics.ARRIVAL_ORDER, "value")

    def run(batch, batch_id):
        with _persisted(batch):
            last = batch
            prev_last = state.previous("last", batch_id)
            if prev_last is not None:
                last = last.unionByName(prev_last)
            last = state.save("last", batch_id, last.orderBy(
                *[F.col(c).desc() for c in topics.ARRIVAL_ORDER]).limit(last_n))
            hist = batch.groupBy(metrics.trunc_int(F.col("value")).alias("t")).agg(F.count(F.lit(1)).alias("n"))
            prev_hist = state.previous("histogram", batch_id)
            if prev_hist is not None:
                hist = hist.unionByName(prev_hist).groupBy("t").agg(F.sum("n").alias("n"))
            hist = state.save("histogram", batch_id, hist)
            published.save("metrics", batch_id, observability_metrics(hist, last))

    return _run(_start(msgs, "observability", checkpoint, once, trigger_interval, batch_fn=run), once)


def observability_metrics(hist: DataFrame, last: DataFrame) -> DataFrame:
    """Metric rows from a histogram of truncated values (t, n) and the last readings."""
    total = hist.agg(F.sum("n").cast("double").alias("value"))
    counts = total.select(F.inline(F.array(
        F.struct(F.lit("CountOfMessages").alias("metric"), F.col("value")),
        F.struct(F.lit("MessagesProcessed").alias("metric"), F.col("value")))))
    spread = metrics.recent_quantiles(last).select(
        F.concat(F.lit("ValueSpread_"), F.col("statistic")).alias("metric"), "value")
    histogram = metrics.histogram_from_counts(hist)
    name = (F.when(F.col("kind") == "quantile", F.concat(F.lit("Histogram_q"), F.col("q").cast("string")))
            .when(F.col("bound").isNull(), F.lit("Histogram_all"))
            .otherwise(F.concat(F.lit("Histogram_le_"), F.col("bound").cast("bigint").cast("string"))))
    return counts.unionByName(spread).unionByName(histogram.select(name.alias("metric"), "value"))


def approx_quantiles_job(spark, input_topic, metrics_dir, checkpoint, *, once=True, trigger_interval="30 seconds",
                         **source):
    """Streaming approximate quantiles per device and hour of event time; late readings are included.

    A streaming aggregation without a watermark updates every group for ever; each batch writes the full
    current table as a new version.
    """
    state = BatchState(spark, metrics_dir)
    readings = stream_messages(spark, input_topic, checkpoint=checkpoint, **source).filter("ok").filter(F.col("deviceId").isNotNull())
    agg = metrics.approx_quantiles(readings)

    def run(batch, batch_id):
        state.save("approx_quantiles", batch_id, batch)

    return _run(_start(agg, "approx_quantiles", checkpoint, once, trigger_interval, batch_fn=run,
                       output_mode="complete"), once)
