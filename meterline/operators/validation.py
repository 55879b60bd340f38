"""Strict ingestion: good readings, dead letters, reject reasons, schema drift and re-delivery reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import wire_json as wj
from meterline.sources.topics import MESSAGE_ID, distinct_messages

COORDS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]


def decoded(topic_df: DataFrame, fields=wj.READING_FIELDS, keep: Sequence[str] = COORDS,
            ignore_unknown: bool = False) -> DataFrame:
    """Every message with ``ok``, ``reason`` and the decoded fields (null on bad messages).

    The struct is computed in a projection, where common-subexpression elimination parses each payload once,
    and then passed through a one-element ``inline`` generator: a later filter on ``ok`` cannot be pushed below
    a generator, so the parse is not repeated in the filter.
    """
    d = topic_df.select(*keep, wj.decode_strict(F.col("msg_value"), fields, ignore_unknown).alias("_d"))
    return d.select(*keep, F.inline(F.array(F.col("_d"))))


def good_readings(topic_df: DataFrame, fields=wj.READING_FIELDS, keep: Sequence[str] = COORDS,
                  distinct: bool = True, on_bad: str = "skip") -> DataFrame:
    """Typed rows of the good messages, one per distinct message.

    ``on_bad='skip'`` leaves bad messages out; ``'fail'`` fails the run on the first bad message it meets,
    naming its coordinates and reason (the strict behaviour of a job that must not lose data silently).
    Decoding happens before copies are removed, so only the message id, the kept columns and the decoded fields
    are shuffled, never the raw payloads.
    """
    if on_bad not in ("skip", "fail"):
        raise ValueError("on_bad must be 'skip' or 'fail'")
    names = [n for n, _ in fields]
    d = decoded(topic_df, fields, list(dict.fromkeys([*keep, "kafka_partition", "kafka_offset"])))
    if on_bad == "fail":
        message = F.format_string("undecodable message at partition %d offset %d: %s",
                                  F.col("kafka_partition"), F.col("kafka_offset"), F.col("reason"))
        d = d.withColumn("ok", F.when(F.col("ok"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    d = d.filter("ok").select(*keep, *names)
    return distinct_messages(d) if distinct else d


def read_json_topic(topic_df: DataFrame, fields=wj.READING_FIELDS, on_bad: str = "skip") -> DataFrame:
    """A topic of JSON messages (batch or stream) as typed rows: coordinates, ``kafka_ts`` and the fields.

    Every message that does not match the declared fields exactly is left out, or fails the run with
    ``on_bad='fail'``. Re-delivered copies appear once.
    """
    return good_readings(topic_df, fields, on_bad=on_bad)


def drop_malformed(topic_df: DataFrame, fields=wj.READING_FIELDS, metric: str = "FailedMessagesProcessed"):
    """Good readings, observed with ``metric`` = the number of bad distinct messages.

    Returns ``(good_rows, observation)``; the count is available from ``observation.get`` after an action on
    the returned DataFrame and is a total over the whole input whatever the partitioning.
    """
    from pyspark.sql import Observation

    obs = Observation(metric)
    all_msgs = distinct_messages(decoded(topic_df, fields, COORDS))
    watched = all_msgs.observe(obs, F.count_if(~F.col("ok")).alias(metric))
    names = [n for n, _ in fields]
    return watched.filter("ok").select(*COORDS, *names), obs


def dead_letter_split(topic_df: DataFrame, fields=wj.READING_FIELDS) -> DataFrame:
    """One row per distinct message with ``outcome`` 'good' or 'dead', the decoded fields (null when dead) and
    the original ``msg_key`` and ``msg_value`` bytes, so a dead letter can be replayed unchanged."""
    names = [n for n, _ in fields]
    d = decoded(topic_df, fields, ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value"])
    out = d.select("topic", "kafka_partition", "kafka_offset",
                   F.when(F.col("ok"), F.lit("good")).otherwise(F.lit("dead")).alias("outcome"),
                   *names, "msg_key", "msg_value")
    return distinct_messages(out)


def rejected_by_partition(topic_df: DataFrame, fields=wj.READING_FIELDS) -> DataFrame:
    """Bad distinct messages per ``(kafka_partition, reason)``.

    Copies are removed on the message id first (a balanced shuffle), then counted with map-side combining, so a
    reason that covers many messages never funnels them into one task.
    """
    d = decoded(topic_df, fields, ["topic", "kafka_partition", "kafka_offset"]).filter(~F.col("ok"))
    d = distinct_messages(d.select("topic", "kafka_partition", "kafka_offset", "reason"))
    return d.groupBy("kafka_partition", "reason").agg(F.count(F.lit(1)).alias("messages"))


def unknown_fields(topic_df: DataFrame, fields=wj.READING_FIELDS, device_field: str = "deviceId") -> DataFrame:
    """Per top-level key outside the declared fields: messages holding it, distinct string device ids among them,
    first and last broker time. Only payloads that are one strict JSON object are inspected.

    The cheap key listing runs on every message; the strict validity check and the device lookup run only on
    the few messages that have an unknown key.
    """
    names = [n for n, _ in fields]
    text = F.col("msg_value").cast("string")
    keys = F.json_object_keys(text)
    odd = topic_df.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_value",
                          F.array_except(keys, F.array(*[F.lit(n) for n in names])).alias("_unknown"))
    odd = odd.filter(F.coalesce(F.size("_unknown") > 0, F.lit(False)))
    odd = odd.filter(wj.is_json_object(F.col("msg_value")))
    dev_v = F.try_variant_get(F.try_parse_json(text), f"$.{device_field}", "variant")
    device = F.when(F.schema_of_variant(dev_v) == "STRING", F.variant_get(dev_v, "$", "string"))
    exploded = odd.select("topic", "kafka_partition", "kafka_offset", "kafka_ts",
                          F.explode(F.array_distinct("_unknown")).alias("field"), device.alias("_dev"))
    # One row per (message, field) after removing copies; then counts combine map-side per field, and devices
    # are counted from the distinct (field, device) pairs, so a common field never lands in a single task.
    per_msg = exploded.groupBy("field", "topic", "kafka_partition", "kafka_offset", "_dev").agg(
        F.first("kafka_ts").alias("kafka_ts"))
    counts = per_msg.groupBy("field").agg(F.count(F.lit(1)).alias("messages"), F.min("kafka_ts").alias("first_seen"),
                                         F.max("kafka_ts").alias("last_seen"))
    devices = per_msg.filter(F.col("_dev").isNotNull()).groupBy("field", "_dev").agg(F.lit(1).alias("_one")) \
        .groupBy("field").agg(F.count(F.lit(1)).alias("devices"))
    return counts.join(devices, "field", "left").select(
        "field", "messages", F.coalesce(F.col("devices"), F.lit(0)).cast("bigint").alias("devices"),
        "first_seen", "last_seen")


def redelivered(topic_df: DataFrame, retry_window_s: int = 5) -> DataFrame:
    """Re-delivered copies and producer retries of a topic dump.

    ``copies`` is a message's rows minus one. A distinct message is a retry when an earlier message of the same
    partition, at most ``retry_window_s`` seconds earlier by broker time, has identical key, payload and headers;
    ``retry_of`` is the lowest such offset. Messages are grouped by exact content, and within a group a range
    frame over broker time finds the earliest match, so no pairs are formed. Broker time never goes back within
    a partition, so the frame's earliest row is also the lowest offset.
    """
    # Copies share every column, so the content columns can be grouping keys: a hash aggregate, no sort.
    per_msg = topic_df.groupBy(*MESSAGE_ID, "msg_key", "msg_value", "headers").agg(
        (F.count(F.lit(1)) - 1).alias("copies"), F.first("kafka_ts").alias("kafka_ts"))
    w = (Window.partitionBy("topic", "kafka_partition", "msg_key", "msg_value", "headers")
         .orderBy(F.unix_micros("kafka_ts")).rangeBetween(-retry_window_s * 1_000_000, 0))
    earliest = F.min("kafka_offset").over(w)
    out = per_msg.withColumn("retry_of", F.when(earliest < F.col("kafka_offset"), earliest))
    return out.filter((F.col("copies") > 0) | F.col("retry_of").isNotNull()).select(
        "kafka_partition", "kafka_offset", "copies", "retry_of")
