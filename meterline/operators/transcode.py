"""Transcoding between JSON topics and registry-framed Avro topics, as DataFrame operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import avro_wire as av
from meterline.functions import wire_json as wj
from meterline.sources.topics import distinct_messages

OUTCOMES = ("good", "no_frame", "unknown_schema", "bad_body")


def decode_avro_topic(topic_df: DataFrame, schemas: Mapping[int, str],
                      reader: Sequence[tuple[str, str]] = av.READER_FIELDS) -> DataFrame:
    """Every distinct message with ``schema_id``, ``outcome`` (one of ``OUTCOMES``) and the reader's fields.

    The frame is split natively; the body is decoded with the writer schema of its id, fields matched by name.
    Decoded columns are flat, so removing copies stays a hash aggregate and doubles keep their sign.
    """
    names = [n for n, _ in reader]
    sid = av.frame_schema_id(F.col("msg_value"))
    d = topic_df.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_value", sid.alias("schema_id"))
    d = d.withColumn("_d", av.decode_column(F.col("schema_id"), av.frame_body(F.col("msg_value")), schemas, reader))
    d = d.select("*", F.col("_d.ok").alias("_ok"), *[F.col(f"_d.{n}").alias(n) for n in names]).drop("_d")
    known = F.col("schema_id").isin(list(schemas)) if schemas else F.lit(False)
    outcome = (F.when(F.col("_ok"), F.lit("good"))
               .when(F.col("schema_id").isNull(), F.lit("no_frame"))
               .when(~known, F.lit("unknown_schema"))
               .otherwise(F.lit("bad_body")))
    return distinct_messages(d.withColumn("outcome", outcome).drop("_ok"))


def read_avro_topic(topic_df: DataFrame, schemas: Mapping[int, str],
                    reader: Sequence[tuple[str, str]] = av.READER_FIELDS) -> DataFrame:
    """Typed rows of the good Avro messages: coordinates, ``kafka_ts``, ``schema_id`` and the reader's fields."""
    names = [n for n, _ in reader]
    d = decode_avro_topic(topic_df, schemas, reader)
    return d.filter(F.col("outcome") == "good").select("topic", "kafka_partition", "kafka_offset", "kafka_ts",
                                                       "schema_id", *names)


def avro_to_json(topic_df: DataFrame, schemas: Mapping[int, str],
                 reader: Sequence[tuple[str, str]] = av.READER_FIELDS) -> DataFrame:
    """Good Avro messages re-encoded field for field as JSON ``payload`` (fields the reader lacks are dropped)."""
    names = [n for n, _ in reader]
    good = read_avro_topic(topic_df, schemas, reader)
    return good.select("kafka_partition", "kafka_offset", wj.encode_object(*names).alias("payload"), *names)


def json_to_avro(readings: DataFrame, schema_id: int, schema_text: str) -> tuple[DataFrame, DataFrame]:
    """Readings encoded as registry-framed Avro under ``schema_id``: ``(encoded, unencodable)``.

    Columns are taken by the writer schema's field names. The schema has no null branch, so rows with a null
    field cannot be encoded; they form the second, side output.
    """
    fields = [n for n, _ in av.writer_fields(schema_text)]
    any_null = F.lit(False)
    for n in fields:
        any_null = any_null | F.col(n).isNull()
    framed = av.encode_framed(schema_id, schema_text, [F.col(n) for n in fields])
    encoded = readings.filter(~any_null).select("kafka_partition", "kafka_offset", framed.alias("avro_value"))
    return encoded, readings.filter(any_null)
