"""Topic tables: reading them as batches or streams, message identity, replay from offsets or from a time.

A topic table holds one row per delivered message with the columns a consumer sees. A message is identified by
``(topic, kafka_partition, kafka_offset)``; a re-delivered copy repeats every column, so removing copies is a
distinct on those three columns. Arrival order within the whole topic is ``(kafka_ts, kafka_partition,
kafka_offset)``.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])),
        ),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


# A topic as one consumer received it: a message may be delivered several times, each time under a new id.
DELIVERY_SCHEMA = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("received_ts", T.TimestampType()),
                                *TOPIC_SCHEMA.fields])


def read_topic(spark: SparkSession, path: str, *, stream: bool = False, max_files_per_trigger: int | None = None,
               schema: T.StructType = TOPIC_SCHEMA) -> DataFrame:
    """Read a topic table from its earliest retained message, as a batch or as a stream.

    ``path`` is a Parquet file or folder. A stream reads with a fixed ``schema`` (no inference) and can be
    bounded per micro-batch with ``max_files_per_trigger``.
    """
    if not stream:
        return spread_input(spark.read.parquet(path))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # A single-file topic is watched as a one-name glob, so that the stream source lists the folder itself.
        path = os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")
    return reader.parquet(path)


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType)


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores (a small file of one row group).

    Decoding is the costly per-row step, so an under-split input is round-robin repartitioned once; a large
    input already has many splits and is left alone (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def distinct_messages(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies: one row per ``(topic, kafka_partition, kafka_offset)``.

    Copies repeat every column, so whichever row survives is the same. Variable-width columns join the message
    id as grouping keys and fixed-width ones are taken with ``first``, which keeps the aggregate hash-based with
    map-side combining (a ``first`` over strings would force a sort). Doubles are never grouping keys, so
    ``-0.0`` and NaN come through untouched. Callers project away unneeded columns first.
    """
    if df.isStreaming:
        return df.dropDuplicates(MESSAGE_ID)
    # Grouping keys normalise -0.0 and NaN, so any column holding floating-point values is carried by ``first``.
    carried = [f.name for f in df.schema.fields
               if f.name not in MESSAGE_ID and (isinstance(f.dataType, _FIXED_WIDTH) or _has_float(f.dataType))]
    keys = [c for c in df.columns if c not in carried]
    if not carried:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in carried]).select(*df.columns)


def _has_float(t: T.DataType) -> bool:
    if isinstance(t, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(t, T.StructType):
        return any(_has_float(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return _has_float(t.elementType)
    if isinstance(t, T.MapType):
        return _has_float(t.keyType) or _has_float(t.valueType)
    return False


def write_topic(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Append messages (``topic, msg_key, msg_value`` and any extra columns) to a Parquet topic folder."""
    messages.write.mode(mode).parquet(path)


OUTPUT_SCHEMA = "topic STRING, msg_key BINARY, msg_value BINARY, src_partition INT, src_offset BIGINT"


def follow_output(spark: SparkSession, folder: str) -> DataFrame:
    """The output topic of one job as a stream for the next.

    A message keeps the coordinates of the one it was made from, so that a batch which the first job writes again
    counts once. Its broker time is that of its file.
    """
    return spark.readStream.schema(OUTPUT_SCHEMA).parquet(folder).select(
        "topic", F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset"),
        F.col("_metadata.file_modification_time").alias("kafka_ts"), "msg_key", "msg_value",
        F.lit(None).cast(TOPIC_SCHEMA["headers"].dataType).alias("headers"))


def json_messages(df: DataFrame, cols: list[str], *, topic: str = "output", key: Column | None = None) -> DataFrame:
    """One JSON message per row: the payload is an object of ``cols`` (nulls written as ``null``), or a bare
    number or array when ``cols`` has a single column; the key is null unless given. Source coordinates, when
    present, are kept as ``src_partition`` and ``src_offset``."""
    from meterline.functions import wire_json as wj

    payload = wj.encode_bare(cols[0]) if len(cols) == 1 else wj.encode_object(*cols)
    extra = [F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset")] \
        if {"kafka_partition", "kafka_offset"} <= set(df.columns) else []
    return df.select(F.lit(topic).alias("topic"), (key if key is not None else F.lit(None).cast("binary")).alias("msg_key"),
                     F.encode(payload, "UTF-8").alias("msg_value"), *extra)


def write_json_topic(df: DataFrame, path: str, cols: list[str], *, topic: str = "output") -> None:
    """Write one JSON message per row, with a null key, to the topic folder at ``path``."""
    write_topic(json_messages(df, cols, topic=topic), path)


def write_keyed_topic(df: DataFrame, path: str, cols: list[str], key: str, *, topic: str = "output") -> DataFrame:
    """Write JSON messages keyed by the UTF-8 bytes of column ``key`` (which stays in the payload).

    Rows whose key is null cannot be keyed; they are not written and are returned as the side output.
    """
    keyed = df.filter(F.col(key).isNotNull())
    write_topic(json_messages(keyed, cols, topic=topic, key=F.encode(F.col(key), "UTF-8")), path)
    return df.filter(F.col(key).isNull())


def from_kafka(df: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source (batch or stream) under the topic columns; missing headers are null."""
    headers = F.col("headers") if "headers" in df.columns else F.lit(None)
    return df.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_ts"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                     headers.cast(TOPIC_SCHEMA["headers"].dataType).alias("headers"))


# Tasks that compare whole messages, for each task that reads them.
TASKS_PER_SPLIT = 4


def _whole_messages_once(df: DataFrame) -> DataFrame:
    """``distinct_messages`` for messages with their payloads, which a task holds in memory while it looks for copies.

    The messages are dealt out by id over tasks whose number grows with the topic, so that none has to hold more in a larger one.
    """
    tasks = max(TASKS_PER_SPLIT * df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return distinct_messages(df.repartition(tasks, *MESSAGE_ID))


def replay_topic(df: DataFrame, starting_offsets: Mapping[int, int], default: str = "earliest") -> DataFrame:
    """Messages at or after a starting offset per partition (see ``from_offsets``), each distinct message once."""
    return _whole_messages_once(from_offsets(df, starting_offsets, default))


def from_offsets(df: DataFrame, starting_offsets: Mapping[int, int], default: str = "earliest") -> DataFrame:
    """Messages of a batch or stream at or after a starting offset per partition.

    ``starting_offsets`` maps a partition to its first offset; partitions not in it start at ``default``:
    ``'earliest'`` (everything retained) or ``'latest'`` (nothing). A start inside an offset gap begins at the next
    existing offset and a start past the end gives nothing, which a ``>=`` comparison does by itself. The
    condition is a plain predicate on two columns, so it is pushed into the Parquet scan.
    """
    if default not in ("earliest", "latest"):
        raise ValueError("default must be 'earliest' or 'latest'")
    cond = None
    for partition, start in starting_offsets.items():
        term = (F.col("kafka_partition") == F.lit(int(partition))) & (F.col("kafka_offset") >= F.lit(int(start)))
        cond = term if cond is None else cond | term
    listed = F.col("kafka_partition").isin([int(p) for p in starting_offsets]) if starting_offsets else F.lit(False)
    if default == "earliest":
        rest = ~listed
        cond = rest if cond is None else cond | rest
    elif cond is None:
        cond = F.lit(False)
    return df.filter(cond)


POSITIONS = "kafka_partition int, start_offset bigint, start_ts timestamp"


def start_positions(messages: DataFrame, starts: Mapping[int, int | str | datetime],
                    default: str | datetime = "earliest") -> list[tuple[int, int | None, datetime | None]]:
    """Fix where each partition of a topic starts, as rows of ``POSITIONS``.

    A start is an offset, ``'earliest'``, ``'latest'`` (only messages that arrive from now on) or an instant (from the
    first message at or after it; if there is none yet, from the first that arrives). ``default`` holds for all other
    partitions. A partition without a row starts at its first message, also one that appears later.
    """
    named = [*starts.values(), default]
    if not all(isinstance(s, (int, datetime)) or s in ("earliest", "latest") for s in named):
        raise ValueError("a start is an offset, an instant, 'earliest' or 'latest'")
    instants = sorted({s for s in named if isinstance(s, datetime)})
    found = {}
    if instants or "latest" in named:
        firsts = [F.min(F.when(F.col("kafka_ts") >= F.lit(t), F.col("kafka_offset"))).alias(f"_{i}") for i, t in enumerate(instants)]
        # One row per partition of the topic.
        stats = messages.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("_last"), *firsts).collect()
        found = {r["kafka_partition"]: r for r in stats}
    rows = []
    for partition in sorted({*found, *starts}):
        start = starts.get(partition, default)
        here = found.get(partition)
        if isinstance(start, datetime):
            offset = here[f"_{instants.index(start)}"] if here else None
            rows.append((partition, offset, start if offset is None else None))
        elif start == "latest" and here:
            rows.append((partition, here["_last"] + 1, None))
        elif isinstance(start, int):
            rows.append((partition, start, None))
    return rows


def from_positions(df: DataFrame, positions: Sequence[tuple[int, int | None, datetime | None]]) -> DataFrame:
    """Messages of a batch or stream at or after the positions that ``start_positions`` fixed."""
    for column, place in (("kafka_offset", 1), ("kafka_ts", 2)):
        entries = [F.lit(v) for p in positions if p[place] is not None for v in (p[0], p[place])]
        if entries:
            first = F.try_element_at(F.create_map(*entries), F.col("kafka_partition"))
            df = df.filter(F.coalesce(F.col(column) >= first, F.lit(True)))
    return df


def replay_from_time(df: DataFrame, start: str | Column) -> DataFrame:
    """Messages from the first one per partition whose broker time is at or after ``start``.

    Broker time never goes back within a partition in offset order, so the per-partition start offset is the
    lowest offset with ``kafka_ts >= start`` and the replay is exactly the distinct messages with
    ``kafka_ts >= start``. The filter is pushed into the scan; no per-partition lookup is needed.
    """
    start_col = start if isinstance(start, Column) else F.lit(start).cast("timestamp")
    return _whole_messages_once(df.filter(F.col("kafka_ts") >= start_col))


def start_offsets_for_time(df: DataFrame, start: str) -> DataFrame:
    """Per partition, the first offset whose broker time is at or after ``start`` (for committing offsets)."""
    return (
        df.filter(F.col("kafka_ts") >= F.lit(start).cast("timestamp"))
        .groupBy("topic", "kafka_partition")
        .agg(F.min("kafka_offset").alias("start_offset"))
    )
