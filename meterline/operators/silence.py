"""Silences: stretches longer than a limit in which a device sends nothing.

Rows are readings in arrival order with ``deviceId, value`` and the arrival columns. A table of last readings, one per
device, links one part of a stream to the next; its column ``alerted`` says whether the silence after the reading has been
reported. Time is broker time throughout. A device is known from its first reading on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators import sequence as seq

LAST = ["value", *seq.ARRIVAL, "alerted"]
SILENCE = ["deviceId", "kafka_partition", "kafka_offset", "silent_since", "last_value"]


def too_long(since: Column, until: Column, limit_seconds: float) -> Column:
    """Whether more than the limit lies between two times; exactly the limit is no silence."""
    return F.unix_micros(until) - F.unix_micros(since) > F.lit(round(limit_seconds * 1_000_000))


def with_last_readings(readings: DataFrame, last: DataFrame | None) -> DataFrame:
    """The readings and, before them, each device's last earlier one; ``alerted`` is null on the readings themselves."""
    rows = readings.select("deviceId", "value", *seq.ARRIVAL, F.lit(None).cast("boolean").alias("alerted"))
    return rows if last is None else rows.unionByName(last.select("deviceId", *LAST))


def ended_silences(rows: DataFrame, limit_seconds: float, hot_rows: int = seq.DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per silence that a reading ends: the reading before it, ``back_at``, and whether it was ``alerted``."""
    keys = ["deviceId"]
    linked = seq.with_previous(seq.assign_slices(rows, keys, hot_rows=hot_rows), keys, LAST)
    before = F.col("_prev")
    return linked.filter(F.col("alerted").isNull() & too_long(before["kafka_ts"], F.col("kafka_ts"), limit_seconds)).select(
        "deviceId", before["kafka_partition"].alias("kafka_partition"), before["kafka_offset"].alias("kafka_offset"),
        before["kafka_ts"].alias("silent_since"), before["value"].alias("last_value"), F.col("kafka_ts").alias("back_at"),
        F.coalesce(before["alerted"], F.lit(False)).alias("alerted"))


def last_readings(rows: DataFrame) -> DataFrame:
    """Each device's last row."""
    last = rows.groupBy("deviceId").agg(F.max_by(F.struct(*LAST), F.struct(*seq.ARRIVAL)).alias("_last"))
    return last.select("deviceId", "_last.*")
