"""Row-wise transforms: constant tags, threshold labels, masked audit lines and event time.

All are plain column expressions, so they fuse into the scan's whole-stage code and never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Threshold labels and their inclusive upper bounds, as the classification step writes them.
STATUS_LABELS = ("Value is too low", "Value is acceptable", "Value is too high")
STATUS_BOUNDS = (50.0, 100.0)

# Epoch-millisecond range that a TIMESTAMP (microseconds in a long) can hold.
_MS_MIN, _MS_MAX = -9223372036854775, 9223372036854775


def tag_events(df: DataFrame, **fields: str) -> DataFrame:
    """Keep every column and add constant string columns, by default ``extraField = 'ExtraFieldValue'``."""
    fields = fields or {"extraField": "ExtraFieldValue"}
    return df.withColumns({name: F.lit(value) for name, value in fields.items()})


def status_of(value: Column, bounds: Sequence[float] = STATUS_BOUNDS, labels: Sequence[str] = STATUS_LABELS) -> Column:
    """Label by inclusive upper bounds; anything above the last bound, NaN included, gets the last label."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = value <= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def classify_by_threshold(df: DataFrame, value: str = "value", bounds: Sequence[float] = STATUS_BOUNDS,
                          labels: Sequence[str] = STATUS_LABELS, out: str = "status") -> DataFrame:
    """Add a status label from two inclusive thresholds (defaults 50 and 100)."""
    return df.withColumn(out, status_of(F.col(value), bounds, labels))


def masked_line(fields: Sequence[str], masked: Sequence[str] = ("value",)) -> Column:
    """An audit line ``'DeviceId: d, Value: ***, Timestamp: 0'``: each field by its capitalised name, masked
    fields as ``***`` and nulls as ``null``. A masked value never enters the expression."""
    parts = []
    for i, name in enumerate(fields):
        label = name[:1].upper() + name[1:]
        shown = F.lit("***") if name in masked else F.coalesce(F.col(name).cast("string"), F.lit("null"))
        parts += [F.lit(("" if i == 0 else ", ") + label + ": "), shown]
    return F.concat(*parts)


def masked_log_lines(df: DataFrame, fields: Sequence[str] = ("deviceId", "value", "timestamp"),
                     masked: Sequence[str] = ("value",), keep: Sequence[str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """The audit-log projection of a reading stream: ``keep`` columns and ``line``."""
    return df.select(*keep, masked_line(fields, masked).alias("line"))


def event_time(ts_ms: Column) -> Column:
    """The instant ``ts_ms`` milliseconds after the epoch (UTC), null where a TIMESTAMP cannot hold it."""
    return F.when(ts_ms.between(_MS_MIN, _MS_MAX), F.timestamp_millis(ts_ms))


def with_event_time(df: DataFrame, ts: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add an event-time column from an epoch-millisecond field; nothing is corrected, so seconds stay in 1970."""
    return df.withColumn(out, event_time(F.col(ts)))


def utc_day(ts_ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    return F.to_date(event_time(ts_ms))
