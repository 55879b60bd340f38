"""First deliveries of messages that a consumer may receive again, remembering only the newest of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators import sequence as seq

# What makes two deliveries the same message. Payloads are never compared.
MESSAGE = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]
RECEIPT = ["received_ts", "delivery_id"]


def first_deliveries(deliveries: DataFrame, horizon_seconds: float, newest: Column | None = None,
                     seen: DataFrame | None = None, hot_rows: int = seq.DEFAULT_HOT_ROWS) -> DataFrame:
    """Deliveries that are passed on, with ``outcome``: the first of each message, and expired ones.

    Deliveries are taken in the order of receipt. One is ``'expired'`` if its broker time lies more than the horizon
    below the newest broker time of all deliveries before it, as nobody remembers then whether it is a copy. Any other
    is a ``'message'`` if it is its message's first, else it is left out. ``newest`` and ``seen`` (columns
    ``MESSAGE``) carry over what came before ``deliveries``, so cutting a stream differently changes no row.
    """
    placed = seq.with_max_before(deliveries, "kafka_ts", "_newest", RECEIPT, hot_rows, newest)
    expired = F.coalesce(F.col("kafka_ts") < F.col("_newest") - F.make_dt_interval(secs=F.lit(float(horizon_seconds))),
                         F.lit(False))
    marked = placed.withColumn("outcome", F.when(expired, F.lit("expired")).otherwise(F.lit("message"))).drop("_newest")
    valid = marked.filter(F.col("outcome") == "message")
    # Only ids travel here; a message delivered very often shrinks to one row per task first.
    firsts = valid.groupBy(*MESSAGE).agg(F.min(F.struct(*RECEIPT)).alias("_first"))
    if seen is not None:
        firsts = firsts.join(seen, MESSAGE, "left_anti")
    firsts = firsts.select(F.col("_first.delivery_id").alias("delivery_id"))
    return valid.join(firsts, "delivery_id", "left_semi").unionByName(marked.filter(F.col("outcome") == "expired"))


def remembered(passed: DataFrame, seen: DataFrame | None, newest: Column, horizon_seconds: float) -> DataFrame:
    """The messages that a later delivery may still be a copy of."""
    known = passed.filter(F.col("outcome") == "message").select(*MESSAGE)
    known = known if seen is None else known.unionByName(seen)
    return known.filter(F.col("kafka_ts") >= newest - F.make_dt_interval(secs=F.lit(float(horizon_seconds))))
