"""Stream metrics as data: message counts, recent-value quantiles and value histograms.

Metrics are computed over the whole input (or per key), never per task, so they do not depend on partitioning.
On a stream the same numbers come from ``observe`` and streaming aggregations (see ``meterline.streaming``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators import sequence as seq

ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
# Quantiles reported as ValueSpread, with their statistic names.
SPREAD_QUANTILES = (("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p98", 0.98), ("p99", 0.99), ("p999", 0.999))
# Bucket bounds and quantiles of the value histogram.
HISTOGRAM_BOUNDS = (0, 25, 50, 75, 100, 125, 150)
HISTOGRAM_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

_L_MAX, _L_MIN = 9223372036854775807, -9223372036854775808
_I_MAX, _I_MIN = 2147483647, -2147483648


def trunc_long(v: Column) -> Column:
    """Truncate toward zero to a 64-bit integer as Java's ``(long)`` does: saturate, NaN gives 0."""
    return (F.when(F.isnan(v), F.lit(0).cast("bigint"))
            .when(v >= F.lit(9.223372036854775807e18), F.lit(_L_MAX))
            .when(v <= F.lit(-9.223372036854775808e18), F.lit(_L_MIN))
            .otherwise(v.cast("bigint")))


def trunc_int(v: Column) -> Column:
    """Truncate toward zero to a 32-bit integer as Java's ``(int)`` does: saturate, NaN gives 0."""
    return (F.when(F.isnan(v), F.lit(0))
            .when(v >= F.lit(float(_I_MAX)), F.lit(_I_MAX))
            .when(v <= F.lit(float(_I_MIN)), F.lit(_I_MIN))
            .otherwise(v.cast("int")))


def count_messages(readings: DataFrame) -> DataFrame:
    """The reading count as counter ``CountOfMessages`` and gauge ``MessagesProcessed`` (equal by construction)."""
    n = readings.agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.inline(F.array(
        F.struct(F.lit("CountOfMessages").alias("metric"), F.col("n").alias("value")),
        F.struct(F.lit("MessagesProcessed").alias("metric"), F.col("n").alias("value")),
    )))


def spread_quantile(sorted_xs: Column, q: float) -> Column:
    """Interpolate at position ``q * (n + 1)`` of a sorted array, clamped to the ends (1-based positions)."""
    n = F.size(sorted_xs)
    p = F.lit(q) * (n + 1)
    lo = F.floor(p).cast("int")
    x_lo = F.element_at(sorted_xs, F.greatest(lo, F.lit(1))).cast("double")
    x_hi = F.element_at(sorted_xs, F.least(lo + 1, n)).cast("double")
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(p < 1, F.element_at(sorted_xs, 1).cast("double"))
            .when(p >= n, F.element_at(sorted_xs, n).cast("double"))
            .otherwise(x_lo + (p - lo) * (x_hi - x_lo)))


def _spread_stats(xs: Column) -> list[tuple[str, Column]]:
    s = F.array_sort(xs)
    stats = [(name, spread_quantile(s, q)) for name, q in SPREAD_QUANTILES]
    mean = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + x.cast("double")) / F.size(s)
    stats += [("min", F.array_min(s).cast("double")), ("max", F.array_max(s).cast("double")),
              ("mean", F.when(F.size(s) > 0, mean)), ("count", F.size(s).cast("double"))]
    return stats


def recent_quantiles(readings: DataFrame, value: str = "value", last_n: int = 500) -> DataFrame:
    """ValueSpread statistics over the last ``last_n`` readings in arrival order, values truncated to longs.

    The last n rows are a distributed top-k (each task keeps its own last n, then they merge), so no task
    sees more than a task's input plus n rows.
    """
    last = readings.orderBy(*[F.col(c).desc() for c in ARRIVAL]).limit(last_n)
    agg = last.agg(F.collect_list(trunc_long(F.col(value))).alias("xs"))
    return agg.select(F.inline(F.array(*[F.struct(F.lit(n).alias("statistic"), c.alias("value"))
                                          for n, c in _spread_stats(F.col("xs"))])))


def _last_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The last ``n`` rows of each key. Spark applies the limit inside each task before rows are shuffled."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in ARRIVAL])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= F.lit(n)).drop("_rank")


def recent_quantiles_by_key(readings: DataFrame, keys: Sequence[str] = ("deviceId",), value: str = "value",
                            last_n: int = 500, parts: int = 32) -> DataFrame:
    """Per key: ``n`` and p50, p75, p95, p99 of its last ``last_n`` readings' values truncated to longs.

    Each task keeps its own last n rows of a key, ``parts`` tasks merge those, and one merges the parts, so no task
    sees more than ``parts * last_n`` rows of a key at the end, however busy the key is.
    """
    keys = list(keys)
    spread = readings.select(*keys, value, *ARRIVAL).withColumn("_part", F.spark_partition_id() % F.lit(parts))
    kept = _last_rows(_last_rows(spread, [*keys, "_part"], last_n), keys, last_n)
    agg = kept.groupBy(*keys).agg(F.collect_list(trunc_long(F.col(value))).alias("xs"))
    s = F.array_sort(F.col("xs"))
    return agg.select(*keys, F.size(s).cast("bigint").alias("n"),
                      *[spread_quantile(s, q).alias(name) for name, q in SPREAD_QUANTILES if name in ("p50", "p75", "p95", "p99")])


def bucket_histogram(readings: DataFrame, value: str = "value", bounds: Sequence[float] = HISTOGRAM_BOUNDS,
                     quantiles: Sequence[float] = HISTOGRAM_QUANTILES) -> DataFrame:
    """Cumulative bucket counts (value <= bound, plus one for all) and quantiles of values truncated to ints.

    Quantiles interpolate at 0-based position ``q * (n - 1)``. The readings are first reduced to one count per
    distinct whole value, which is written once because it is read several times.
    """
    counts = readings.groupBy(trunc_int(F.col(value)).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    return histogram_from_counts(seq.materialize(counts), bounds, quantiles)


def approx_quantiles(readings: DataFrame, keys: Sequence[str] = ("deviceId",), value: str = "value",
                     ts: str = "timestamp", bucket_ms: int = 3_600_000,
                     quantiles: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Per key and event-time bucket (UTC hour by default): exact ``n`` and approximate quantiles.

    ``percentile_approx`` keeps a bounded sketch per group and answers within 1/accuracy of the rank, well
    inside one percent; it works the same in a streaming aggregation.
    """
    keys = list(keys)
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(int(bucket_ms)))
    names = [f"q{int(round(q * 100)):02d}" for q in quantiles]
    agg = readings.groupBy(*keys, start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(quantiles), accuracy).alias("_qs"))
    return agg.select(*keys, "hour_start", "n", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])


def messages_per_day(readings: DataFrame, keys: Sequence[str] = ("deviceId",), ts: str = "timestamp") -> DataFrame:
    """Per key and UTC day of event time: messages and the first and last timestamps.

    ``readings`` are distinct messages, so a plain count with map-side combining is exact; a hot device-day is
    reduced to one row per task before the shuffle.
    """
    keys = list(keys)
    day = F.to_date(F.when(F.col(ts).between(-9223372036854775, 9223372036854775), F.timestamp_millis(F.col(ts))))
    return readings.groupBy(*keys, day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def histogram_from_counts(counts: DataFrame, bounds: Sequence[float] = HISTOGRAM_BOUNDS,
                          quantiles: Sequence[float] = HISTOGRAM_QUANTILES) -> DataFrame:
    """The rows of ``bucket_histogram`` from a table of counts per truncated value ``(t, n)``.

    A stream keeps only this table as state. The value at 0-based position p is the smallest t whose cumulative
    count exceeds p. Counts are added up over ranges of 65,536 values first (at most 65,536 ranges, as t has 32
    bits), and only the ranges that hold a wanted position are then searched value by value.
    """
    null = F.lit(None).cast("double")

    def row(kind: str, bound: Column, q: Column, result: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), bound.alias("bound"), q.alias("q"), result.cast("double").alias("value"))

    upto = [F.coalesce(F.sum(F.when(F.col("t") <= F.lit(b), F.col("n"))), F.lit(0)).alias(f"b{i}")
            for i, b in enumerate(bounds)]
    buckets = counts.agg(*upto, F.coalesce(F.sum("n"), F.lit(0)).alias("ball")).select(F.inline(F.array(
        *[row("bucket", F.lit(float(b)), null, F.col(f"b{i}")) for i, b in enumerate(bounds)],
        row("bucket", null, null, F.col("ball")))))

    known = counts.filter(F.col("t").isNotNull()).withColumn("_range", F.shiftright("t", 16))
    order = Window.orderBy("_range")
    ranges = known.groupBy("_range").agg(F.sum("n").alias("_size")).select(
        "_range", "_size", F.sum("_size").over(order).alias("_upto"),
        F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"))
    position = [F.lit(q) * (F.col("_all") - 1) for q in quantiles]
    wanted = F.array(*[F.struct(F.lit(f"{side}{i}").alias("_name"), end(p).alias("_at"))
                       for i, p in enumerate(position) for side, end in (("lo", F.floor), ("hi", F.ceil))])
    before = F.col("_upto") - F.col("_size")
    # Two positions per quantile, each in one range.
    held = ranges.select("_range", "_all", before.alias("_before"), F.inline(
        F.filter(wanted, lambda x: (x["_at"] >= before) & (x["_at"] < F.col("_upto")))))
    within = Window.partitionBy("_name").orderBy("t")
    found = known.join(F.broadcast(held), "_range").withColumn("_cum", F.col("_before") + F.sum("n").over(within))
    ends = found.filter(F.col("_cum") > F.col("_at")).agg(
        F.max("_all").alias("_all"),
        *[F.min(F.when(F.col("_name") == f"{side}{i}", F.col("t"))).alias(f"{side}{i}")
          for i in range(len(quantiles)) for side in ("lo", "hi")])
    rows = []
    for i, q in enumerate(quantiles):
        lo, hi = F.col(f"lo{i}").cast("double"), F.col(f"hi{i}").cast("double")
        rows.append(row("quantile", null, F.lit(float(q)), lo + (position[i] - F.floor(position[i])) * (hi - lo)))
    return buckets.unionByName(ends.select(F.inline(F.array(*rows))))
