"""Keyed operators over a key's rows in arrival order: count windows, running totals and change detection.

They run on ``sequence``'s balanced (key, slice) windows; ``meterline.streaming.carried_rows`` runs them on the
micro-batches of a stream, where they produce the same rows. Input rows are distinct messages with the
arrival columns ``kafka_ts, kafka_partition, kafka_offset``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators import sequence as seq


def _mean(values: Column, n: int) -> Column:
    """The values added left to right, divided by n."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(n))


def count_windows(df: DataFrame, keys: Sequence[str] = ("deviceId",), value: str = "value", n: int = 2,
                  hot_rows: int = seq.DEFAULT_HOT_ROWS, stored: bool = False) -> DataFrame:
    """Complete groups of ``n`` consecutive rows per key: one row per group at its last row.

    Output: keys, the last row's ``kafka_partition, kafka_offset``, ``values`` (in order) and ``average``. Slices of a
    busy key hold whole groups, so a group is read in one window. A trailing partial group emits nothing. ``stored`` is as in
    ``assign_slices``.
    """
    keys = list(keys)
    sliced = seq.assign_slices(df, keys, hot_rows=hot_rows, group=n, stored=stored)
    return seq.with_groups(sliced, keys, value, n).filter(F.col("values").isNotNull()).select(
        *keys, "kafka_partition", "kafka_offset", "values", _mean(F.col("values"), n).alias("average"))


def totals_and_groups(df: DataFrame, keys: Sequence[str] = ("deviceId",), value: str = "value", n: int = 2,
                      add: str | None = None, hot_rows: int = seq.DEFAULT_HOT_ROWS, count: str | None = None,
                      stored: bool = False) -> DataFrame:
    """All rows with ``total`` (see ``running_sum``), and on the last row of each group of ``n`` its ``values`` and
    ``average`` (see ``count_windows``), else null: both from one pass. ``add`` names the column to total, if it is
    not ``value``. With ``count``, a second column to total, as ``readings``, ``last`` marks some rows of each key, its last
    among them: no more than one in each slice. ``stored`` is as in ``assign_slices``."""
    keys = list(keys)
    sliced = seq.assign_slices(df, keys, hot_rows=hot_rows, group=n, stored=stored)
    sums = {"total": F.col(add or value)} | ({"readings": F.col(count)} if count else {})
    totals = seq.with_running_sums(sliced, keys, sums)
    if count:
        totals = totals.withColumn("last", F.lead(F.lit(True)).over(seq.slice_window(keys)).isNull())
    return seq.with_groups(totals, keys, value, n).withColumn("average", _mean(F.col("values"), n)).drop(seq.SLICE)


def count_window_average(df: DataFrame, keys: Sequence[str] = ("deviceId",), value: str = "value", n: int = 2,
                         hot_rows: int = seq.DEFAULT_HOT_ROWS) -> DataFrame:
    """Mean of every ``n`` consecutive values of a key, emitted at the group's last row."""
    return count_windows(df, keys, value, n, hot_rows).drop("values")


def count_window_collect(df: DataFrame, keys: Sequence[str] = ("deviceId",), value: str = "value", n: int = 2,
                         hot_rows: int = seq.DEFAULT_HOT_ROWS) -> DataFrame:
    """Every ``n`` consecutive values of a key as an ordered array, emitted at the group's last row."""
    return count_windows(df, keys, value, n, hot_rows).drop("average")


def running_sum(df: DataFrame, keys: Sequence[str] = ("deviceId",), value: str = "value", out: str = "total",
                hot_rows: int = seq.DEFAULT_HOT_ROWS, stored: bool = False) -> DataFrame:
    """For every row, ``0.0`` plus the key's values so far including this row, in arrival order.

    ``stored`` is as in ``assign_slices``.
    """
    keys = list(keys)
    sliced = seq.assign_slices(df, keys, hot_rows=hot_rows, stored=stored)
    return seq.with_running_sums(sliced, keys, {out: F.col(value)}).drop(seq.SLICE)


def running_sum_by_subkey(df: DataFrame, keys: Sequence[str] = ("deviceId",), subkey: str = "keys",
                          value: str = "value", out: str = "total", hot_rows: int = seq.DEFAULT_HOT_ROWS) -> DataFrame:
    """For every row, the running total of its (key, sub-key): a map of totals per key, emitting the entry just
    updated. A null sub-key is one entry of its own. Splitting by sub-key also spreads a hot key."""
    return running_sum(df, keys=[*keys, subkey], value=value, out=out, hot_rows=hot_rows)


def changed(cur: Column, prev: Column) -> Column:
    """Java's ``!=`` on doubles: NaN always differs, 0.0 equals -0.0; two nulls are equal."""
    nan = F.coalesce(F.isnan(cur), F.lit(False)) | F.coalesce(F.isnan(prev), F.lit(False))
    return ~cur.eqNullSafe(prev) | nan


def change_flags(df: DataFrame, groups: Mapping[str, Sequence[str]], keys: Sequence[str] = ("deviceId",),
                 hot_rows: int = seq.DEFAULT_HOT_ROWS, numeric: bool = True) -> DataFrame:
    """Add one boolean per group: the key's first row, or any column of the group differs from the previous row."""
    keys = list(keys)
    watched = sorted({c for cols in groups.values() for c in cols})
    sliced = seq.assign_slices(df, keys, hot_rows=hot_rows)
    prev = seq.with_previous(sliced, keys, watched)
    flags = {}
    for name, cols in groups.items():
        cond = F.col("_first")
        for c in cols:
            if numeric:
                cond = cond | changed(F.col(c), F.col("_prev")[c])
            else:
                cond = cond | ~F.col(c).eqNullSafe(F.col("_prev")[c])
        flags[name] = cond
    return prev.withColumns(flags).drop(seq.SLICE)


def emit_on_change(df: DataFrame, watch: Sequence[str] = ("valueA",), keys: Sequence[str] = ("deviceId",),
                   hot_rows: int = seq.DEFAULT_HOT_ROWS) -> DataFrame:
    """Rows that are their key's first, or whose watched columns differ from the key's previous row."""
    flagged = change_flags(df, {"_emit": list(watch)}, keys, hot_rows)
    return flagged.filter("_emit").drop("_emit", "_prev", "_first")


# Output groups of the four-value change router: output name -> watched columns.
QUAD_GROUPS = {"a": ("valueA",), "b": ("valueB",), "cd": ("valueC", "valueD")}


def route_changes(df: DataFrame, keys: Sequence[str] = ("deviceId",), hot_rows: int = seq.DEFAULT_HOT_ROWS,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One pass sending the changes of each column group to its own output.

    Every reading yields zero to three rows ``(output, keys, kafka_partition, kafka_offset, value, valueC, valueD,
    timestamp)``: outputs a and b carry their column as ``value``, output cd carries valueC and valueD. The rows
    are generated from one array per reading, so the change flags are computed once. ``keep`` names further columns
    of the reading to pass on.
    """
    keys = list(keys)
    flagged = change_flags(df, {f"_{k}": list(v) for k, v in QUAD_GROUPS.items()}, keys, hot_rows)
    null_d = F.lit(None).cast("double")

    def out(name, value, c, d, flag):
        return F.struct(F.lit(name).alias("output"), F.col(flag).alias("_emit"), value.alias("value"),
                        c.alias("valueC"), d.alias("valueD"))

    routed = F.filter(
        F.array(out("a", F.col("valueA"), null_d, null_d, "_a"), out("b", F.col("valueB"), null_d, null_d, "_b"),
                out("cd", null_d, F.col("valueC"), F.col("valueD"), "_cd")),
        lambda s: s["_emit"],
    )
    return flagged.select(*keys, "kafka_partition", "kafka_offset", "timestamp", *keep, F.inline(routed)).select(
        "output", *keys, "kafka_partition", "kafka_offset", "value", "valueC", "valueD", "timestamp", *keep)


def change_counts(df: DataFrame, keys: Sequence[str] = ("deviceId",), hot_rows: int = seq.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per key: readings and the rows each change output (a, b, cd) would carry."""
    keys = list(keys)
    flagged = change_flags(df, {f"_{k}": list(v) for k, v in QUAD_GROUPS.items()}, keys, hot_rows)
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(F.col(f"_{k}")).alias(f"{k}_changes") for k in QUAD_GROUPS],
    )


def status_changes(df: DataFrame, keys: Sequence[str] = ("deviceId",), status: str = "status",
                   hot_rows: int = seq.DEFAULT_HOT_ROWS) -> DataFrame:
    """Rows whose status differs from the key's previous row (and first rows), with ``previous_status``."""
    flagged = change_flags(df, {"_emit": [status]}, keys, hot_rows, numeric=False)
    return flagged.filter("_emit").withColumn("previous_status", F.col("_prev")[status]).drop("_emit", "_prev", "_first")
