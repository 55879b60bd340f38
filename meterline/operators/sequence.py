"""Ordered, per-key sequences that stay balanced when one key carries a large share of the rows.

Running totals, pair counting, change detection and "latest value so far" all depend on a key's rows in arrival
order. A plain ``Window.partitionBy(key)`` puts every row of a key in one task, so a device sending a third of all
messages would serialize a third of the job. Here each key with more than ``hot_rows`` rows is cut into consecutive
slices of at most ``hot_rows`` rows:

1. ``assign_slices`` counts rows per key. If no key is busy, every key is one window partition and nothing is written.
   Otherwise the rows of busy keys are sorted over the cluster, which gives each its exact place within its key, and
   the place gives the slice. Rows with equal times are told apart by the rest of the order, so a burst is cut like
   anything else.
2. ``slice_carry`` aggregates each slice to one row and combines the earlier slices of the same key with a window over
   that small table: the *carry-in* of the slice.
3. The operator runs its window over ``(key, slice)`` and folds the carry-in into the first rows of each slice.

The table of carry-ins has one row per slice. It is broadcast if there can be no more than ``BROADCAST_ROWS`` slices;
beyond that both sides are shuffled by key and slice, which no key can unbalance.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
DEFAULT_HOT_ROWS = 1_000_000
BROADCAST_ROWS = 100_000


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    For tables that are read several times. The reliable checkpoint also cuts the lineage, so a lost executor is
    recovered from the written copy rather than from the raw topic.
    """
    from meterline import session

    session.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _small_side(table: DataFrame, rows: int) -> DataFrame:
    """Mark a table of at most ``rows`` rows for broadcast if these are few enough."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def assign_slices(df: DataFrame, keys: Sequence[str], *, order: Sequence[str] = ARRIVAL,
                  hot_rows: int = DEFAULT_HOT_ROWS, group: int = 1, rows: int | None = None,
                  write_first: bool = False, stored: bool = False) -> DataFrame:
    """Add ``_slice``: -1 for keys with at most ``hot_rows`` rows, else the number of the row's slice, in ``order``.

    A slice holds at most ``hot_rows`` rows. All but a key's last hold a multiple of ``group`` rows, so that
    groups of so many consecutive rows never lie across two slices (then ``hot_rows`` must be at least ``group``).
    With no keys, the whole table is one key. ``order`` must tell all rows of a key apart. ``rows`` is the number of rows of
    ``df``, if that is known: no more than ``hot_rows`` need no look at the table. With ``write_first`` the table is written
    before its keys are counted, so that one which is costly to compute, such as a decoded topic, is computed once. ``stored``
    says that the caller persists what ``df`` reads, which then is not written again.
    """
    keys = list(keys)
    if hot_rows < group:
        raise ValueError("hot_rows must be at least group")
    size = hot_rows - hot_rows % group
    if rows is not None and rows <= hot_rows:
        return df.withColumn(SLICE, F.lit(-1).cast("bigint"))
    if not keys:
        return _cut_by_rank(df, keys, order, size)

    def busy_keys(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > F.lit(hot_rows)).select(*keys)

    if write_first:
        df, stored = materialize(df), True
    busy = materialize(busy_keys(df)) if stored else busy_keys(df)
    if busy.isEmpty():
        return df.withColumn(SLICE, F.lit(-1).cast("bigint"))
    if not stored:
        df = materialize(df)
        busy = materialize(busy_keys(df))
    rows, busy = df.alias("r"), _small_side(busy, busy.count()).alias("b")
    on = null_safe_on(rows, busy, keys)
    ordinary = rows.join(busy, on, "left_anti").withColumn(SLICE, F.lit(-1).cast("bigint"))
    cut = _cut_by_rank(rows.join(busy, on, "left_semi"), keys, order, size)
    return ordinary.unionByName(cut).withMetadata(SLICE, cut.schema[SLICE].metadata)


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, least_rows: int = 1) -> tuple[DataFrame, int]:
    """Add ``out``: the exact place of each row in its key by ``order``, from 0. Also returns the number of all rows.

    The rows are range-partitioned and sorted, so a key's rows follow each other over neighbouring partitions. Rows per key
    and partition are counted, and the counts of earlier partitions place the rows of later ones. ``least_rows`` says how
    many rows every key has at least, which bounds the number of keys.
    """
    keys = list(keys)
    by = [*keys, *order]
    placed = materialize(df.repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("_at", F.monotonically_increasing_id()))
    # The upper bits of the number that Spark gives a row are its partition, the lower 33 its place there.
    placed = placed.withColumn(SLICE, F.shiftright("_at", 33))
    runs = placed.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_from"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*keys, SLICE, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_from")).alias("_shift"))
    total = placed.count()
    most = placed.rdd.getNumPartitions() + (total // least_rows if keys else 0)
    rows, starts = placed.alias("r"), _small_side(runs, most).alias("s")
    return rows.join(starts, null_safe_on(rows, starts, [*keys, SLICE])).select(
        *[F.col(f"r.{c}") for c in df.columns], (F.col("r._at") + F.col("s._shift")).alias(out)), total


def _cut_by_rank(df: DataFrame, keys: list[str], order: Sequence[str], size: int) -> DataFrame:
    """Number the slices of ``size`` rows of each key, all of which have more than that (or are the whole table)."""
    ranked, rows = with_rank(df, keys, order, "_rank", size)
    # No more than one slice per key is not full.
    slices = 2 * (rows // size) + 1
    return ranked.select(*df.columns, F.floor(F.col("_rank") / F.lit(size)).cast("bigint").alias(SLICE, metadata={"slices": slices}))


def slice_carry(sliced: DataFrame, keys: Sequence[str], per_slice: Mapping[str, Column],
                combine: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Carry-in per hot ``(key, slice)``: ``combine[name]`` of ``per_slice[name]`` over earlier slices.

    Returns ``keys + [_slice] + names``; ordinary keys (slice -1) have no row, and a first slice gets nulls.
    """
    keys = list(keys)
    agg = sliced.filter(F.col(SLICE) >= 0).groupBy(*keys, SLICE).agg(*[c.alias(n) for n, c in per_slice.items()])
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return agg.select(*keys, SLICE, *[combine[n](F.col(n)).over(earlier).alias(n) for n in per_slice])


def attach_carry(sliced: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the carry-in columns to the sliced rows; all null if no key was cut."""
    keys = list(keys)
    names = [c for c in carry.columns if c not in keys and c != SLICE]
    slices = sliced.schema[SLICE].metadata.get("slices", 0)
    if not slices:
        return sliced.select("*", *[F.lit(None).cast(carry.schema[n].dataType).alias(n) for n in names])
    rows, before = sliced.alias("l"), _small_side(carry, slices).alias("c")
    return rows.join(before, null_safe_on(rows, before, [*keys, SLICE]), "left").select(
        *[F.col(f"l.{c}") for c in sliced.columns], *[F.col(f"c.{n}") for n in names])


def slice_window(keys: Sequence[str], order: Sequence[str] = ARRIVAL) -> Window:
    """The per-(key, slice) window in arrival order that every sequence operator runs over."""
    return Window.partitionBy(*keys, SLICE).orderBy(*[F.col(c).asc() for c in order])


def with_running_sums(sliced: DataFrame, keys: Sequence[str], sums: Mapping[str, Column],
                      order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Add ``name``: 0.0 plus ``sums[name]`` over the key's rows so far, the current row included."""
    carry = slice_carry(sliced, keys, {f"_s_{n}": F.sum(c) for n, c in sums.items()}, {f"_s_{n}": F.sum for n in sums})
    running = slice_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return attach_carry(sliced, carry, keys).withColumns({
        n: F.coalesce(F.col(f"_s_{n}"), F.lit(0.0)) + F.sum(c).over(running) for n, c in sums.items()
    }).drop(*[f"_s_{n}" for n in sums])


def with_groups(sliced: DataFrame, keys: Sequence[str], value: str, n: int, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Add ``values``: on every ``n``-th row of a key the values of its last ``n`` rows in order, else null.

    ``sliced`` must have been cut with ``group=n``.
    """
    w = slice_window(keys, order)
    last = F.collect_list(F.struct(F.col(value).alias("v"))).over(w.rowsBetween(1 - n, 0))
    return sliced.withColumn("values", F.when(F.row_number().over(w) % F.lit(n) == 0, F.transform(last, lambda e: e["v"])))


def with_previous(sliced: DataFrame, keys: Sequence[str], cols: Sequence[str],
                  order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Add ``_prev`` (struct of ``cols`` of the key's previous row, null for its first row) and ``_first``."""
    cols = list(cols)
    order_struct = F.struct(*[F.col(c) for c in order])
    per_slice = {"_last": F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct)}
    carry = slice_carry(sliced, keys, per_slice, {"_last": lambda c: F.last(c, ignorenulls=True)})
    joined = attach_carry(sliced, carry, keys)
    w = slice_window(keys, order)
    prev_in_slice = F.lag(F.struct(*[F.col(c) for c in cols])).over(w)
    is_slice_first = F.row_number().over(w) == 1
    return (
        joined.withColumn("_prev", F.when(is_slice_first, F.col("_last")).otherwise(prev_in_slice))
        .withColumn("_first", is_slice_first & F.col("_last").isNull())
        .drop("_last")
    )


def with_max_before(df: DataFrame, column: str, out: str, order: Sequence[str] = ARRIVAL,
                    hot_rows: int = DEFAULT_HOT_ROWS, prior: Column | None = None, rows: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``column`` of all earlier rows of the whole table, null for the first row.

    ``prior`` seeds the maximum with earlier input, such as the micro-batches before this one. ``rows`` is as in
    ``assign_slices``.
    """
    sliced = assign_slices(df, [], order=order, hot_rows=hot_rows, rows=rows)
    carry = slice_carry(sliced, [], {"_mx": F.max(column)}, {"_mx": F.max})
    within = F.max(column).over(slice_window([], order).rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest(F.col("_mx"), within, *([] if prior is None else [prior]))
    return attach_carry(sliced, carry, []).withColumn(out, before).drop("_mx", SLICE)
