"""Helpers the corpus operators share: tables, written intermediate results, size-checked joins, text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import configure, scratch_dir

# A side of a join is sent to every executor only when its stored (compressed) size is at most this.
BROADCAST_BYTES = 8 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table of a folder, read by Spark's own reader."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


_PASSING: list[tuple[SparkSession, str]] = []


@contextmanager
def passing_tables() -> Iterator[None]:
    """Remove the tables that ``keep`` writes inside the block when it ends well, except lasting ones."""
    before = len(_PASSING)
    yield
    for spark, folder in _PASSING[before:]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    del _PASSING[before:]


def keep(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder named by ``spark.checkpoint.dir`` and return it as read back.

    The written table cuts the lineage: a lost executor costs a re-read, not a recomputation, and every later
    reader sees the same rows. Inside ``passing_tables`` the table lasts for the block only, unless it is ``lasting``.
    """
    spark = configure(df.sparkSession)
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    if not lasting:
        _PASSING.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` for functions of this package, which is shipped to the Python workers first."""
    configure(df.sparkSession)
    return df.mapInArrow(run, schema)


def stored_bytes(df: DataFrame) -> int:
    """Bytes of the files behind a table written by ``keep``."""
    spark = df.sparkSession
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for folder in {f.rpartition("/")[0] for f in df.inputFiles()}:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return total


def small_side(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if its size allows it; beyond that the join shuffles both sides."""
    return F.broadcast(df) if stored_bytes(df) <= BROADCAST_BYTES else df


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``max_bytes`` of ``column``; a longer value stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
