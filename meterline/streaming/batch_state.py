"""Exactly-once micro-batch outputs and small per-batch state tables for ``foreachBatch`` jobs.

``foreachBatch`` may replay a batch after a failure. Every write here goes to a folder named after the batch id
and overwrites it, so a replay replaces its own earlier attempt instead of adding to it. State that a job carries
from batch to batch (a watermark, open windows, running totals) is a small table versioned the same way: batch
N reads the newest complete version older than N and writes version N.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _newest_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The highest batch id with a complete version in ``folder``, below ``before`` if that is given."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    ids = sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")), reverse=True)
    for i in ids:
        if (before is None or i < before) and fs.exists(_fs(spark, os.path.join(folder, f"batch_id={i}", "_SUCCESS"))[0]):
            return i
    return None


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows of an output as ``folder/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """All complete batches of an output folder."""
    return spark.read.parquet(folder)


class BatchState:
    """Versioned small tables under ``root``: one folder per name, one version per batch id.

    A batch is only replayed until the next one starts, so a restart needs no more than the newest two versions.
    Saving a version removes the older ones that this object wrote itself, and storage and lookups stay the same
    however long a stream runs. With ``history`` all versions stay.
    """

    def __init__(self, spark: SparkSession, root: str, history: bool = False):
        self.spark = spark
        self.root = root
        self.history = history
        self._written: dict[str, list[int]] = {}

    def _version(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"batch_id={batch_id}")

    def _read(self, name: str, batch_id: int | None) -> DataFrame | None:
        return None if batch_id is None else self.spark.read.parquet(self._version(name, batch_id))

    def previous(self, name: str, batch_id: int) -> DataFrame | None:
        """The newest complete version written by a batch before ``batch_id``, or None."""
        return self._read(name, _newest_batch(self.spark, os.path.join(self.root, name), before=batch_id))

    def latest(self, name: str) -> DataFrame | None:
        return self._read(name, _newest_batch(self.spark, os.path.join(self.root, name)))

    def save(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write version ``batch_id`` and return it read back, so later steps do not recompute its lineage."""
        df.write.mode("overwrite").parquet(self._version(name, batch_id))
        written = self._written.setdefault(name, [])
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2 and not self.history:
            p, fs = _fs(self.spark, self._version(name, written.pop(0)))
            fs.delete(p, True)
        return self._read(name, batch_id)
