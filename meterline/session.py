"""Session settings the operators rely on, and the shared scratch location for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Settings every job needs: UTC for event-time math, adaptive execution for skew and partition sizing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Messages take some twenty times their file size in memory, and a task that drops copies holds all those it read.
READ_BYTES = 32 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume to an existing session, and make sure Python workers can
    import the package (its UDFs and state processors refer to module-level helpers)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > READ_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
    ship_package(spark)
    return spark


# Topic bytes for which a stream gets one more partition of state.
STATE_BYTES = 8 << 20


def for_streams_over(spark: SparkSession, paths: Sequence[str]) -> SparkSession:
    """A session whose streams keep their state in no more partitions than the topics at ``paths`` call for.

    A stream writes a file per partition of state in every micro-batch, however few messages that has, and keeps the number
    of partitions for life. With many small micro-batches these files take most of the time. The number grows with the
    topics up to ``spark.sql.shuffle.partitions`` of ``spark``.
    """
    size = 0
    for path in paths:
        p = spark._jvm.org.apache.hadoop.fs.Path(path)
        size += p.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    streams = spark.newSession()
    for key, value in REQUIRED_CONF.items():
        streams.conf.set(key, value)
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    streams.conf.set("spark.sql.shuffle.partitions", str(min(most, 1 + size // STATE_BYTES)))
    return streams


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system path); jobs keep their checkpoints, state tables and
    output topics below it. Only a local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="meterline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "meterline", name, uuid.uuid4().hex)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make the executors' Python workers able to import meterline (like ``--py-files``), once per session.

    The package folder is zipped on the driver and handed to ``addPyFile``, which distributes it; UDFs and
    state processors defined in the package then import on every executor.
    """
    import shutil

    import meterline

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(meterline.__file__))
    staging = tempfile.mkdtemp(prefix="meterline-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "meterline"), "zip", os.path.dirname(pkg_dir), "meterline")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


_SHIPPED: set[str] = set()
