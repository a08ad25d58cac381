"""Cutting lineage at shared intermediates.

A run derives many frames from one per-event frame.  Without a cut, every
derived plan re-analyses (and may recompute) the whole chain behind it, and
a lost executor forces a recomputation from the raw tables.  Reliable
checkpoints in the cluster's shared ``spark.checkpoint.dir`` survive
executor loss and keep later plans short.  When the session names no
checkpoint folder, frames are persisted instead.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edi_spark.sources.files import Files


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    A local-mode session (one machine, no cluster) with none set gets a fresh
    temporary folder; a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="edi-spark-")
        sc.setCheckpointDir(folder)
        return folder
    return None


def materialize(df: DataFrame) -> DataFrame:
    """A frame with its lineage cut: checkpointed when possible, else persisted."""
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def discard(df: DataFrame) -> None:
    """Remove what ``materialize`` stored for a frame, which can't be read afterwards."""
    df.unpersist()
    plan = df._jdf.queryExecution().logical()
    if plan.getClass().getSimpleName() == "LogicalRDD" and (stored := plan.rdd().getCheckpointFile()).isDefined():
        Files(df.sparkSession).remove(stored.get())


#: Rows of a few short columns that may be broadcast: some 100 MB.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """A materialized frame of few columns, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    Spark doesn't know the size of a checkpoint, and would shuffle the other side of the join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
