"""Streaming runs equal batch runs, across micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from edi_spark import queries, schemas
from edi_spark.plans.state import StateStore
from edi_spark.sources.tables import load_tables


def _split_responses(spark, sf_dir, folder, parts=3):
    """Split the landed responses into parts by arrival time, oldest first."""
    r = load_tables(spark, sf_dir).responses
    ranked = r.withColumn("part", F.ntile(parts).over(Window.orderBy("fetched_at", "response_id")))
    for p in range(1, parts + 1):
        ranked.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p}"))


def _land(folder, spark, src_folder, p):
    df = spark.read.parquet(os.path.join(src_folder, f"part-{p}"))
    df.coalesce(1).write.mode("append").parquet(folder)


def test_a_replayed_epoch_changes_nothing(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"))
    rows = spark.createDataFrame([("t", None, 1)], schemas.LOG_TABLES["event_counts"])
    assert store.commit(None, {}, {"event_counts": rows}, epoch=("s", 0))
    assert store.commit(None, {}, {"event_counts": rows})
    assert not store.commit(None, {}, {"event_counts": rows}, epoch=("s", 0))
    assert store.commit(None, {}, {"event_counts": rows}, epoch=("s", 1)) and store.last_epoch("s") == 1
