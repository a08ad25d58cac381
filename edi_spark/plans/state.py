"""Versioned table state on plain Parquet, published a batch at a time.

Parquet tables cannot be updated in place, so each batch writes its tables to a folder
of its own, ``<root>/data/<attempt>/<table>``, and then publishes them with one small
marker file, ``<root>/batches/<id>``, that names the folder and what lies in it.  Readers
only see published batches, so a batch is visible whole or not at all; a crash before the
marker leaves the previous state in force, and a rerun writes a fresh attempt.  Replaying
a published batch is a no-op.  The marker also names the stream and epoch that a batch came
from, so a stream recognises its own replays whatever other jobs publish in between.

A batch replaces a table, extends it (an *append*) or replaces some of its rows by key
(an *upsert*).  Upserts keep a run's write proportional to what it changed: the merge on
read is an anti join of the large base against the (small) set of upserted keys.

A *snapshot*, ``<root>/snapshots/<id>``, folds every batch up to that id.  Readers start
from the newest one and apply the batches after it, so a batch that is published while a
snapshot is written is never lost.

Publishing is conditional: an id can be taken once.  A run names the batch its tables were
read at, and fails with :class:`StaleState` when another batch was published since.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edi_spark import schemas
from edi_spark.sources.files import Files
from edi_spark.sources.tables import Tables, read_table

# Key of each table that batches may upsert.
UPSERT_KEYS = {
    "inbox": "event_id",
    "order_lines": "line_id",
    "purchase_orders": "order_id",
    "sent_messages": "msg_id",
    "boxes": "box_id",
}


class StaleState(RuntimeError):
    """Another batch was published after the tables of a run were read; run it again."""


def _all_schemas() -> dict:
    return {**schemas.TABLES, **schemas.LOG_TABLES}


class StateStore:
    """Published batches and snapshots of tables and logs under one root folder.

    ``base`` is the folder of the starting tables; it is only read.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None,
                 base_excludes: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.base_excludes = set(base_excludes)
        self.files = Files(spark)
        self._markers: dict[str, dict] = {}  # a marker never changes once it is whole
        self._made: dict[str, str] = {}  # folders this object wrote, by the marker that names them

    # ------------------------------------------------------------- markers

    def _listed(self, kind: str) -> dict[int, dict]:
        """Markers of one kind (``batches`` or ``snapshots``) by id, ascending: one listing, new ones read."""
        found = {}
        for name in self.files.names(f"{self.root}/{kind}"):
            path = f"{self.root}/{kind}/{name}"
            if name.isdigit() and path not in self._markers:
                text = self.files.read_text(path)
                if not text.endswith("}"):
                    continue  # still being written
                self._markers[path] = json.loads(text)
            if name.isdigit():
                found[int(name)] = self._markers[path]
        return dict(sorted(found.items()))

    def committed(self) -> list[int]:
        """Ids of published batches that no snapshot has replaced and removed, ascending."""
        return list(self._listed("batches"))

    def is_committed(self, batch_id: int) -> bool:
        return batch_id <= self.last_snapshot() or batch_id in self._listed("batches")

    def last_snapshot(self) -> int:
        """The batch that the newest snapshot reaches to, 0 if there is none."""
        return max(self._listed("snapshots"), default=0)

    def latest(self) -> int | None:
        """The newest published batch."""
        return max(max(self._listed("batches"), default=0), self.last_snapshot()) or None

    def next_id(self) -> int:
        """The id for a new batch."""
        return (self.latest() or 0) + 1

    def last_epoch(self, stream: str) -> int | None:
        """The newest epoch that a stream has published, None if there is none."""
        markers = [*self._listed("batches").values(), *self._listed("snapshots").values()]
        return max((m["epochs"][stream] for m in markers if stream in m["epochs"]), default=None)

    def is_replay(self, epoch: tuple[str, int] | None) -> bool:
        """True when a stream's epoch, given as (stream, number), is published already."""
        last = self.last_epoch(epoch[0]) if epoch else None
        return last is not None and epoch[1] <= last

    # ------------------------------------------------------------- reading

    def _frame(self, name: str, marker: dict, part: str) -> DataFrame | None:
        if part not in marker["parts"]:
            return None
        return self.spark.read.schema(_all_schemas()[name]).parquet(f"{self.root}/data/{marker['attempt']}/{part}")

    def read(self, name: str, as_of: int | None = None, once: bool = False) -> DataFrame | None:
        """A table as of a published batch (default: the newest).

        ``once`` keeps one row of each key, for tables whose upserts have no null keys. Copies
        are removed before upserted rows are added, so that the merge and this share one shuffle.
        """
        start: DataFrame | None = None
        since, batches = 0, self._listed("batches")
        for covered, marker in reversed(self._listed("snapshots").items()):
            if as_of is None or covered <= as_of:
                since, start = covered, self._frame(name, marker, name)
                break
            if any(b <= as_of and b not in batches for b in marker["covers"]):
                raise StaleState(f"the batches up to {as_of} are folded and removed")
        appends: list[DataFrame] = []
        upserts: list[DataFrame] = []
        for b, marker in reversed(batches.items()):
            if b <= since or (as_of is not None and b > as_of):
                continue
            whole = self._frame(name, marker, name)
            if whole is not None:  # it already holds what its own batch appended or upserted
                start = whole
                break
            if (more := self._frame(name, marker, f"{name}.append")) is not None:
                appends.append(more)
            if (more := self._frame(name, marker, f"{name}.upsert")) is not None:
                upserts.append(more.withColumn("_batch", F.lit(b)))
        if start is None and self.base is not None and name in schemas.TABLES and name not in self.base_excludes:
            start = read_table(self.spark, self.base, name)
        frames = ([start] if start is not None else []) + list(reversed(appends))
        if not frames and not upserts:
            return None
        if not upserts:
            rows = reduce(DataFrame.unionByName, frames)
            return rows.dropDuplicates([UPSERT_KEYS[name]]) if once else rows
        key = UPSERT_KEYS[name]
        cols = [f.name for f in _all_schemas()[name]]
        newest = (
            reduce(DataFrame.unionByName, upserts)
            .groupBy(key)
            .agg(F.max_by(F.struct(*[c for c in cols if c != key]), F.col("_batch")).alias("_row"))
            .select(key, "_row.*")
            .select(*cols)
        )
        if not frames:
            return newest
        base = reduce(DataFrame.unionByName, frames)
        # The keys are read again: from the merged rows they would drag every column along.
        keys = reduce(DataFrame.unionByName, upserts).select(key)
        kept = base.join(keys, key, "left_anti").select(*cols)
        return (kept.dropDuplicates([key]) if once else kept).unionByName(newest)

    def read_batch(self, name: str, batch_id: int) -> DataFrame | None:
        """Only what one published batch wrote for a table (all of it, an append or an upsert)."""
        marker = self._listed("batches").get(batch_id)
        parts = (self._frame(name, marker, part) for part in (name, f"{name}.append", f"{name}.upsert")) if marker else ()
        return next((part for part in parts if part is not None), None)

    def tables(self, as_of: int | None = None) -> Tables:
        """The input tables as of a published batch, for a new run."""
        at = (self.latest() or 0) if as_of is None else as_of
        return Tables(self.spark, read=lambda name: self.read(name, at))

    def log(self, name: str, as_of: int | None = None) -> DataFrame:
        """A log table (all appends so far); empty with its schema when none."""
        df = self.read(name, as_of)
        return self.spark.createDataFrame([], _all_schemas()[name]) if df is None else df

    # ------------------------------------------------------------- writing

    def _write(self, parts: dict[str, DataFrame]) -> dict:
        attempt = uuid.uuid4().hex
        for part, df in parts.items():
            df.write.parquet(f"{self.root}/data/{attempt}/{part}")
        return {"attempt": attempt, "parts": sorted(parts)}

    def _publish(self, kind: str, number: int, marker: dict) -> bool:
        """Write a marker unless the id is taken."""
        path = f"{self.root}/{kind}/{number}"
        try:
            self.files.write_new(path, json.dumps(marker))
        except Py4JJavaError:
            if self.files.exists(path):
                return False
            raise
        self._made[path] = f"{self.root}/data/{marker['attempt']}"
        return True

    def commit(self, batch_id: int | None, snapshots: dict[str, DataFrame], appends: dict[str, DataFrame],
               upserts: dict[str, DataFrame] | None = None, epoch: tuple[str, int] | None = None,
               read_at: int | None = None) -> bool:
        """Write and publish one batch; returns False when it was already published.

        ``epoch`` names the stream and the micro-batch it comes from; a stream's batch is known by
        that, not by its id.  Without a batch id the batch takes the next free one, or, when
        ``read_at`` names the batch its tables were read at, the one after that or none.
        """
        if self.is_replay(epoch) or (batch_id is not None and self.is_committed(batch_id)):
            return False
        if unknown := set(upserts or {}) - set(UPSERT_KEYS):
            raise ValueError(f"tables without an upsert key: {sorted(unknown)}")
        marker = self._write({
            **snapshots, **{f"{n}.append": df for n, df in appends.items()}, **{f"{n}.upsert": df for n, df in (upserts or {}).items()},
        })
        marker["epochs"] = dict([epoch]) if epoch else {}
        if batch_id is not None:
            return self._publish("batches", batch_id, marker)
        if read_at is not None:
            if (self.latest() or 0) != read_at or not self._publish("batches", read_at + 1, marker):
                raise StaleState(f"batch {read_at + 1} was published meanwhile")
            return True
        while not self._publish("batches", self.next_id(), marker):
            pass
        return True

    def snapshot(self, upto: int, tables: dict[str, DataFrame]) -> bool:
        """Publish tables that hold all batches up to ``upto``; False when there is such a snapshot."""
        if upto in self._listed("snapshots"):
            return False
        covered = {b: m for b, m in self._listed("batches").items() if b <= upto}
        epochs: dict[str, int] = {}
        for marker in (*covered.values(), *self._listed("snapshots").values()):
            for stream, number in marker["epochs"].items():
                epochs[stream] = max(number, epochs.get(stream, number))
        return self._publish("snapshots", upto, {**self._write(tables), "epochs": epochs, "covers": list(covered)})

    def replaced(self) -> list[str]:
        """Marker files of the batches and snapshots that the newest snapshot replaces."""
        last = self.last_snapshot()
        return [f"{self.root}/batches/{b}" for b in self._listed("batches") if b <= last] + [
            f"{self.root}/snapshots/{b}" for b in self._listed("snapshots") if b < last
        ]

    def remove_replaced(self) -> list[str]:
        """Remove what the newest snapshot replaces and this object wrote; returns what others wrote.

        Frames read before the snapshot lose their files, so no run may be under way.
        """
        left = []
        for marker in self.replaced():
            if marker not in self._made:
                left.append(marker)
                continue
            self.files.remove(marker)  # first, so that nobody looks for the data
            self.files.remove(self._made.pop(marker))
            del self._markers[marker]
        return left
