"""Exactly-once outputs of ``foreachBatch`` streaming queries.

Spark replays an epoch after a failure with the same data and epoch id.  Each
epoch's output goes to its own folder, ``<root>/<epoch>-<token>-<label>``, and counts
as written once the folder holds ``_SUCCESS``.  An epoch that already has a
complete folder is skipped on replay; a half-written folder is never read.
So a restarted query neither loses nor repeats output rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foodseg.session import fs_path, mark_written, remove_written


class EpochTable:
    """A table written one epoch at a time, readable as the union of its complete epochs."""

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fs, self._root_path = fs_path(spark, self.root)

    def _folders(self) -> dict[int, list[str]]:
        """Folders of each epoch, complete or not: one listing."""
        if not self.fs.exists(self._root_path):
            return {}
        out: dict[int, list[str]] = {}
        for st in self.fs.listStatus(self._root_path):
            name = st.getPath().getName()
            epoch, _, _ = name.partition("-")
            if epoch.isdigit():
                out.setdefault(int(epoch), []).append(name)
        return out

    def _done(self, names: list[str]) -> str | None:
        """The first of an epoch's folders that was written to its end."""
        for name in sorted(names):
            if self.fs.exists(self._root_path.suffix(f"/{name}/_SUCCESS")):
                return f"{self.root}/{name}"
        return None

    def has(self, epoch: int) -> bool:
        return self._done(self._folders().get(epoch, [])) is not None

    def write(self, epoch: int, df: DataFrame, label: str = "") -> None:
        """Write one epoch's rows unless that epoch is already complete."""
        if self.has(epoch):
            return
        path = f"{self.root}/{epoch:012d}-{uuid.uuid4().hex}-{label}"
        df.write.parquet(path)
        mark_written(path)

    def remove(self, upto: int) -> None:
        """Remove all epochs up to ``upto`` that this process wrote."""
        for epoch, names in self._folders().items():
            for name in names if epoch <= upto else ():
                remove_written(self.spark, f"{self.root}/{name}")

    def paths(
        self, upto: int | None = None, after: int | None = None, labelled: Callable[[str], bool] = lambda label: True
    ) -> list[str]:
        """Folders of all complete epochs in ``(after, upto]``, in order, if their label is wanted."""
        wanted = [
            [name for name in names if labelled(name.split("-", 2)[2])]
            for e, names in sorted(self._folders().items())
            if (upto is None or e <= upto) and (after is None or e > after)
        ]
        return [path for names in wanted if (path := self._done(names))]

    def read(self, upto: int | None = None, after: int | None = None) -> DataFrame:
        """Rows of all complete epochs in ``(after, upto]`` (either end open when None)."""
        paths = self.paths(upto, after)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: int | None = None) -> tuple[int, DataFrame] | None:
        """The newest complete epoch (below ``before``) and its rows."""
        for epoch, names in sorted(self._folders().items(), reverse=True):
            if (before is None or epoch < before) and (path := self._done(names)):
                return epoch, self.spark.read.schema(self.schema).parquet(path)
        return None


def new_messages(batch: DataFrame, epoch: int, root: str) -> DataFrame:
    """Distinct messages of a micro-batch that no earlier epoch brought.

    Messages equal in every column have the same ``batch_id``, but the files of a
    batch may arrive in several epochs.  So each epoch's messages are kept under
    ``root``, labelled with their range of batches, and new ones are compared
    with epochs of the same batches only, whatever the age of the feed.  An epoch
    that is replayed gets the same messages again.
    """
    known = EpochTable(batch.sparkSession, root, batch.schema)
    if not known.has(epoch):
        number = F.coalesce("batch_id", F.lit(0))
        low, high = batch.agg(F.min(number), F.max(number)).first()
        if low is None:
            return batch

        def same_batches(label: str) -> bool:
            first, last = map(int, label.split("_"))
            return first <= high and low <= last

        earlier = known.paths(upto=epoch - 1, labelled=same_batches)
        fresh = batch.subtract(known.spark.read.schema(batch.schema).parquet(*earlier)) if earlier else batch.distinct()
        known.write(epoch, fresh, f"{low}_{high}")
    return known.read(upto=epoch, after=epoch - 1)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a ``foreachBatch`` query over everything available now, then stop.

    Progress is kept in ``checkpoint``; running again continues where the last
    run stopped.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
