"""Streaming jobs over product change messages.

The change feed is any streaming DataFrame with the product_deltas columns,
for example a file source over a folder that receives one batch of files per
day.  Each job runs with ``foreachBatch``: Spark's checkpoint tracks which
input was consumed, and :class:`EpochTable` makes each epoch's output
exactly-once, so a job may be stopped and restarted at any point.

Messages equal in every column count once, also if they arrive at different
times.  They share their batch_id, so new messages are compared with those of
the same batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foodseg.functions.vectors import any_of, is_infinite
from foodseg.operators.deltas import change_versions, export_versions, live, winners
from foodseg.operators.runs import RunModel
from foodseg.sources.commits import Conflict, VersionedTable
from foodseg.sources.tables import FEATURES, NUTRIENTS
from foodseg.streaming.epochs import EpochTable, new_messages, run_to_end

VERSION_SCHEMA = (
    "code STRING, v STRUCT<last_modified_t: BIGINT, is_change: INT, batch_id: INT, is_delete: INT, "
    "line_no: BIGINT, exported_at: TIMESTAMP, op: STRING, editor: STRING, source: STRING, product_name: STRING, "
    + ", ".join(f"{c}: DOUBLE" for c in NUTRIENTS)
    + ">"
)
LABEL_SCHEMA = "batch_id INT, code STRING, last_modified_t BIGINT, prediction INT"
COUNT_SCHEMA = "day DATE, prediction INT, changes BIGINT"
MAX_SCHEMA = "batch_id INT, max_event BIGINT"
QUARANTINE_SCHEMA = "batch_id INT, code STRING, last_modified_t BIGINT, reason STRING"

SECONDS_PER_DAY = 86_400


def _change_log(spark: SparkSession, state_root: str) -> EpochTable:
    return EpochTable(spark, f"{state_root}/changes", VERSION_SCHEMA)


def catalog_versions(catalog: DataFrame, state_root: str, upto: int | None = None) -> DataFrame:
    """``code, v``: winning version per code, deletes included, from the current base and the change log since.

    Without a base yet, ``catalog``, the export the stream started from, takes its place.
    """
    spark = catalog.sparkSession
    bases = VersionedTable(spark, f"{state_root}/base")
    current = bases.current()
    rows = bases.read(current) if current else winners(export_versions(catalog))
    return winners(rows.unionByName(_change_log(spark, state_root).read(upto=upto, after=current["epoch"] if current else None)))


def read_streamed_catalog(catalog: DataFrame, state_root: str) -> DataFrame:
    """The current catalog kept by :func:`stream_delta_upsert` under ``state_root``."""
    return live(catalog_versions(catalog, state_root))


def compact_streamed_catalog(catalog: DataFrame, state_root: str, epoch: int, keep: int = 1) -> DataFrame:
    """Fold the change log up to ``epoch`` into a new base of the catalog, and return that base (``code, v``).

    The new base is written beside the old one.  Readers and later merges switch to it in one step, and only then is
    what it replaces removed: bases but for the last ``keep`` replaced ones, and the part of the log that
    no base left needs.  So who has just opened the catalog can finish.  Folding an epoch
    again changes nothing.  Data written by an earlier process is never removed; it is just not read any more.
    """
    spark = catalog.sparkSession
    bases = VersionedTable(spark, f"{state_root}/base")
    current = bases.current()
    if current is None or current["epoch"] < epoch:
        try:
            current = bases.replace(catalog_versions(catalog, state_root, upto=epoch), current, epoch=epoch)
        except Conflict:  # someone else has folded the log
            current = bases.current()
    bases.remove_replaced(keep)
    needed = [v["epoch"] for v in bases.log.entries()][-1 - keep :]
    if len(needed) > keep:
        _change_log(spark, state_root).remove(upto=needed[0])
    return bases.read(current)


def apply_messages(messages: DataFrame, epoch: int, catalog: DataFrame, state_root: str, compact_every: int) -> None:
    """Update the streamed catalog under ``state_root`` with the messages of one epoch."""
    # As many files as the messages came in, since a small batch isn't worth a task for each shuffle partition.
    changed = winners(change_versions(messages)).coalesce(max(1, messages.rdd.getNumPartitions()))
    _change_log(catalog.sparkSession, state_root).write(epoch, changed)
    if (epoch + 1) % compact_every == 0:
        compact_streamed_catalog(catalog, state_root, epoch)


def stream_delta_upsert(
    changes: DataFrame, catalog: DataFrame, state_root: str, checkpoint: str, compact_every: int = 32
) -> DataFrame:
    """Apply change batches to the catalog as they arrive; returns the current catalog.

    The catalog table is log-structured: after each micro-batch the batch's
    winning version per code is appended to the change log (work and output
    proportional to the batch, not the catalog), and every ``compact_every``
    epochs the log is folded into a new base version.  The current catalog
    (:func:`read_streamed_catalog`) is the latest base merged with the log
    written since, in one ``groupBy(code)``.  Deletes stay in the versions as
    tombstones, so a later stale upsert cannot revive a code, and because the
    merge is an idempotent, order-free ``max``, a message delivered again
    later takes effect at most once.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        apply_messages(batch, epoch, catalog, state_root, compact_every)

    run_to_end(changes, handle, checkpoint)
    return read_streamed_catalog(catalog, state_root)


def label_messages(model: RunModel, messages: DataFrame) -> DataFrame:
    """Messages with the model's prediction; an infinite feature or a cosine zero vector gives NULL."""
    infinite = any_of([is_infinite(c) for c in model.features])
    # Tested first, the prediction isn't behind a condition; Spark computes what its parts share once for each row only then.
    prediction = model.predict()
    return messages.withColumn("prediction", F.when(prediction.isNotNull() & ~infinite, prediction))


def stream_assign_segments(changes: DataFrame, model: RunModel, out_root: str, checkpoint: str) -> DataFrame:
    """Label each distinct upsert message as it arrives; labelled rows are appended exactly once."""
    out = EpochTable(changes.sparkSession, f"{out_root}/labelled", LABEL_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        upserts = new_messages(batch.filter(F.col("op") == "upsert"), epoch, f"{out_root}/messages")
        labelled = label_messages(model, upserts)
        out.write(epoch, labelled.select("batch_id", "code", "last_modified_t", "prediction"))

    run_to_end(changes, handle, checkpoint)
    return out.read()


def stream_segment_counts(
    changes: DataFrame, model: RunModel, out_root: str, checkpoint: str, allowed_lateness_days: int = 2
) -> DataFrame:
    """Kept upsert messages per UTC day and predicted segment; messages arriving too late are dropped.

    A message is too late when its edit time is more than the allowed
    lateness before the largest edit time of all batches before its own.  The
    largest time of each batch is the query's state, kept per epoch beside the
    counts: one row per batch.  So it makes no difference whether a batch
    arrives at once, in parts or together with others.  (Spark's event-time
    watermark drops rows by the end of their window rather than by their own
    time, so the rule is applied explicitly.)
    """
    spark = changes.sparkSession
    counts = EpochTable(spark, f"{out_root}/counts", COUNT_SCHEMA)
    state = EpochTable(spark, f"{out_root}/max_event", MAX_SCHEMA)
    lateness = allowed_lateness_days * SECONDS_PER_DAY

    def handle(batch: DataFrame, epoch: int) -> None:
        if counts.has(epoch) and state.has(epoch):
            return
        msgs = new_messages(batch.filter(F.col("op") == "upsert"), epoch, f"{out_root}/messages")
        before = state.latest(before=epoch)
        largest = {r["batch_id"]: r["max_event"] for r in before[1].collect()} if before is not None else {}
        arrived = msgs.groupBy("batch_id").agg(F.max("last_modified_t").alias("max_event")).collect()
        for r in arrived:
            largest[r["batch_id"]] = max(r["max_event"], largest.get(r["batch_id"], r["max_event"]))
        thresholds = []
        for r in arrived:
            seen = [t for b, t in largest.items() if b < r["batch_id"]]
            thresholds.append((r["batch_id"], max(seen) - lateness if seen else None))
        limits = F.broadcast(spark.createDataFrame(thresholds, "batch_id INT, min_event BIGINT"))
        kept = msgs.join(limits, "batch_id").filter(
            F.col("min_event").isNull() | (F.col("last_modified_t") >= F.col("min_event"))
        )
        labelled = label_messages(model, kept)
        day = F.date_from_unix_date(F.floor(F.col("last_modified_t") / SECONDS_PER_DAY).cast("int"))
        counts.write(epoch, labelled.groupBy(day.alias("day"), "prediction").agg(F.count(F.lit(1)).alias("changes")))
        state.write(epoch, spark.createDataFrame(sorted(largest.items()), MAX_SCHEMA).coalesce(1))

    run_to_end(changes, handle, checkpoint)
    return counts.read().groupBy("day", "prediction").agg(F.sum("changes").cast("bigint").alias("changes"))


def validation_reason(features: list[str] = FEATURES) -> F.Column:
    """First failed check of a change message, or NULL when it is valid."""
    op = F.col("op")
    code_ok = F.coalesce(F.col("code").rlike(r"^([0-9]{8}|[0-9]{13})\z"), F.lit(False))
    infinite = (op == "upsert") & any_of([is_infinite(c) for c in features])
    future = F.col("last_modified_t") > F.unix_seconds("exported_at")
    return (
        F.when(~F.coalesce(op.isin("upsert", "delete"), F.lit(False)), F.lit("bad_op"))
        .when(~code_ok, F.lit("bad_code"))
        .when(infinite, F.lit("infinite_feature"))
        .when(F.coalesce(future, F.lit(False)), F.lit("future_edit"))
    )


def stream_validate_deltas(
    changes: DataFrame, catalog: DataFrame, out_root: str, state_root: str, checkpoint: str, compact_every: int = 32
) -> tuple[DataFrame, DataFrame]:
    """Check each distinct message as it arrives; returns the quarantined ones and the current catalog.

    Valid messages update the catalog under ``state_root`` as in
    :func:`stream_delta_upsert` (only one stream may feed it), invalid ones go to a
    table of their own with the reason, each exactly once.
    """
    quarantine = EpochTable(changes.sparkSession, f"{out_root}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        reason = validation_reason()
        apply_messages(batch.filter(reason.isNull()), epoch, catalog, state_root, compact_every)
        invalid = new_messages(batch.filter(reason.isNotNull()), epoch, f"{out_root}/messages")
        quarantine.write(epoch, invalid.select("batch_id", "code", "last_modified_t", reason.alias("reason")))

    run_to_end(changes, handle, checkpoint)
    return quarantine.read(), read_streamed_catalog(catalog, state_root)


def deltas_stream(
    spark: SparkSession, folder: str, schema: str | StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A change feed reading parquet files as they arrive in ``folder``, oldest first.

    It has the columns of ``schema`` alone: names of subfolders such as ``day=1`` add none.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*schema.names)
