"""Jobs over the daily change batches: merged catalog, catalog as of a time, lateness, rescoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.functions.vectors import INF
from foodseg.operators.deltas import MESSAGE, PAYLOAD, change_versions, export_versions, merge_catalog, winners
from foodseg.operators.ordinal import with_next
from foodseg.operators.runs import RunModel, latest_published_run_id, load_run_model
from foodseg.plans.catalog import PUBLISH_SEGMENT_LOOKUP_SQL, publish_segment_lookup
from foodseg.plans.model import nearest_centre_sql
from foodseg.session import materialize, new_work_dir, replace_table
from foodseg.sources import tables
from foodseg.sources.commits import VersionedTable
from foodseg.streaming.deltas import apply_messages, compact_streamed_catalog, label_messages

DEFAULT_AS_OF = dt.datetime(2026, 8, 15, tzinfo=dt.timezone.utc)

# Expected results, stated in DuckDB SQL over the tables registered under their names.
_WINNERS = """
WITH v AS (
  SELECT code, last_modified_t, 0 AS is_change, 0 AS batch_id, 0 AS is_delete, line_no,
         NULL AS exported_at, NULL AS op, NULL AS editor, 'export' AS source, {payload}
  FROM food_products
  UNION ALL
  SELECT code, last_modified_t, 1, batch_id, CASE WHEN op = 'delete' THEN 1 ELSE 0 END, NULL,
         exported_at, op, editor, 'delta', {payload}
  FROM (SELECT DISTINCT * FROM product_deltas WHERE {cond})
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY code
            ORDER BY last_modified_t DESC, is_change DESC, batch_id DESC, is_delete DESC, line_no DESC NULLS LAST,
                     {order}) AS rn
  FROM v
)
"""
_MERGE = _WINNERS + "SELECT code, last_modified_t, source{cols} FROM w WHERE rn = 1 AND is_delete = 0\n"

_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [*MESSAGE, *PAYLOAD])

DELTA_UPSERT_CATALOG_SQL = _MERGE.format(
    payload=", ".join(PAYLOAD), cond="true", cols="".join(f", {c}" for c in PAYLOAD), order=_TIE_ORDER
)

CATALOG_AS_OF_SQL = _MERGE.format(
    payload=", ".join(PAYLOAD),
    cond="exported_at <= TIMESTAMPTZ '2026-08-15 00:00:00+00'",
    cols="",
    order=_TIE_ORDER,
)

CATALOG_COMPACTION_SQL = _WINNERS.format(payload=", ".join(PAYLOAD), cond="true", order=_TIE_ORDER) + (
    "SELECT code, last_modified_t, is_delete = 1 AS deleted, CASE WHEN is_change = 1 THEN batch_id END AS batch_id, "
    + ", ".join(f"CASE WHEN is_delete = 0 THEN {c} END AS {c}" for c in PAYLOAD)
    + " FROM w WHERE rn = 1"
)

# The catalog's winning versions with the line they come from, labelled by the latest published model.
REFRESH_SEGMENT_LOOKUP_SQL = (
    _WINNERS.format(payload=", ".join(PAYLOAD), cond="true", order=_TIE_ORDER)
    + ", won AS (SELECT * FROM w WHERE rn = 1 AND is_delete = 0), lookup AS ("
    + PUBLISH_SEGMENT_LOOKUP_SQL
    + "),"
    + nearest_centre_sql(
        "won", "status = 'published' AND started_at = (SELECT max(started_at) FROM label_runs WHERE status = 'published')"
    )
    + """
SELECT l.code, CASE WHEN k.code IS NULL THEN l.prediction ELSE k.prediction END AS prediction,
       CASE WHEN k.code IS NULL THEN 'scored' ELSE 'kept' END AS origin
FROM labelled l LEFT JOIN lookup k ON l.code = k.code AND l.line_no = k.line_no
"""
)

PRODUCT_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT code, last_modified_t, 0 AS is_change, 0 AS batch_id, 0 AS is_delete, line_no,
         NULL AS exported_at, NULL AS op, NULL AS editor, 'export' AS source, {payload}
  FROM food_products
  UNION ALL
  SELECT code, last_modified_t, 1, batch_id, (op = 'delete')::INT, NULL, exported_at, op, editor, 'delta', {payload}
  FROM product_deltas
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY code, last_modified_t
            ORDER BY is_change DESC, batch_id DESC, is_delete DESC, line_no DESC NULLS LAST, {order}) AS rn
  FROM v
),
h AS (
  SELECT *, lead(last_modified_t) OVER (PARTITION BY code ORDER BY last_modified_t NULLS FIRST) AS valid_to
  FROM w WHERE rn = 1
)
SELECT code, last_modified_t AS valid_from, valid_to, source, {payload} FROM h WHERE is_delete = 0
""".format(payload=", ".join(PAYLOAD), order=_TIE_ORDER)

DELTA_LATE_ROWS_REPORT_SQL = """
WITH g AS (
  SELECT batch_id, op, last_modified_t, exported_at, count(*) AS n FROM product_deltas
  GROUP BY batch_id, exported_at, op, code, last_modified_t, editor, {payload}
),
d AS (
  SELECT *, (floor(epoch(exported_at) / 86400) - floor(last_modified_t / 86400))::INT AS lag_days FROM g
)
SELECT batch_id, sum(n)::BIGINT AS messages, sum(n - 1)::BIGINT AS repeats,
       sum(CASE WHEN op = 'delete' THEN n ELSE 0 END)::BIGINT AS deletes,
       sum(CASE WHEN lag_days > 0 THEN n ELSE 0 END)::BIGINT AS late,
       greatest(max(lag_days), 0)::INT AS max_lateness_days
FROM d GROUP BY batch_id
""".format(payload=", ".join(PAYLOAD))


RESCORE_CHANGED_PRODUCTS_SQL = (
    "WITH merged AS ("
    + DELTA_UPSERT_CATALOG_SQL
    + "), touched AS (SELECT * FROM merged WHERE code IN (SELECT code FROM product_deltas WHERE op = 'upsert')),"
    + nearest_centre_sql(
        "touched", "status = 'published' AND started_at = (SELECT max(started_at) FROM label_runs WHERE status = 'published')"
    )
    + "\nSELECT code, prediction FROM labelled"
)

def delta_upsert_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current catalog after all change batches, written as a table and read back."""
    merged = merge_catalog(tables.food_products(spark, data_dir), tables.product_deltas(spark, data_dir))
    path = target or new_work_dir(spark, "current_catalog")
    replace_table(merged, path)
    return spark.read.parquet(path)


def version_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every product: ``code, valid_from, valid_to, source`` and its values.

    Versions are ordered by edit time, so a late change takes its place among the
    others.  Of versions with the same edit time the one that the catalog merge
    would choose counts.  ``valid_to`` is NULL for products still in the catalog.
    """
    # Reduced first, so that a code shared by many products, with many repeats of a version, isn't
    # sorted by one task.  Then versions are dealt out by code and time, and each task
    # takes over the first time of the next one.
    versions = export_versions(catalog).unionByName(change_versions(changes))
    counted = versions.groupBy("code", F.col("v.last_modified_t").alias("valid_from")).agg(F.max("v").alias("v"))
    return with_next(counted, ["code"], "valid_from", "valid_to").where("v.is_delete = 0").select(
        "code", "valid_from", "valid_to", "v.source", *(f"v.{c}" for c in PAYLOAD)
    )


def product_version_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """When each version of each product was valid, written as a table and read back."""
    history = version_history(tables.food_products(spark, data_dir), tables.product_deltas(spark, data_dir))
    path = target or new_work_dir(spark, "version_history")
    replace_table(history, path)
    return spark.read.parquet(path)


def catalog_compaction(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Fold the change batches into a new base of the catalog, so that later merges read less.

    One row per code; deleted ones stay, or a late older edit would revive them.
    ``state`` is the folder of a streamed catalog.
    """
    catalog, state = tables.food_products(spark, data_dir), state or new_work_dir(spark, "streamed_catalog")
    apply_messages(tables.product_deltas(spark, data_dir), 0, catalog, state, compact_every=2)
    base = compact_streamed_catalog(catalog, state, epoch=0, keep=0)
    deleted = F.col("v.is_delete") == 1
    return base.select(
        "code",
        "v.last_modified_t",
        deleted.alias("deleted"),
        F.when(F.col("v.is_change") == 1, F.col("v.batch_id")).alias("batch_id"),
        *[F.when(~deleted, F.col(f"v.{c}")).alias(c) for c in PAYLOAD],
    )


def start_lookup(table: VersionedTable, catalog: DataFrame, lookup: DataFrame, model: RunModel) -> None:
    """Fill ``table`` with the segment of every code of the export ``catalog``.

    ``lookup`` has ``code, line_no, prediction``.  A code keeps its segment there if it comes from the code's
    current line; others are labelled by ``model``.
    """
    known = lookup.select("code", F.col("line_no").alias("_line"), F.col("prediction").alias("_prediction"))
    rows = _scored(winners(export_versions(catalog)), model).join(known, "code", "left")
    kept = F.col("_line").eqNullSafe(F.col("v.line_no"))
    prediction = F.when(kept, F.col("_prediction")).otherwise(F.col("prediction"))
    table.replace(rows.select("code", "v", prediction.alias("prediction"), F.when(kept, "kept").otherwise("scored").alias("origin")))


def refresh_lookup(table: VersionedTable, changes: DataFrame, model: RunModel) -> None:
    """Bring a lookup up to date with ``changes`` alone; the catalog isn't read.

    The lookup keeps the version behind each segment, deletes included.  So batches may come in any
    order, one by one or together, and again: a late edit older than the current version changes nothing.
    """
    current = table.current()
    changed = _scored(winners(change_versions(changes)), model).withColumn("origin", F.lit("scored"))
    rows = table.read(current).unionByName(changed)
    newest = rows.groupBy("code").agg(F.max(F.struct("v", "prediction", "origin")).alias("r")).select("code", "r.*")
    table.replace(newest, current)
    table.remove_replaced()


def read_lookup(table: VersionedTable) -> DataFrame:
    """``code, prediction, origin`` of every code that isn't deleted."""
    return table.read().where("v.is_delete = 0").select("code", "prediction", "origin")


def _scored(versions: DataFrame, model: RunModel) -> DataFrame:
    """``code, v, prediction``: versions labelled by ``model``."""
    return label_messages(model, versions.select("code", "v", *(f"v.{c}" for c in model.features))).select("code", "v", "prediction")


def refresh_segment_lookup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The published lookup from barcode to segment, brought up to date with the change batches."""
    runs = tables.label_runs(spark, data_dir)
    run = latest_published_run_id(runs)
    model = load_run_model(runs, tables.run_centres(spark, data_dir), tables.feature_sets(spark, data_dir), run)
    table = VersionedTable(spark, target or new_work_dir(spark, "fresh_lookup"))
    if table.current() is None:
        start_lookup(table, tables.food_products(spark, data_dir), publish_segment_lookup(spark, data_dir), model)
    refresh_lookup(table, tables.product_deltas(spark, data_dir), model)
    return read_lookup(table)


def catalog_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live codes as known at ``as_of``: the export plus the batches exported by then."""
    changes = tables.product_deltas(spark, data_dir).filter(F.col("exported_at") <= F.lit(as_of))
    return merge_catalog(tables.food_products(spark, data_dir), changes).select("code", "last_modified_t", "source")


def delta_late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: messages, repeated messages, deletes and messages dated before the batch day.

    Days are whole UTC days counted from Unix seconds, independent of the
    session time zone.
    """
    d = tables.product_deltas(spark, data_dir)
    copies = d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("n"))
    batch_day = F.floor(F.unix_seconds("exported_at") / 86400)
    edit_day = F.floor(F.col("last_modified_t") / 86400)
    lag = (batch_day - edit_day).cast("int")
    per = copies.select("batch_id", "op", "n", lag.alias("lag"))
    return per.groupBy("batch_id").agg(
        F.sum("n").alias("messages"),
        F.sum(F.col("n") - 1).alias("repeats"),
        F.sum(F.when(F.col("op") == "delete", F.col("n")).otherwise(0)).alias("deletes"),
        F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).alias("late"),
        F.greatest(F.max("lag"), F.lit(0)).cast("int").alias("max_lateness_days"),
    )


def rescore_changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes touched by an upsert, labelled with the latest published model instead of a refit."""
    runs = tables.label_runs(spark, data_dir)
    run = latest_published_run_id(runs)
    model = load_run_model(runs, tables.run_centres(spark, data_dir), tables.feature_sets(spark, data_dir), run)
    deltas = tables.product_deltas(spark, data_dir)
    # Only versions of touched codes enter the merge; the rest of the catalog isn't shuffled for it.
    touched = materialize(deltas.filter(F.col("op") == "upsert").select("code").distinct(), "touched_codes")
    catalog = tables.food_products(spark, data_dir).join(touched, "code", "left_semi")
    rows = merge_catalog(catalog, deltas.join(touched, "code", "left_semi"))
    infinite = F.lit(False)
    for c in model.features:
        infinite = infinite | F.coalesce(F.abs(F.col(c)) == F.lit(INF), F.lit(False))
    return rows.select("code", F.when(~infinite, model.predict()).alias("prediction"))


def fit_by_month(products: DataFrame, model: RunModel) -> DataFrame:
    """``month, products, unplaced, median_distance`` of products by the UTC month of ``edited`` (Unix seconds).

    Distances are those to the model's nearest centre.  Products that have none, by an
    infinite feature or a zero vector under cosine, are unplaced.  The median's rank is
    within 0.01 % of the exact one.
    """
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.col("edited") / 86_400).cast("int"))
    placed = products.where("edited IS NOT NULL").select(
        F.trunc(day, "month").alias("month"), F.when(~model.has_infinite(), model.distance()).alias("distance")
    )
    return placed.groupBy("month").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("distance").isNull()).alias("unplaced"),
        F.percentile_approx("distance", 0.5, 10_000).alias("median_distance"),
    )


def model_fit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the latest published model still fits the products edited in each month, to decide when to refit."""
    runs = tables.label_runs(spark, data_dir)
    run = latest_published_run_id(runs)
    model = load_run_model(runs, tables.run_centres(spark, data_dir), tables.feature_sets(spark, data_dir), run)
    current = merge_catalog(tables.food_products(spark, data_dir), tables.product_deltas(spark, data_dir))
    return fit_by_month(current.withColumnRenamed("last_modified_t", "edited"), model)
