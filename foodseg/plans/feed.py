"""What the change batches do to the catalog over time: segments gained and lost, and barcodes spelt in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodseg.operators.deltas import change_versions, export_versions, winners
from foodseg.operators.runs import RunModel, latest_published_run_id, load_run_model
from foodseg.plans.deltas import CATALOG_COMPACTION_SQL
from foodseg.plans.model import nearest_centre_sql
from foodseg.session import materialize, new_work_dir, replace_table
from foodseg.sources import tables
from foodseg.streaming.deltas import label_messages

_LATEST = "status = 'published' AND started_at = (SELECT max(started_at) FROM label_runs WHERE status = 'published')"
_FEATURES = ", ".join(tables.FEATURES)

# Expected results, stated in DuckDB SQL: the catalog after every single batch, and all spellings at once.
SEGMENT_DAILY_BALANCE_SQL = f"""
WITH v AS (
  SELECT code, 0 AS batch, last_modified_t, 0 AS is_change, false AS gone, line_no, {_FEATURES} FROM food_products
  UNION ALL
  SELECT code, batch_id, last_modified_t, 1, op = 'delete', NULL, {_FEATURES} FROM product_deltas
),
days AS (SELECT DISTINCT batch_id AS day FROM product_deltas UNION SELECT 0),
catalog AS (
  SELECT day, v.* FROM days JOIN v ON batch <= day
  QUALIFY row_number() OVER (PARTITION BY day, code
    ORDER BY last_modified_t DESC, is_change DESC, batch DESC, gone DESC, line_no DESC NULLS LAST) = 1
),
live AS (SELECT * FROM catalog WHERE NOT gone),
{nearest_centre_sql("live", _LATEST)},
seg AS (SELECT day, code, coalesce(prediction, -1) AS segment FROM labelled),
steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM days),
moves AS (
  SELECT steps.day, a.segment AS was, b.segment AS now
  FROM steps JOIN (SELECT DISTINCT day AS d, code FROM seg UNION SELECT s.day, code FROM seg JOIN steps s ON s.before = seg.day) c ON c.d = steps.day
  LEFT JOIN seg a ON a.day = steps.before AND a.code = c.code
  LEFT JOIN seg b ON b.day = steps.day AND b.code = c.code
),
grid AS (SELECT day, segment FROM (SELECT day FROM days WHERE day > 0), (SELECT cluster AS segment FROM run_centres, run WHERE run_centres.run_id = run.run_id UNION SELECT -1))
SELECT g.day AS batch_id, nullif(g.segment, -1)::INT AS segment,
       count_if(was = g.segment) AS opening,
       count_if(was IS NULL AND now = g.segment) AS added,
       count_if(was IS NOT NULL AND was <> g.segment AND now = g.segment) AS moved_in,
       count_if(was = g.segment AND now IS NOT NULL AND now <> g.segment) AS moved_out,
       count_if(was = g.segment AND now IS NULL) AS removed,
       count_if(now = g.segment) AS closing
FROM grid g LEFT JOIN moves m ON m.day = g.day GROUP BY g.day, g.segment
"""

_SPACE = r"[\s\p{Z}\x{85}]"
UNITE_BARCODE_SPELLINGS_SQL = f"""
WITH base AS ({CATALOG_COMPACTION_SQL}),
t AS (SELECT *, regexp_replace(code, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS bare, ltrim(bare, '0') AS digits FROM base),
f AS (
  SELECT *, CASE WHEN NOT regexp_full_match(bare, '[0-9]+') OR length(digits) > 13 THEN if(regexp_full_match(bare, '[0-9]+'), digits, bare)
                 ELSE lpad(digits, CASE WHEN length(digits) <= 8 THEN 8 ELSE 13 END, '0') END AS form
  FROM t
)
SELECT form AS code, list_sort(list(code)) AS spellings, count_if(NOT deleted)::INT AS live_spellings,
       max(last_modified_t) AS last_modified_t,
       arg_max(deleted, (last_modified_t, batch_id IS NOT NULL, coalesce(batch_id, 0), deleted)) AS deleted
FROM f GROUP BY form HAVING count(*) > 1 OR any_value(code) <> form
"""


def daily_balance(catalog: DataFrame, changes: DataFrame, model: RunModel) -> DataFrame:
    """How many codes each segment of ``model`` has before and after every batch, and where they came from and went.

    Products without a label make up the segment NULL.  One row per batch and segment.
    """
    # The winner after each batch is the greatest version so far.
    in_time = Window.partitionBy("code").orderBy("batch")
    so_far = winners_by_batch(catalog, changes, model).select("code", "batch", F.max("w").over(in_time).alias("w"))
    steps = so_far.select("batch", F.lag("w.segment").over(in_time).alias("was"), F.col("w.segment").alias("now"))
    moves = steps.groupBy("batch", "was", "now").count().where("NOT was <=> now").collect()  # a few rows for each batch
    batches = sorted(r[0] for r in changes.select("batch_id").distinct().collect())
    rows, size = [], dict.fromkeys([*sorted(model.centres), -1], 0)
    for batch in [0, *batches]:
        own = [m for m in moves if m["batch"] == batch]
        for s, opening in size.items():
            added = sum(m["count"] for m in own if m["was"] is None and m["now"] == s)
            moved_in = sum(m["count"] for m in own if m["was"] not in (None, s) and m["now"] == s)
            moved_out = sum(m["count"] for m in own if m["was"] == s and m["now"] is not None)
            removed = sum(m["count"] for m in own if m["was"] == s and m["now"] is None)
            size[s] = opening + added + moved_in - moved_out - removed
            if batch:
                rows.append((batch, None if s < 0 else s, opening, added, moved_in, moved_out, removed, size[s]))
    counts = ("opening", "added", "moved_in", "moved_out", "removed", "closing")
    return catalog.sparkSession.createDataFrame(rows, "batch_id INT, segment INT, " + ", ".join(f"{c} BIGINT" for c in counts))


def winners_by_batch(catalog: DataFrame, changes: DataFrame, model: RunModel) -> DataFrame:
    """``code, batch, w``: the winning version of each code among those of one batch; the export is batch 0.

    Of versions, ``w`` has what ranks them between batches and their segment, which is NULL for deletes.
    """

    def ranked(is_change: int, batch: Column, segment: Column) -> list[str | Column]:
        rank = ["v.last_modified_t", F.lit(is_change).alias("is_change"), batch.alias("batch")]
        return ["code", batch.alias("batch"), F.struct(*rank, segment.alias("segment")).alias("w")]

    segment = F.coalesce("v.prediction", F.lit(-1))
    # Line numbers don't repeat, so lines are told apart without their other values.
    lines = winners(_labelled(export_versions(catalog), model, "last_modified_t", "line_no")).select(*ranked(0, F.lit(0), segment))
    messages = _labelled(change_versions(changes), model, "*").groupBy("code", "v.batch_id").agg(F.max("v").alias("v"))
    messages = messages.select(*ranked(1, F.col("v.batch_id"), F.when(F.col("v.is_delete") == 0, segment)))
    # Lines are partitioned by code already; with the messages dealt out alike, they aren't sent again to follow a code.
    return lines.unionByName(messages.repartition("code"))


def _labelled(versions: DataFrame, model: RunModel, *fields: str) -> DataFrame:
    """``code, v``: these fields of the versions, and the label that ``model`` gives them."""
    labelled = label_messages(model, versions.select("code", "v", *(f"v.{c}" for c in model.features)))
    return labelled.select("code", F.struct(*(f"v.{c}" for c in fields), "prediction").alias("v"))


def segment_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many products each segment of the latest published run gains and loses with every change batch."""
    runs = tables.label_runs(spark, data_dir)
    run = latest_published_run_id(runs)
    model = load_run_model(runs, tables.run_centres(spark, data_dir), tables.feature_sets(spark, data_dir), run)
    return daily_balance(tables.food_products(spark, data_dir), tables.product_deltas(spark, data_dir), model)


def standard_barcode(code: str = "code") -> Column:
    """A barcode without outer white space and, if it is a number, with as many leading zeros as barcodes have."""
    bare = F.regexp_replace(code, r"(?U)^\s+|\s+$", "")
    digits = F.regexp_replace(bare, "^0+", "")
    padded = F.when(F.length(digits) <= 8, F.lpad(digits, 8, "0")).when(F.length(digits) <= 13, F.lpad(digits, 13, "0"))
    return F.when(bare.rlike(r"^[0-9]+\z"), F.coalesce(padded, digits)).otherwise(bare)


def unite_barcode_spellings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Products that the catalog merge keeps apart, or fails to delete, because a barcode is spelt in several ways.

    ``target`` gets a table from each spelling to its standard form, for later merges.
    """
    versions = export_versions(tables.food_products(spark, data_dir)).unionByName(
        change_versions(tables.product_deltas(spark, data_dir))
    )
    spelt = materialize(winners(versions).select(standard_barcode().alias("standard"), "code", "v"), "spellings")
    replace_table(spelt.select("code", "standard"), target or new_work_dir(spark, "barcode_spellings"))
    united = spelt.groupBy("standard").agg(
        F.sort_array(F.collect_list("code")).alias("spellings"),
        F.count_if(F.col("v.is_delete") == 0).cast("int").alias("live_spellings"),
        F.max("v").alias("v"),
    )
    return united.where((F.size("spellings") > 1) | (F.col("spellings")[0] != F.col("standard"))).select(
        F.col("standard").alias("code"),
        "spellings",
        "live_spellings",
        "v.last_modified_t",
        (F.col("v.is_delete") == 1).alias("deleted"),
    )
