"""Jobs over the history of segmentation runs: snapshots, positional and keyed diffs, run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodseg.operators.ordinal import differs, pair_by_position, with_row_num
from foodseg.operators.runs import canonical_map, latest_published_run_id
from foodseg.session import bounded_broadcast
from foodseg.sources import tables

# Expected results, stated in DuckDB SQL over the tables registered under their names.
_RANKED = """
WITH ranked AS (
  SELECT run_id, pos, line_no, prediction,
         (row_number() OVER (PARTITION BY run_id ORDER BY pos) - 1)::BIGINT AS row_num
  FROM published_labels
)
"""

SELECT_PREDICTIONS_SQL = "SELECT prediction FROM published_labels WHERE run_id = 5"

ROW_ORDINAL_SQL = _RANKED + "SELECT row_num, pos, prediction FROM ranked WHERE run_id = 5"

POSITIONAL_JOIN_SQL = (
    _RANKED
    + """
SELECT coalesce(o.row_num, n.row_num) AS row_num, o.prediction AS prediction_was, n.prediction AS prediction_now
FROM (SELECT * FROM ranked WHERE run_id = 4) o
FULL JOIN (SELECT * FROM ranked WHERE run_id = 5) n ON o.row_num = n.row_num
"""
)

PREDICTION_DIFF_SQL = (
    "SELECT * FROM ("
    + POSITIONAL_JOIN_SQL
    + ") WHERE (prediction_was = prediction_now) IS NOT TRUE"
)

CHANGED_ROWS_SQL = PREDICTION_DIFF_SQL

PREVIEW_SQL = PREDICTION_DIFF_SQL + " ORDER BY row_num LIMIT 20"

KEYED_PREDICTION_DIFF_SQL = """
WITH o AS (SELECT line_no, prediction FROM published_labels WHERE run_id = 4 AND line_no IS NOT NULL),
n AS (SELECT line_no, prediction FROM published_labels WHERE run_id = 5 AND line_no IS NOT NULL)
SELECT coalesce(o.line_no, n.line_no) AS line_no, o.prediction AS prediction_was, n.prediction AS prediction_now,
       CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM o FULL JOIN n ON o.line_no = n.line_no
WHERE (o.prediction = n.prediction) IS NOT TRUE
"""

LABEL_TRANSITION_MATRIX_SQL = """
WITH o AS (SELECT line_no, prediction FROM published_labels WHERE run_id = 4 AND line_no IS NOT NULL),
n AS (SELECT line_no, prediction FROM published_labels WHERE run_id = 5 AND line_no IS NOT NULL)
SELECT o.prediction AS prediction_was, n.prediction AS prediction_now, count(*)::BIGINT AS lines
FROM o JOIN n ON o.line_no = n.line_no
GROUP BY 1, 2
"""

LABEL_CHURN_BY_RUN_SQL = (
    _RANKED
    + """
, runs AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
  FROM label_runs WHERE status = 'published' AND run_id IN (SELECT run_id FROM published_labels)
),
cnt AS (SELECT run_id, count(*) AS n FROM ranked GROUP BY run_id),
ch AS (
  SELECT r.run_id, count(*) AS changed
  FROM runs r JOIN ranked n ON n.run_id = r.run_id
  JOIN ranked o ON o.run_id = r.previous_run_id AND o.row_num = n.row_num
  WHERE (o.prediction = n.prediction) IS NOT TRUE
  GROUP BY r.run_id
)
SELECT r.run_id, r.previous_run_id, cn.n::BIGINT AS rows, coalesce(ch.changed, 0)::BIGINT AS changed,
       greatest(cn.n - co.n, 0)::BIGINT AS added, greatest(co.n - cn.n, 0)::BIGINT AS removed
FROM runs r JOIN cnt cn ON cn.run_id = r.run_id JOIN cnt co ON co.run_id = r.previous_run_id
LEFT JOIN ch ON ch.run_id = r.run_id
"""
)

CLUSTER_SIZES_BY_RUN_SQL = """
SELECT p.run_id, r.status, p.prediction, count(*)::BIGINT AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY p.run_id) AS share
FROM published_labels p LEFT JOIN label_runs r ON p.run_id = r.run_id
GROUP BY p.run_id, r.status, p.prediction
"""

LATEST_PUBLISHED_SNAPSHOT_SQL = (
    _RANKED
    + """
SELECT row_num, line_no, prediction FROM ranked
WHERE run_id = (SELECT run_id FROM label_runs WHERE status = 'published' ORDER BY started_at DESC, run_id DESC LIMIT 1)
"""
)

RUN_HISTORY_SUMMARY_SQL = """
SELECT r.run_id, r.status,
       CASE WHEN r.finished_at IS NULL THEN NULL ELSE floor(epoch(r.finished_at) - epoch(r.started_at)) END::BIGINT AS duration_s,
       count(p.pos)::BIGINT AS rows,
       count(p.line_no)::BIGINT AS keyed_rows,
       count(p.pos) FILTER (WHERE p.prediction IS NULL)::BIGINT AS null_labels,
       count(DISTINCT p.prediction)::BIGINT AS distinct_labels,
       count(p.pos) FILTER (WHERE p.prediction >= r.k)::BIGINT AS labels_over_k,
       coalesce(r.run_id = (SELECT run_id FROM label_runs WHERE status = 'published'
                            ORDER BY started_at DESC, run_id DESC LIMIT 1), false) AS is_current
FROM label_runs r LEFT JOIN published_labels p ON p.run_id = r.run_id
GROUP BY r.run_id, r.status, r.finished_at, r.started_at, r.k
"""

CANONICAL_CLUSTER_NUMBERING_SQL = """
WITH c AS (
  SELECT run_id, cluster, (row_number() OVER (PARTITION BY run_id ORDER BY centre, cluster) - 1)::INT AS canonical
  FROM (SELECT DISTINCT run_id, cluster, centre FROM run_centres)
)
SELECT p.run_id, p.pos, p.prediction, c.canonical
FROM published_labels p LEFT JOIN c ON p.run_id = c.run_id AND p.prediction = c.cluster
WHERE p.run_id IN (SELECT run_id FROM run_centres)
"""

CENTRES_IN_RAW_UNITS_SQL = """
WITH c AS (SELECT DISTINCT run_id, cluster, centre FROM run_centres),
e AS (SELECT c.run_id, c.cluster, i - 1 AS slot, c.centre[i] AS scaled
      FROM c, range(1, 1 + len(c.centre)) t(i))
SELECT e.run_id, e.cluster, e.slot::INT AS slot, f.column_name, e.scaled, e.scaled * r.scales[e.slot + 1] AS raw
FROM e JOIN label_runs r ON e.run_id = r.run_id
LEFT JOIN (SELECT DISTINCT set_name, slot, column_name FROM feature_sets) f
  ON f.set_name = r.feature_set AND f.slot = e.slot
WHERE r.scales IS NOT NULL
"""


CENTRE_DRIFT_SQL = """
WITH rc AS (SELECT DISTINCT run_id, cluster, centre FROM run_centres),
runs AS (
  SELECT run_id, feature_set, scales FROM label_runs
  WHERE status = 'published' AND run_id IN (SELECT run_id FROM rc)
),
r2 AS (SELECT run_id, lag(run_id) OVER (PARTITION BY feature_set ORDER BY run_id) AS prev FROM runs),
vals AS (
  SELECT rc.run_id, rc.cluster, t.i, rc.centre[t.i] * r.scales[t.i] AS v
  FROM rc JOIN runs r USING (run_id), range(1, len(rc.centre) + 1) t(i)
),
pairs AS (
  SELECT a.run_id, a.cluster, r2.prev AS previous_run_id, b.cluster AS pc, sqrt(sum((a.v - b.v) ^ 2)) AS d
  FROM vals a JOIN r2 ON a.run_id = r2.run_id JOIN vals b ON b.run_id = r2.prev AND b.i = a.i
  GROUP BY a.run_id, a.cluster, r2.prev, b.cluster
)
SELECT run_id, cluster, previous_run_id, arg_min(pc, (d, pc))::INT AS nearest_previous, min(d) AS distance
FROM pairs GROUP BY run_id, cluster, previous_run_id
"""

LABEL_STABILITY_SQL = """
WITH c AS (
  SELECT run_id, cluster, (row_number() OVER (PARTITION BY run_id ORDER BY centre, cluster) - 1) AS canonical
  FROM (SELECT DISTINCT run_id, cluster, centre FROM run_centres)
),
runs AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id) - 1 AS idx
  FROM (SELECT DISTINCT run_id FROM published_labels WHERE line_no IS NOT NULL)
  WHERE run_id IN (SELECT run_id FROM c)
),
lab AS (
  SELECT p.line_no, r.idx, max(c.canonical) AS canonical
  FROM published_labels p JOIN runs r ON p.run_id = r.run_id
  LEFT JOIN c ON c.run_id = p.run_id AND c.cluster = p.prediction
  WHERE p.line_no IS NOT NULL
  GROUP BY p.line_no, r.idx
),
steps AS (
  SELECT *, lag(idx) OVER w AS pidx, lag(canonical) OVER w AS pc
  FROM lab WINDOW w AS (PARTITION BY line_no ORDER BY idx)
)
SELECT line_no, count(*)::INT AS runs, count(DISTINCT canonical)::INT AS distinct_labels,
       (list(canonical ORDER BY idx DESC))[1]::INT AS last_label,
       count(*) FILTER (WHERE pidx = idx - 1 AND (pc = canonical) IS NOT TRUE)::INT AS changes
FROM steps GROUP BY line_no
"""

def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.published_labels(spark, data_dir)


def _run_rows(spark: SparkSession, data_dir: str, run: int) -> DataFrame:
    return _labels(spark, data_dir).filter(F.col("run_id") == run)


def select_predictions(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """A snapshot narrowed to its label column, every row and repeated value kept."""
    return _run_rows(spark, data_dir, run).select("prediction")


def ranked_runs(labels: DataFrame, runs: list[int] | None = None) -> DataFrame:
    """``run_id, pos, line_no, prediction, row_num`` with row_num the rank in pos order per run."""
    if runs is not None:
        labels = labels.filter(F.col("run_id").isin(runs))
    return with_row_num(labels.select("run_id", "pos", "line_no", "prediction"), ["pos"], ["run_id"])


def row_ordinal(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """A snapshot's rows numbered 0.. by position, whatever the partitioning."""
    return ranked_runs(_labels(spark, data_dir), [run]).select("row_num", "pos", "prediction")


def _paired(spark: SparkSession, data_dir: str, old_run: int, new_run: int) -> DataFrame:
    ranked = ranked_runs(_labels(spark, data_dir), [old_run, new_run])
    return pair_by_position(ranked.filter(F.col("run_id") == old_run), ranked.filter(F.col("run_id") == new_run))


def positional_join(spark: SparkSession, data_dir: str, old_run: int = 4, new_run: int = 5) -> DataFrame:
    """Two snapshots paired row by row, the shorter padded with NULL."""
    return _paired(spark, data_dir, old_run, new_run).select("row_num", "prediction_was", "prediction_now")


def prediction_diff(spark: SparkSession, data_dir: str, old_run: int = 4, new_run: int = 5) -> DataFrame:
    """Changed, added and removed labels of two snapshots paired by position."""
    p = _paired(spark, data_dir, old_run, new_run)
    return p.filter(differs("prediction_was", "prediction_now")).select("row_num", "prediction_was", "prediction_now")


def changed_rows(spark: SparkSession, data_dir: str, old_run: int = 4, new_run: int = 5) -> DataFrame:
    """Position-paired labels that are not two equal non-NULL values."""
    return prediction_diff(spark, data_dir, old_run, new_run)


def preview(spark: SparkSession, data_dir: str, old_run: int = 4, new_run: int = 5, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the positional diff in row_num order (a top-n, not a full sort)."""
    return prediction_diff(spark, data_dir, old_run, new_run).orderBy("row_num").limit(n)


def _keyed(spark: SparkSession, data_dir: str, run: int, side: str) -> DataFrame:
    """One row per line_no of a run; a line_no repeated within the run fails the job."""
    rows = _run_rows(spark, data_dir, run).filter(F.col("line_no").isNotNull())
    g = rows.groupBy("line_no").agg(F.count(F.lit(1)).alias("_n"), F.max("prediction").alias("_p"))
    dup = F.raise_error(F.concat(F.lit(f"line_no repeated in run {run}: "), F.col("line_no").cast("string")))
    return g.select(
        "line_no",
        F.when(F.col("_n") > 1, dup.cast("int")).otherwise(F.col("_p")).alias(f"prediction_{side}"),
        F.lit(True).alias(f"_in_{side}"),
    )


def keyed_prediction_diff(spark: SparkSession, data_dir: str, old_run: int = 4, new_run: int = 5) -> DataFrame:
    """Labels of two runs paired by line, with each difference classified."""
    j = _keyed(spark, data_dir, old_run, "was").join(_keyed(spark, data_dir, new_run, "now"), "line_no", "full")
    change = (
        F.when(F.col("_in_was").isNull(), F.lit("added"))
        .when(F.col("_in_now").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return j.filter(differs("prediction_was", "prediction_now")).select(
        "line_no", "prediction_was", "prediction_now", change.alias("change")
    )


def label_transition_matrix(spark: SparkSession, data_dir: str, old_run: int = 4, new_run: int = 5) -> DataFrame:
    """How many lines moved from each old cluster to each new one, matched by line."""
    j = _keyed(spark, data_dir, old_run, "was").join(_keyed(spark, data_dir, new_run, "now"), "line_no")
    return j.groupBy("prediction_was", "prediction_now").agg(F.count(F.lit(1)).alias("lines"))


def label_churn_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published run: rows changed, added and removed against the previous published run.

    All runs are ranked in one pass, each run's rows are paired with those of
    the run before it in one full outer join on (comparison, row_num), and
    the counts come from one aggregate.
    """
    labels = _labels(spark, data_dir)
    with_rows = _run_ids(labels)
    published = tables.label_runs(spark, data_dir).filter(F.col("status") == "published").select("run_id")
    ordered = sorted({int(r["run_id"]) for r in published.collect()} & with_rows)
    pairs = list(zip(ordered[1:], ordered[:-1]))
    # One row per compared run: a table the size of the run log.
    runs = F.broadcast(spark.createDataFrame(pairs, "run_id BIGINT, previous_run_id BIGINT"))
    ranked = ranked_runs(labels, ordered)
    now = ranked.join(runs, "run_id").select(
        F.col("run_id").alias("cmp"), "row_num", F.col("prediction").alias("now"), F.lit(True).alias("_n")
    )
    was = ranked.join(runs.withColumnRenamed("run_id", "cmp"), ranked.run_id == F.col("previous_run_id")).select(
        "cmp", "row_num", F.col("prediction").alias("was"), F.lit(True).alias("_o")
    )
    j = now.join(was, ["cmp", "row_num"], "full")
    both = F.col("_n").isNotNull() & F.col("_o").isNotNull()
    counts = j.groupBy("cmp").agg(
        F.count("_n").alias("rows"),
        F.count(F.when(both & differs("was", "now"), 1)).alias("changed"),
        F.count(F.when(F.col("_o").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_n").isNull(), 1)).alias("removed"),
    )
    return runs.join(counts, runs.run_id == counts.cmp).select(
        "run_id", "previous_run_id", "rows", "changed", "added", "removed"
    )


def _run_ids(labels: DataFrame) -> set[int]:
    """Runs that have snapshot rows: one partially aggregated pass over one column."""
    return {int(r["run_id"]) for r in labels.select("run_id").distinct().collect()}


def cluster_sizes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per cluster of every stored snapshot, with the run's status and each cluster's share."""
    sizes = _labels(spark, data_dir).groupBy("run_id", "prediction").agg(F.count(F.lit(1)).alias("lines"))
    runs = bounded_broadcast(tables.label_runs(spark, data_dir).select("run_id", "status"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("run_id"))
    return sizes.join(runs, "run_id", "left").select("run_id", "status", "prediction", "lines", share.alias("share"))


def latest_published_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest published run, numbered by position; empty when nothing is published."""
    run = latest_published_run_id(tables.label_runs(spark, data_dir))
    labels = _labels(spark, data_dir)
    if run is None:
        return labels.limit(0).select(
            F.lit(None).cast("bigint").alias("row_num"), "line_no", "prediction"
        )
    return ranked_runs(labels, [run]).select("row_num", "line_no", "prediction")


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with its status, duration and the shape of its stored snapshot."""
    runs = tables.label_runs(spark, data_dir)
    current = latest_published_run_id(runs)
    small = bounded_broadcast(runs.select("run_id", "k"))
    per_run = (
        _labels(spark, data_dir)
        .join(small, "run_id")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("line_no").alias("keyed_rows"),
            F.count(F.when(F.col("prediction").isNull(), 1)).alias("null_labels"),
            F.countDistinct("prediction").alias("distinct_labels"),
            F.count(F.when(F.col("prediction") >= F.col("k"), 1)).alias("labels_over_k"),
        )
    )
    duration = F.floor(F.unix_micros("finished_at") / 1_000_000 - F.unix_micros("started_at") / 1_000_000)
    j = runs.join(per_run, "run_id", "left")
    return j.select(
        "run_id",
        "status",
        F.when(F.col("finished_at").isNotNull(), duration).cast("bigint").alias("duration_s"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ["rows", "keyed_rows", "null_labels", "distinct_labels", "labels_over_k"]],
        F.coalesce(F.col("run_id") == F.lit(current), F.lit(False)).alias("is_current"),
    )


def canonical_cluster_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's labels renumbered by the lexicographic order of its centres."""
    cmap = bounded_broadcast(canonical_map(tables.run_centres(spark, data_dir)))
    runs_with_centres = bounded_broadcast(cmap.select("run_id").distinct())
    labels = _labels(spark, data_dir).join(runs_with_centres, "run_id", "left_semi")
    j = labels.join(cmap, (labels.run_id == cmap.run_id) & (labels.prediction == cmap.cluster), "left")
    return j.select(labels.run_id, "pos", "prediction", "canonical")


def centres_in_raw_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published centre value in scaled and original units, by feature name."""
    rc = tables.run_centres(spark, data_dir).select("run_id", "cluster", "centre").distinct()
    runs = tables.label_runs(spark, data_dir).filter(F.col("scales").isNotNull()).select("run_id", "feature_set", "scales")
    fs = tables.feature_sets(spark, data_dir).select("set_name", "slot", "column_name").distinct()
    e = rc.select("run_id", "cluster", F.posexplode("centre").alias("slot", "scaled"))
    j = e.join(runs, "run_id").join(
        fs, (F.col("set_name") == F.col("feature_set")) & (fs.slot == e.slot), "left"
    )
    return j.select(
        "run_id",
        "cluster",
        e.slot.cast("int").alias("slot"),
        "column_name",
        "scaled",
        (F.col("scaled") * F.element_at("scales", e.slot + 1)).alias("raw"),
    )


def centre_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each published centre moved since the previous published run with the same features.

    Centres are compared in original units; each cluster is matched with the
    nearest centre of the previous run, ties to the lower cluster.
    """
    rc = tables.run_centres(spark, data_dir).select("run_id", "cluster", "centre").distinct()
    runs = tables.label_runs(spark, data_dir).filter(F.col("status") == "published")
    runs = runs.join(rc.select("run_id").distinct(), "run_id", "left_semi").select("run_id", "feature_set", "scales")
    runs = runs.withColumn(
        "previous_run_id", F.lag("run_id").over(Window.partitionBy("feature_set").orderBy("run_id"))
    )
    raw = rc.join(runs, "run_id").select(
        "run_id",
        "cluster",
        "previous_run_id",
        F.zip_with("centre", "scales", lambda c, s: c * s).alias("raw"),
    )
    prev = raw.select(
        F.col("run_id").alias("p_run"), F.col("cluster").alias("p_cluster"), F.col("raw").alias("p_raw")
    )
    j = raw.filter(F.col("previous_run_id").isNotNull()).join(prev, F.col("previous_run_id") == F.col("p_run"))
    dist = F.sqrt(
        F.aggregate(F.zip_with("raw", "p_raw", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    )
    best = j.groupBy("run_id", "cluster", "previous_run_id").agg(
        F.min(F.struct(dist.alias("d"), F.col("p_cluster").alias("c"))).alias("m")
    )
    return best.select(
        "run_id", "cluster", "previous_run_id", F.col("m.c").alias("nearest_previous"), F.col("m.d").alias("distance")
    )


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose canonical segment changes across published runs.

    Labels are renumbered canonically per run; each line's labels are then
    compared run to run with a window over that line's few rows.
    """
    rc = tables.run_centres(spark, data_dir)
    cmap = bounded_broadcast(canonical_map(rc))
    labels = _labels(spark, data_dir).filter(F.col("line_no").isNotNull())
    with_centres = {int(r["run_id"]) for r in rc.select("run_id").distinct().collect()}
    ordered = sorted(_run_ids(labels) & with_centres)
    runs = F.broadcast(spark.createDataFrame(list(enumerate(ordered)), "idx INT, run_id BIGINT"))
    lab = labels.join(runs, "run_id").join(
        cmap, (labels.run_id == cmap.run_id) & (labels.prediction == cmap.cluster), "left"
    ).select("line_no", "idx", "canonical")
    per_line_run = lab.groupBy("line_no", "idx").agg(F.max("canonical").alias("canonical"))
    w = Window.partitionBy("line_no").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    prev_lab = F.lag("canonical").over(w)
    steps = per_line_run.select(
        "line_no",
        "idx",
        "canonical",
        F.when(prev_idx == F.col("idx") - 1, differs(prev_lab, F.col("canonical"))).alias("_changed"),
    )
    return steps.groupBy("line_no").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.countDistinct("canonical").cast("int").alias("distinct_labels"),
        F.max_by("canonical", "idx").cast("int").alias("last_label"),
        F.count(F.when(F.col("_changed"), 1)).cast("int").alias("changes"),
    )
