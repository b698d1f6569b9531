"""Clustering jobs: fit, assign, score and compare k-means models of the catalog."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodseg.functions.blocks import nearest, sq_distances, vectors
from foodseg.functions.vectors import all_of, filled, min_sq_dist, norm
from foodseg.operators import kmeans as km
from foodseg.operators import silhouette as sil
from foodseg.operators.features import check_numeric, has_infinite
from foodseg.operators.runs import label_rows, latest_published_run_id, load_run_model
from foodseg.plans.prepare import prepare_catalog
from foodseg.session import materialize
from foodseg.sources import tables
from foodseg.sources.tables import FEATURES

ZCOLS = [f"z{i}" for i in range(len(FEATURES))]

# Expected results, stated in DuckDB SQL: nearest published centre of each line, and
# the per-cluster cost of a published labelling.
KMEANS_ASSIGN_SQL = """
WITH run AS (SELECT * FROM label_runs WHERE run_id = 4),
scaled AS (
  SELECT line_no, {zs}
  FROM food_products, run WHERE {finite}
),
d AS (
  SELECT s.line_no, c.cluster,
         CASE WHEN run.distance_measure = 'cosine'
              THEN CASE WHEN ({zz}) = 0 THEN NULL
                        ELSE 1 - ({zc}) / (sqrt({zz}) * sqrt({cc})) END
              ELSE {sq} END AS dist
  FROM scaled s, (SELECT DISTINCT run_id, cluster, centre FROM run_centres) c, run
  WHERE c.run_id = run.run_id
)
SELECT line_no, CASE WHEN count(dist) = 0 THEN NULL ELSE arg_min(cluster, (dist, cluster)) END::INT AS prediction
FROM d GROUP BY line_no
""".format(
    zs=", ".join(
        f"CASE WHEN run.scales[{i + 1}] = 0 THEN 0.0 "
        f"ELSE (CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END) / run.scales[{i + 1}] END AS z{i}"
        for i, c in enumerate(FEATURES)
    ),
    finite=" AND ".join(f"coalesce(NOT isinf({c}), true)" for c in FEATURES),
    zz=" + ".join(f"s.z{i} * s.z{i}" for i in range(len(FEATURES))),
    zc=" + ".join(f"s.z{i} * c.centre[{i + 1}]" for i in range(len(FEATURES))),
    cc=" + ".join(f"c.centre[{i + 1}] * c.centre[{i + 1}]" for i in range(len(FEATURES))),
    sq=" + ".join(f"(s.z{i} - c.centre[{i + 1}]) ^ 2" for i in range(len(FEATURES))),
)

def nearest_centre_sql(source: str, run_filter: str, features: list[str] = FEATURES) -> str:
    """CTEs labelling rows of ``source`` with the nearest centre of the run chosen by ``run_filter``.

    Defines ``run`` and ``labelled`` (the source columns plus ``z0..``,
    ``inf``, ``min_sq`` and ``prediction``); an infinite feature, or a zero
    vector under cosine, gives a NULL prediction.
    """
    d = len(features)
    zs = ", ".join(
        f"CASE WHEN run.scales[{i + 1}] = 0 THEN 0.0 "
        f"ELSE (CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END) / run.scales[{i + 1}] END AS z{i}"
        for i, c in enumerate(features)
    )
    inf = " OR ".join(f"coalesce(isinf({c}), false)" for c in features)
    zz = " + ".join(f"s.z{i} * s.z{i}" for i in range(d))
    zc = " + ".join(f"s.z{i} * c.centre[{i + 1}]" for i in range(d))
    cc = " + ".join(f"c.centre[{i + 1}] * c.centre[{i + 1}]" for i in range(d))
    sq = " + ".join(f"(s.z{i} - c.centre[{i + 1}]) ^ 2" for i in range(d))
    return f"""
run AS (SELECT * FROM label_runs WHERE {run_filter}),
src AS (SELECT row_number() OVER () AS rid, * FROM {source}),
scaled AS (SELECT src.*, ({inf}) AS inf, {zs} FROM src, run),
d AS (
  SELECT s.rid, c.cluster, {sq} AS sq,
         CASE WHEN run.distance_measure = 'cosine'
              THEN CASE WHEN ({zz}) = 0 THEN NULL ELSE 1 - ({zc}) / (sqrt({zz}) * sqrt({cc})) END
              ELSE {sq} END AS dist
  FROM scaled s, (SELECT DISTINCT run_id, cluster, centre FROM run_centres) c, run
  WHERE c.run_id = run.run_id
),
best AS (
  SELECT rid, CASE WHEN count(dist) = 0 THEN NULL ELSE arg_min(cluster, (dist, cluster)) END AS p,
         min(sq) AS min_sq
  FROM d GROUP BY rid
),
labelled AS (
  SELECT s.*, best.min_sq, CASE WHEN s.inf THEN NULL ELSE best.p END::INT AS prediction
  FROM scaled s JOIN best USING (rid)
)"""


CENTRE_DISTANCE_OUTLIERS_SQL = (
    "WITH fin AS (SELECT * FROM food_products WHERE "
    + " AND ".join(f"coalesce(NOT isinf({c}), true)" for c in FEATURES)
    + "),"
    + nearest_centre_sql("fin", "run_id = 4").replace("run.distance_measure = 'cosine'", "false")
    + """
SELECT row_number() OVER (ORDER BY sqrt(min_sq) DESC, line_no)::INT AS rank, line_no, code, prediction,
       sqrt(min_sq) AS distance
FROM labelled ORDER BY rank LIMIT 100
"""
)


_LABELLED_RUN5 = """
WITH lab AS (
  SELECT f.line_no, p.prediction AS cluster, {filled}
  FROM published_labels p JOIN food_products f ON p.line_no = f.line_no
  WHERE p.run_id = 5 AND p.prediction IS NOT NULL AND {finite}
),
sd AS (SELECT {sds} FROM lab),
z AS (SELECT line_no, cluster, {scaled} FROM lab, sd)
""".format(
    filled=", ".join(f"CASE WHEN f.{c} IS NULL OR isnan(f.{c}) THEN 0.0 ELSE f.{c} END AS x{i}" for i, c in enumerate(FEATURES)),
    finite=" AND ".join(f"coalesce(NOT isinf(f.{c}), true)" for c in FEATURES),
    sds=", ".join(f"coalesce(stddev_samp(x{i}), 0.0) AS s{i}" for i in range(len(FEATURES))),
    scaled=", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE x{i} / s{i} END AS z{i}" for i in range(len(FEATURES))),
)

KMEANS_COST_SQL = (
    _LABELLED_RUN5
    + """
, m AS (SELECT cluster, count(*) AS size, {means} FROM z GROUP BY cluster)
SELECT m.cluster::INT AS cluster, m.size::BIGINT AS size, [{mcols}]::DOUBLE[] AS centre,
       sum({sq}) AS cost
FROM z JOIN m USING (cluster)
GROUP BY m.cluster, m.size, {mcols}
""".format(
        means=", ".join(f"avg(z{i}) AS m{i}" for i in range(len(FEATURES))),
        mcols=", ".join(f"m.m{i}" for i in range(len(FEATURES))),
        sq=" + ".join(f"(z.z{i} - m.m{i}) ^ 2" for i in range(len(FEATURES))),
    )
)

_SIL_CORE = """
, m AS (SELECT cluster, count(*) AS n, {means}, {vars} FROM z GROUP BY cluster),
d AS (
  SELECT z.line_no, z.cluster AS own, m.cluster, m.n,
         {dist} AS dist
  FROM z, m
),
ab AS (
  SELECT line_no, own,
         max(CASE WHEN cluster = own THEN (CASE WHEN n > 1 THEN dist * n / (n - 1) ELSE 0.0 END) END) AS a,
         min(CASE WHEN cluster <> own THEN dist END) AS b,
         max(CASE WHEN cluster = own THEN n END) AS n_own
  FROM d GROUP BY line_no, own
),
s AS (
  SELECT line_no, own AS cluster, a, b,
         CASE WHEN n_own = 1 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM ab
)
"""

SILHOUETTE_SQL = (
    _LABELLED_RUN5
    + _SIL_CORE.format(
        means=", ".join(f"avg(z{i}) AS m{i}" for i in range(len(FEATURES))),
        vars=", ".join(f"var_pop(z{i}) AS v{i}" for i in range(len(FEATURES))),
        dist=" + ".join(f"(z.z{i} - m.m{i}) ^ 2 + m.v{i}" for i in range(len(FEATURES))),
    )
    + "SELECT avg(s) AS silhouette, count(*)::BIGINT AS lines FROM s"
)

SILHOUETTE_PER_CLUSTER_SQL = (
    _LABELLED_RUN5
    + _SIL_CORE.format(
        means=", ".join(f"avg(z{i}) AS m{i}" for i in range(len(FEATURES))),
        vars=", ".join(f"var_pop(z{i}) AS v{i}" for i in range(len(FEATURES))),
        dist=" + ".join(f"(z.z{i} - m.m{i}) ^ 2 + m.v{i}" for i in range(len(FEATURES))),
    )
    + "SELECT cluster::INT AS cluster, count(*)::BIGINT AS size, avg(s) AS silhouette FROM s GROUP BY cluster"
)

ROW_SILHOUETTE_SQL = (
    _LABELLED_RUN5
    + _SIL_CORE.format(
        means=", ".join(f"avg(z{i}) AS m{i}" for i in range(len(FEATURES))),
        vars=", ".join(f"var_pop(z{i}) AS v{i}" for i in range(len(FEATURES))),
        dist=" + ".join(f"(z.z{i} - m.m{i}) ^ 2 + m.v{i}" for i in range(len(FEATURES))),
    )
    + "SELECT line_no, cluster::INT AS cluster, a, b, s FROM s"
)

SILHOUETTE_COSINE_SQL = (
    _LABELLED_RUN5
    + """
, nz AS (SELECT *, sqrt({sq}) AS nrm FROM z),
zero AS (SELECT count(*) AS zero_vectors FROM nz WHERE nrm = 0),
u AS (SELECT line_no, cluster, {unit} FROM nz WHERE nrm > 0),
m AS (SELECT cluster, count(*) AS n, {means} FROM u GROUP BY cluster),
d AS (SELECT u.line_no, u.cluster AS own, m.cluster, m.n, 1 - ({dot}) AS dist FROM u, m),
ab AS (
  SELECT line_no, own,
         max(CASE WHEN cluster = own THEN (CASE WHEN n > 1 THEN dist * n / (n - 1) ELSE 0.0 END) END) AS a,
         min(CASE WHEN cluster <> own THEN dist END) AS b,
         max(CASE WHEN cluster = own THEN n END) AS n_own
  FROM d GROUP BY line_no, own
),
s AS (SELECT CASE WHEN n_own = 1 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT (SELECT avg(s) FROM s) AS silhouette, (SELECT count(*) FROM s)::BIGINT AS lines,
       (SELECT zero_vectors FROM zero)::BIGINT AS zero_vectors
""".format(
        sq=" + ".join(f"z{i} * z{i}" for i in range(len(FEATURES))),
        unit=", ".join(f"z{i} / nrm AS u{i}" for i in range(len(FEATURES))),
        means=", ".join(f"avg(u{i}) AS m{i}" for i in range(len(FEATURES))),
        dot=" + ".join(f"u.u{i} * m.m{i}" for i in range(len(FEATURES))),
    )
)


_PUBLISHED_LABELLED = """
WITH runs AS (
  SELECT run_id, distance_measure FROM label_runs
  WHERE status = 'published' AND run_id IN (SELECT run_id FROM published_labels WHERE line_no IS NOT NULL)
),
lab AS (
  SELECT p.run_id, row_number() OVER () AS rid, p.prediction AS cluster, {filled}
  FROM published_labels p JOIN food_products f ON p.line_no = f.line_no
  WHERE p.run_id IN (SELECT run_id FROM runs) AND p.prediction IS NOT NULL AND {finite}
),
sd AS (SELECT run_id, {sds} FROM lab GROUP BY run_id),
z AS (SELECT lab.run_id, rid, cluster, {scaled} FROM lab JOIN sd USING (run_id))
""".format(
    filled=", ".join(f"CASE WHEN f.{c} IS NULL OR isnan(f.{c}) THEN 0.0 ELSE f.{c} END AS x{i}" for i, c in enumerate(FEATURES)),
    finite=" AND ".join(f"coalesce(NOT isinf(f.{c}), true)" for c in FEATURES),
    sds=", ".join(f"coalesce(stddev_samp(x{i}), 0.0) AS s{i}" for i in range(len(FEATURES))),
    scaled=", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE x{i} / s{i} END AS z{i}" for i in range(len(FEATURES))),
)

RUN_QUALITY_COMPARISON_SQL = (
    _PUBLISHED_LABELLED
    + """
, m AS (SELECT run_id, cluster, count(*) AS n, {means}, {vars} FROM z GROUP BY run_id, cluster),
d AS (
  SELECT z.run_id, z.rid, z.cluster AS own, m.cluster, m.n, {dist} AS dist
  FROM z JOIN m ON z.run_id = m.run_id
),
ab AS (
  SELECT run_id, rid, own,
         max(CASE WHEN cluster = own THEN (CASE WHEN n > 1 THEN dist * n / (n - 1) ELSE 0.0 END) END) AS a,
         min(CASE WHEN cluster <> own THEN dist END) AS b,
         max(CASE WHEN cluster = own THEN n END) AS n_own
  FROM d GROUP BY run_id, rid, own
),
s AS (
  SELECT run_id, CASE WHEN n_own = 1 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab
),
cost AS (SELECT run_id, count(*) AS clusters, sum(n * ({vsum})) AS cost FROM m GROUP BY run_id)
SELECT runs.run_id, runs.distance_measure, count(*)::BIGINT AS lines, cost.clusters::INT AS clusters,
       avg(s.s) AS silhouette, cost.cost
FROM s JOIN runs USING (run_id) JOIN cost USING (run_id)
GROUP BY runs.run_id, runs.distance_measure, cost.clusters, cost.cost
""".format(
        means=", ".join(f"avg(z{i}) AS m{i}" for i in range(len(FEATURES))),
        vars=", ".join(f"var_pop(z{i}) AS v{i}" for i in range(len(FEATURES))),
        dist=" + ".join(f"(z.z{i} - m.m{i}) ^ 2 + m.v{i}" for i in range(len(FEATURES))),
        vsum=" + ".join(f"v{i}" for i in range(len(FEATURES))),
    )
)

def _scaled_catalog(spark: SparkSession, data_dir: str):
    """Prepared catalog as ``line_no, z0..z5``, written once and kept for iterative passes."""
    p = prepare_catalog(spark, data_dir, FEATURES)
    z = km.persist(materialize(p.scaled_frame("z"), "scaled_catalog"))
    return p, z


def _fit_catalog(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42):
    p, z = _scaled_catalog(spark, data_dir)
    return z, km.fit(z, ZCOLS, k=k, seed=seed)


def _centre_rows(res: km.KMeansResult) -> list[tuple]:
    return [(i, [float(v) for v in res.centres[i]], int(res.sizes()[i])) for i in range(len(res.centres))]


def _silhouette_value(z: DataFrame, res: km.KMeansResult) -> float:
    return sil.mean_silhouettes(z, ZCOLS, [(res.centres, res.moments)])[0]


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Three stable k-means centres of the prepared catalog, numbered in lexicographic order."""
    z, res = _fit_catalog(spark, data_dir, k, seed)
    z.unpersist()
    schema = "cluster INT, centre ARRAY<DOUBLE>, size BIGINT"
    return spark.createDataFrame(_centre_rows(res), schema)


def segment_summary(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """One row per segment: size, centre in scaled units and the overall silhouette."""
    z, res = _fit_catalog(spark, data_dir, k, seed)
    score = _silhouette_value(z, res)
    z.unpersist()
    rows = [(i, n, [float(v) for v in res.moments[i].mean], score) for i, _, n in _centre_rows(res)]
    schema = "cluster INT, size BIGINT, centre ARRAY<DOUBLE>, silhouette DOUBLE"
    return spark.createDataFrame(rows, schema)


def cluster_and_score(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Every prepared line with its k-means label and the labelling's mean silhouette."""
    z, res = _fit_catalog(spark, data_dir, k, seed)
    score = _silhouette_value(z, res)
    # The labels are returned lazily over the written vectors, not the cache.
    z.unpersist()
    label = km.assign([F.col(c) for c in ZCOLS], res.centres)
    return z.select("line_no", label.alias("prediction"), F.lit(score).alias("silhouette"))


def kmeans_k_search(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 10, seed: int = 42) -> DataFrame:
    """For each k: clusters found, mean silhouette and within-cluster cost, to choose k."""
    _, z = _scaled_catalog(spark, data_dir)
    ks = list(range(k_min, k_max + 1))
    fits = km.fit_sizes(z, ZCOLS, ks, seed)
    found = [sum(1 for n in res.sizes() if n > 0) for res in fits]
    scores = iter(sil.mean_silhouettes(z, ZCOLS, [(res.centres, res.moments) for n, res in zip(found, fits) if n > 1]))
    rows = [(k, n, next(scores) if n > 1 else None, float(sum(res.cost()))) for k, n, res in zip(ks, found, fits)]
    z.unpersist()
    schema = "k INT, clusters INT, silhouette DOUBLE, cost DOUBLE"
    return spark.createDataFrame(rows, schema)


def segment_confidence(
    spark: SparkSession, data_dir: str, k: int = 3, seeds: tuple[int, ...] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """How far each line's segment depends on the seed: its labels under several seeds, the most frequent one and its votes."""
    _, z = _scaled_catalog(spark, data_dir)
    fits = km.fit_seeds(z, ZCOLS, k, list(seeds))
    z.unpersist()
    known = [np.array(fit.centres) for fit in fits]

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = [points for _, points in vectors(batch, len(ZCOLS))]
            labels = np.concatenate(
                [np.stack([nearest(sq_distances(points, c)).argmax(axis=0) for c in known], axis=1) for points in blocks]
            ).astype(np.int32)
            votes = np.stack([(labels == label).sum(axis=1) for label in range(k)], axis=1).astype(np.int32)
            ends = np.arange(len(labels) + 1, dtype=np.int32) * len(known)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(len(ZCOLS)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(labels.ravel())),
                    pa.array(votes.argmax(axis=1).astype(np.int32)),
                    pa.array(votes.max(axis=1)),
                ],
                names=["line_no", "labels", "prediction", "votes"],
            )

    key = z.schema["line_no"].dataType.simpleString()
    return z.select(*ZCOLS, "line_no").mapInArrow(vote, f"line_no {key}, labels array<int>, prediction int, votes int")


def robust_segmentation(spark: SparkSession, data_dir: str, k: int = 3, out: float = 0.01, seed: int = 42) -> DataFrame:
    """Segments that a few absurd nutrient values can't take for themselves: the share ``out`` of the lines is left out."""
    _, z = _scaled_catalog(spark, data_dir)
    _, labelled = km.fit_trimmed(z, ZCOLS, "line_no", k, out, seed)
    z.unpersist()
    return labelled


def tree_boxes(node, above: tuple, up_to: tuple) -> list[tuple[tuple, tuple, int]]:
    """The limits and the label of every leaf below a node of a fitted decision tree."""
    if node.subtreeDepth() == 0:
        return [(above, up_to, int(node.prediction()))]
    at, limit = node.split().featureIndex(), float(node.split().threshold())
    left, right = [*up_to], [*above]
    left[at] = right[at] = limit
    return tree_boxes(node.leftChild(), above, tuple(left)) + tree_boxes(node.rightChild(), tuple(right), up_to)


def segment_rules(spark: SparkSession, data_dir: str, depth: int = 3) -> DataFrame:
    """What the segments of the latest published run stand for, as a few nutrient limits for each.

    Up to two to the power of ``depth`` rules; every product fits exactly one.  They are the leaves of a decision tree.
    """
    run = latest_published_run_id(tables.label_runs(spark, data_dir))
    cols = [f"x{i}" for i in range(len(FEATURES))]
    lines = materialize(labelled_run(spark, data_dir, -1 if run is None else run), "labelled_run")
    schema = "rule INT, prediction INT, above ARRAY<DOUBLE>, up_to ARRAY<DOUBLE>, lines BIGINT, agreeing BIGINT"
    if lines.isEmpty():
        return spark.createDataFrame([], schema)
    tree = DecisionTreeClassifier(featuresCol="_v", labelCol="cluster", maxDepth=depth, maxBins=256, seed=1)
    root = tree.fit(VectorAssembler(inputCols=cols, outputCol="_v").transform(lines))._java_obj.rootNode()
    none = (None,) * len(cols)
    boxes = tree_boxes(root, none, none)
    rule = F.lit(None).cast("int")
    for i, (above, up_to, _) in enumerate(boxes):
        fits = [F.col(c) > low for c, low in zip(cols, above) if low is not None]
        fits += [F.col(c) <= high for c, high in zip(cols, up_to) if high is not None]
        rule = F.when(all_of(fits), i).otherwise(rule)
    counts = lines.groupBy(rule.alias("rule"), "cluster").count().collect()  # a few rows for each rule
    rows = []
    for i, (above, up_to, label) in enumerate(boxes):
        own = {r["cluster"]: r["count"] for r in counts if r["rule"] == i}
        rows.append((i, label, list(above), list(up_to), sum(own.values()), own.get(label, 0)))
    return spark.createDataFrame(rows, schema)


def _run_tables(spark: SparkSession, data_dir: str):
    return (
        tables.label_runs(spark, data_dir),
        tables.run_centres(spark, data_dir),
        tables.feature_sets(spark, data_dir),
    )


def kmeans_assign(spark: SparkSession, data_dir: str, run: int = 4) -> DataFrame:
    """Every catalog line labelled with the nearest centre of a published run's model."""
    model = load_run_model(*_run_tables(spark, data_dir), run)
    fp = tables.food_products(spark, data_dir)
    return label_rows(model, fp, ["line_no"]).select("line_no", "prediction")


def kmeans_warm_start_refit(spark: SparkSession, data_dir: str, run: int = 4) -> DataFrame:
    """Refit from a published run's centres, keeping its cluster numbers."""
    model = load_run_model(*_run_tables(spark, data_dir), run)
    fp = tables.food_products(spark, data_dir)
    check_numeric(fp, model.features)
    zc = [f"z{i}" for i in range(len(model.features))]
    z = km.persist(
        materialize(
            fp.filter(~model.has_infinite()).select("line_no", *[c.alias(n) for c, n in zip(model.vector(), zc)]),
            "warm_start_vectors",
        )
    )
    centres, sizes, iterations = km.warm_start(z, zc, model.centres)
    z.unpersist()
    rows = [(cid, [float(v) for v in centres[cid]], int(sizes[cid]), iterations) for cid in sorted(centres)]
    return spark.createDataFrame(rows, "cluster INT, centre ARRAY<DOUBLE>, size BIGINT, iterations INT")


def centre_distance_outliers(spark: SparkSession, data_dir: str, run: int = 4, n: int = 100) -> DataFrame:
    """The ``n`` lines farthest from their nearest centre of a run, the likely entry errors.

    A distributed top-n: each task keeps its own best ``n`` and only those
    are merged, so no task sees more than ``n`` rows per input partition.
    """
    model = dataclasses.replace(load_run_model(*_run_tables(spark, data_dir), run), measure="squaredEuclidean")
    fp = tables.food_products(spark, data_dir)
    rows = label_rows(model, fp, ["line_no", "code"])
    ids = sorted(model.centres)
    zc = [F.col(f"z{i}") for i in range(len(model.features))]
    dist = F.sqrt(min_sq_dist(zc, [model.centres[i] for i in ids]))
    top = (
        rows.select("line_no", "code", "prediction", dist.alias("distance"))
        .orderBy(F.col("distance").desc(), F.col("line_no").asc())
        .limit(n)
    )
    # The window runs over the n rows kept, not over the catalog.
    rank = F.row_number().over(Window.orderBy(F.col("distance").desc(), F.col("line_no").asc()))
    return top.select(rank.cast("int").alias("rank"), "line_no", "code", "prediction", "distance")


def labelled_run(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Lines labelled by a run: ``line_no, cluster`` and the six filled raw features.

    Rows with a NULL label or an infinite feature are left out.  Both sides
    grow with the catalog, so this is a sort-merge join on line_no unless AQE
    measures one side small at run time; the run filter reaches the labels'
    parquet scan.
    """
    labels = tables.published_labels(spark, data_dir).filter(
        (F.col("run_id") == run) & F.col("prediction").isNotNull() & F.col("line_no").isNotNull()
    )
    fp = tables.food_products(spark, data_dir).select("line_no", *FEATURES)
    check_numeric(fp, FEATURES)
    joined = labels.select("line_no", F.col("prediction").alias("cluster")).join(fp, "line_no")
    return joined.filter(~has_infinite(FEATURES)).select(
        "line_no", "cluster", *[filled(c).alias(f"x{i}") for i, c in enumerate(FEATURES)]
    )


def _run_silhouette_rows(spark: SparkSession, data_dir: str, run: int, measure: str):
    """Per-line a, b, s of a published labelling, plus the count of zero vectors under cosine."""
    # Written once: the moments pass and the scoring pass read the same rows.
    lab = materialize(labelled_run(spark, data_dir, run), "labelled_run")
    xcols = [f"x{i}" for i in range(len(FEATURES))]
    raw = sil.grouped_moments(lab, "cluster", xcols)
    if not raw:
        raise ValueError("silhouette needs at least two clusters")
    scales = sil.sample_stddevs(raw)
    z = [F.col(c) / F.lit(s) if s else F.lit(0.0) for c, s in zip(xcols, scales)]
    zero_vectors = 0
    if measure == "cosine":
        nz = norm(z)
        lab = lab.filter(nz > 0)
        moments = sil.unit_means(lab, "cluster", z)
        zero_vectors = sum(m.n for m in raw.values()) - sum(m.n for m in moments.values())
    else:
        moments = sil.rescale(raw, scales)
    scored = sil.with_silhouette(lab, z, "cluster", moments, measure)
    rows = scored.select("line_no", F.col("cluster").cast("int").alias("cluster"), "a", "b", "s")
    return rows, zero_vectors


def silhouette(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Mean silhouette of a published labelling under squared Euclidean distance."""
    rows, _ = _run_silhouette_rows(spark, data_dir, run, "squaredEuclidean")
    return rows.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("lines"))


def silhouette_cosine(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Mean cosine silhouette of a published labelling; zero vectors left out and counted."""
    rows, n_zero = _run_silhouette_rows(spark, data_dir, run, "cosine")
    return rows.agg(
        F.avg("s").alias("silhouette"),
        F.count(F.lit(1)).alias("lines"),
        F.lit(n_zero).cast("bigint").alias("zero_vectors"),
    )


def silhouette_per_cluster(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Mean silhouette of each cluster of a published labelling."""
    rows, _ = _run_silhouette_rows(spark, data_dir, run, "squaredEuclidean")
    return rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.avg("s").alias("silhouette"))


def row_silhouette(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Every labelled line's silhouette and the two mean distances behind it."""
    rows, _ = _run_silhouette_rows(spark, data_dir, run, "squaredEuclidean")
    return rows


def kmeans_cost(spark: SparkSession, data_dir: str, run: int = 5) -> DataFrame:
    """Per cluster of a published labelling: size, mean vector and within-cluster squared distance."""
    lab = labelled_run(spark, data_dir, run)
    xcols = [f"x{i}" for i in range(len(FEATURES))]
    raw = sil.grouped_moments(lab, "cluster", xcols)
    scaled = sil.rescale(raw, sil.sample_stddevs(raw)) if raw else {}
    rows = [(int(k), m.n, [float(v) for v in m.mean], float(sum(m.m2))) for k, m in sorted(scaled.items())]
    return spark.createDataFrame(rows, T.StructType.fromDDL("cluster INT, size BIGINT, centre ARRAY<DOUBLE>, cost DOUBLE"))


def run_quality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette and within-cluster cost of each published run's own labelling, to compare runs.

    Every published run whose snapshot carries line numbers is scored on the
    lines it labelled (NULL labels and infinite features left out), with the
    features scaled by their deviation over those lines and squared Euclidean
    distance.  One join brings all runs' labels to their lines, one aggregate
    gives every (run, cluster) moment, and one pass scores all runs.
    """
    runs = {
        int(r["run_id"]): r["distance_measure"]
        for r in tables.label_runs(spark, data_dir).filter(F.col("status") == "published").collect()
    }
    labels = tables.published_labels(spark, data_dir).filter(
        F.col("run_id").isin(list(runs)) & F.col("prediction").isNotNull() & F.col("line_no").isNotNull()
    )
    fp = tables.food_products(spark, data_dir).select("line_no", *FEATURES)
    check_numeric(fp, FEATURES)
    xcols = [f"x{i}" for i in range(len(FEATURES))]
    lab = materialize(
        labels.select("run_id", "line_no", F.col("prediction").alias("cluster"))
        .join(fp, "line_no")
        .filter(~has_infinite(FEATURES))
        .select("run_id", "cluster", *[filled(c).alias(x) for c, x in zip(FEATURES, xcols)]),
        "labelled_runs",
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(xcols):
        aggs += [F.avg(c).alias(f"m{i}"), F.coalesce(F.var_pop(c), F.lit(0.0)).alias(f"v{i}")]
    per_cluster = lab.groupBy("run_id", "cluster").agg(*aggs).collect()  # one small row per run and label
    moments: dict[int, dict[int, sil.ClusterMoments]] = {}
    for r in per_cluster:
        n = int(r["n"])
        moments.setdefault(int(r["run_id"]), {})[r["cluster"]] = sil.ClusterMoments(
            r["cluster"], n, [float(r[f"m{i}"]) for i in range(len(xcols))], [float(r[f"v{i}"]) * n for i in range(len(xcols))]
        )
    summary, clusters = [], []
    for run_id, raw in sorted(moments.items()):
        scales = sil.sample_stddevs(raw)
        scaled = sil.rescale(raw, scales)
        summary.append((run_id, runs[run_id], len(raw), float(sum(sum(m.m2) for m in scaled.values()))))
        if len(raw) > 1:
            clusters.append((run_id, [1.0 / s if s else 0.0 for s in scales], sil.figures(scaled)))
    info = spark.createDataFrame(summary, "run_id BIGINT, distance_measure STRING, clusters INT, cost DOUBLE")
    figures = spark.createDataFrame(clusters, f"run_id BIGINT, inverse ARRAY<DOUBLE>, figures ARRAY<{sil.CLUSTER}>")
    point = F.zip_with(F.array(*xcols), "inverse", lambda x, i: x * i)
    scored = sil.silhouette_columns(
        lab.join(F.broadcast(figures), "run_id"), point, "cluster", F.col("figures"), "squaredEuclidean"
    )
    scores = scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("lines"), F.avg("s").alias("silhouette"))
    return F.broadcast(info).join(scores, "run_id", "left").select(
        "run_id", "distance_measure", "lines", "clusters", "silhouette", "cost"
    )
