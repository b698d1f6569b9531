"""The whole segmentation job: prepare, cluster, score and publish with a diff."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.operators import kmeans as km
from foodseg.operators import silhouette as sil
from foodseg.operators.deltas import change_versions, export_versions
from foodseg.operators.features import feature_set_columns, prepare
from foodseg.plans.publish import LabelStore, RunRecord
from foodseg.session import materialize, new_work_dir
from foodseg.sources import tables
from foodseg.sources.commits import Conflict
from foodseg.sources.tables import FEATURES

log = logging.getLogger(__name__)


def new_products(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Products that came with ``changes`` and are still there: their current values, for codes that ``catalog`` lacks."""
    versions = export_versions(catalog).unionByName(change_versions(changes))
    found = versions.groupBy("code").agg(F.max("v").alias("v"), F.min("v.is_change").alias("new"))
    return found.where("new = 1 AND v.is_delete = 0").select("code", "v.*")


def publish_run_with_model(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish a run together with its model, then label later products from the stored run instead of refitting.

    One row per cluster, as read back from the store: its centre, the scales, its lines and the new
    products that fall to it.  New products with an infinite feature are left out.
    """
    catalog = tables.food_products(spark, data_dir)
    features = feature_set_columns(tables.feature_sets(spark, data_dir), "default")
    store = LabelStore(spark, target or new_work_dir(spark, "label_store"))
    run_segmentation(catalog, store, max(store.runs(), default=0) + 1, features=features)

    run = store.current_run()
    model = store.model(run)
    lines = dict(store.read_published(run).groupBy("prediction").count().collect())
    later = new_products(catalog, tables.product_deltas(spark, data_dir)).where(~model.has_infinite())
    new = dict(later.groupBy(model.predict().alias("prediction")).count().collect())
    rows = [(i, centre, model.scales, lines.get(i, 0), new.get(i, 0)) for i, centre in sorted(model.centres.items())]
    schema = "cluster INT, centre ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, lines BIGINT, new_products BIGINT"
    return spark.createDataFrame(rows, schema)


def run_segmentation(
    catalog: DataFrame,
    store: LabelStore,
    run_id: int,
    k: int = 3,
    seed: int = 42,
    features: list[str] = FEATURES,
    feature_set: str = "default",
) -> DataFrame:
    """Segment the catalog into ``k`` clusters and publish the labels as run ``run_id``.

    Lines with an infinite feature are quarantined beside the run; the others
    are filled, scaled, clustered (labels numbered by lexicographic centre
    order) and scored by silhouette.  The labelled snapshot, positioned by
    line_no, is staged, diffed against the latest published snapshot and
    published atomically; the run log records each step.  If anything fails
    the run is logged as failed and the previous snapshot stays published.
    The number of a published run can't be used again.
    Returns ``line_no, prediction`` of every kept line.
    """
    started = dt.datetime.now(dt.timezone.utc).isoformat()
    if store.runs().get(run_id, {}).get("status") == "published":
        raise ValueError(f"run {run_id} is published already; a new run needs a new number")
    record = RunRecord(run_id, "staged", started, None, k, "squaredEuclidean", seed, feature_set, features)
    store.log(record)
    try:
        p = prepare(catalog, features, ["line_no"])
        p.left_out.write.parquet(f"{store.root}/quarantine/{run_id}")
        zcols = [f"z{i}" for i in range(len(features))]
        z = km.persist(materialize(p.scaled_frame("z"), "segmentation_vectors"))
        res = km.fit(z, zcols, k=k, seed=seed)
        cols = [F.col(c) for c in zcols]
        labelled = z.select("line_no", *zcols, km.assign(cols, res.centres).alias("prediction"))
        moments = {c: m for c, m in res.moments.items() if m.n > 0}
        score = None
        if len(moments) > 1:
            scored = sil.with_silhouette(labelled, cols, "prediction", moments)
            score = float(scored.agg(F.avg("s")).first()[0])
        log.info("run %s: silhouette %s over %s lines", run_id, score, sum(m.n for m in moments.values()))
        record.scales = list(p.scaler.stddevs)
        record.silhouette = score
        record.centres = [[float(v) for v in c] for c in res.centres]
        rows = labelled.select(F.col("line_no").alias("pos"), "line_no", "prediction")
        published = store.publish(record, rows)
        z.unpersist()
    except Conflict:  # another run was published meanwhile; this one can still be resumed
        raise
    except Exception:
        store.log(RunRecord(**{**record.__dict__, "status": "failed"}))
        raise
    return published.select("line_no", "prediction")
