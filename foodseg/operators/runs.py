"""Published segmentation runs: their run log, models and canonical cluster numbers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodseg.functions.vectors import cosine_dist, filled, min_sq_dist, nearest_centre, norm, safe_div
from foodseg.operators.features import check_numeric, feature_set_columns, has_infinite


@dataclass
class RunModel:
    """What a published run needs to label new rows: features, divisors, centres, distance."""

    run_id: int
    features: list[str]
    scales: list[float]
    centres: dict[int, list[float]]
    measure: str
    k: int

    def vector(self) -> list[Column]:
        """Filled feature values divided slot by slot by the run's scales."""
        return [safe_div(filled(c), s) for c, s in zip(self.features, self.scales)]

    def predict(self, cols: list[Column] | None = None) -> Column:
        """Nearest centre, ties to the lower cluster; NULL for a zero vector under cosine."""
        ids = sorted(self.centres)
        cols = cols if cols is not None else self.vector()
        return nearest_centre(cols, [self.centres[i] for i in ids], ids, self.measure)

    def distance(self) -> Column:
        """Distance to the nearest centre by the run's measure; NULL for a zero vector under cosine."""
        z = self.vector()
        if self.measure == "cosine":
            return F.array_min(F.array(*(cosine_dist(z, c, norm(z)) for c in self.centres.values())))
        return min_sq_dist(z, list(self.centres.values()))

    def has_infinite(self) -> Column:
        return has_infinite(self.features)


def latest_published_run_id(label_runs: DataFrame) -> int | None:
    """The run readers treat as current: status published, latest started_at."""
    rows = label_runs.filter(F.col("status") == "published").select("run_id", "started_at").collect()
    if not rows:
        return None
    return int(max(rows, key=lambda r: (r["started_at"], r["run_id"]))["run_id"])


def run_centre_map(run_centres: DataFrame, run_id: int) -> dict[int, list[float]]:
    rows = run_centres.filter(F.col("run_id") == run_id).select("cluster", "centre").collect()
    return {int(r["cluster"]): [float(x) for x in r["centre"]] for r in rows}


def load_run_model(label_runs: DataFrame, run_centres: DataFrame, feature_sets: DataFrame, run_id: int) -> RunModel:
    """Model of one run from the run log, its centres and its feature set (a few small rows)."""
    run = label_runs.filter(F.col("run_id") == run_id).first()
    if run is None:
        raise ValueError(f"run {run_id} is not in the run log")
    if run["scales"] is None:
        raise ValueError(f"run {run_id} has no scales")
    features = feature_set_columns(feature_sets, run["feature_set"])
    centres = run_centre_map(run_centres, run_id)
    if not centres:
        raise ValueError(f"run {run_id} has no centres")
    scales = [float(s) for s in run["scales"]]
    if len(scales) != len(features):
        raise ValueError(f"run {run_id} has {len(scales)} scales for {len(features)} features")
    return RunModel(run_id, features, scales, centres, run["distance_measure"], int(run["k"]))


def label_rows(model: RunModel, catalog: DataFrame, carry: list[str]) -> DataFrame:
    """Catalog rows without an infinite feature, with the run's scaled vector ``z*`` and prediction."""
    check_numeric(catalog, model.features)
    z = model.vector()
    return catalog.filter(~model.has_infinite()).select(
        *carry, *[c.alias(f"z{i}") for i, c in enumerate(z)], model.predict(z).alias("prediction")
    )


def canonical_map(run_centres: DataFrame) -> DataFrame:
    """(run_id, cluster, canonical): each run's clusters renumbered by lexicographic centre order.

    Arrays order element by element in Spark, so a window ordered by the
    centre array numbers the clusters without bringing centres to the driver.
    """
    rc = run_centres.select("run_id", "cluster", "centre").distinct()
    w = Window.partitionBy("run_id").orderBy(F.col("centre").asc(), F.col("cluster").asc())
    return rc.select("run_id", "cluster", (F.row_number().over(w) - 1).cast("int").alias("canonical"))
