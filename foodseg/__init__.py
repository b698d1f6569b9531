"""Segmentation of a food-product catalog on Spark.

The package turns nutrient columns into filled and scaled feature vectors,
clusters them with k-means, scores clusterings by silhouette, keeps a history
of published label snapshots with positional and keyed diffs, reads and writes
tab-separated exports, and merges daily change batches into the catalog, in
batch and as a stream.

Every public function takes and returns Spark DataFrames; the caller owns the
SparkSession.  Only model-sized results (cluster centres, per-feature
deviations, per-partition row counts) ever reach the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
