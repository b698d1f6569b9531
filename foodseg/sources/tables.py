"""Catalog tables stored as parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Nutrient columns of the catalog, in their fixed order: the six segmentation
# features first, then proteins and salt.
FEATURES = [
    "energy_kcal_100g",
    "sugars_100g",
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
]
NUTRIENTS = FEATURES + ["proteins_100g", "salt_100g"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def food_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "food_products")


def published_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_labels")


def label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_runs")


def run_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_centres")


def feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_sets")


def product_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_deltas")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")
