"""Publishing that stops at any step, any number of labels, and side tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from foodseg.plans import catalog
from foodseg.session import new_work_dir, replace_table
from foodseg.sources.tables import FEATURES, food_products

LABELS = "pos BIGINT, line_no BIGINT, prediction INT"


def labels(spark, values):
    return spark.createDataFrame([(i, i, v) for i, v in enumerate(values)], LABELS)


def shown(df):
    return [r["prediction"] for r in df.orderBy("row_num").collect()]


def test_a_clean_catalog_has_an_empty_quarantine(spark, sf001):
    folder, target = new_work_dir(spark, "clean"), new_work_dir(spark, "screened")
    clean = food_products(spark, sf001).where(" AND ".join(f"{c} BETWEEN 0 AND 1000" for c in FEATURES))
    clean.write.parquet(f"{folder}/food_products.parquet")
    assert catalog.quarantine_invalid_products(spark, folder, target).count() == 0
    assert spark.read.parquet(target).where("outcome = 'accepted'").count() == clean.count()


def test_duplicate_rows_tell_null_from_empty_and_not_zero_from_minus_zero(spark, sf001):
    folder = new_work_dir(spark, "duplicates")
    one = food_products(spark, sf001).limit(1).withColumn("code", F.lit("1"))
    zero, minus = (one.withColumn("salt_100g", F.lit(v)).withColumn("brands", F.lit("")) for v in (0.0, -0.0))
    null = zero.withColumn("brands", F.lit(None).cast("string"))
    rows = [df.withColumn("line_no", F.lit(i).cast("bigint")) for i, df in enumerate((zero, minus, null))]
    rows[0].union(rows[1]).union(rows[2]).write.parquet(f"{folder}/food_products.parquet")
    assert [tuple(r) for r in catalog.duplicate_rows_report(spark, folder).collect()] == [("1", 3, 2, 0, 2)]


def test_replacing_a_table_keeps_the_old_one_readable(spark):
    path = new_work_dir(spark, "replaced")
    replace_table(spark.range(3), path)
    old = spark.read.parquet(path)
    replace_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5 and old.columns == ["id"]
