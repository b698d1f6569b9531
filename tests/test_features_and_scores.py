"""Edge cases of filling, validation, scaling, silhouette and k-means on small rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foodseg.functions.vectors import nearest_centre
from foodseg.operators import features as ft

INF = float("inf")
NAN = float("nan")


def test_fill_missing_fills_numbers_only(spark):
    df = spark.createDataFrame(
        [(1.5, "a", True, 7), (NAN, None, None, None), (None, "b", False, 3), (-INF, None, None, -1)],
        "x DOUBLE, s STRING, b BOOLEAN, i INT",
    )
    rows = ft.fill_missing(df).collect()
    assert [r.x for r in rows] == [1.5, 0.0, 0.0, -INF]
    assert [r.s for r in rows] == ["a", None, "b", None]
    assert [r.b for r in rows] == [True, None, False, None]
    assert [r.i for r in rows] == [7, 0, 3, -1]
    again = ft.fill_missing(ft.fill_missing(df)).collect()
    assert again == rows


def test_skip_invalid_rows_keeps_infinity(spark):
    df = spark.createDataFrame([(1.0,), (None,), (NAN,), (INF,), (2.0,)], "f DOUBLE")
    assert [r.f for r in ft.skip_invalid_rows(df, ["f"]).collect()] == [1.0, INF, 2.0]


def test_assemble_rejects_text_feature(spark):
    df = spark.createDataFrame([(1, "x")], "line_no BIGINT, f STRING")
    with pytest.raises(TypeError):
        ft.assemble_features(df, ["f"])


def test_scale_divides_without_centring(spark):
    df = spark.createDataFrame([(0, 1.0, 5.0), (1, 2.0, 5.0), (2, 3.0, 5.0)], "line_no BIGINT, a DOUBLE, b DOUBLE")
    out = {r.line_no: r.scaled_features for r in ft.scale_assembled(df, ["a", "b"]).collect()}
    assert out == {0: [1.0, 0.0], 1: [2.0, 0.0], 2: [3.0, 0.0]}


def test_scale_single_row_is_zero_and_empty_fails(spark):
    one = spark.createDataFrame([(0, 1.0, 5.0)], "line_no BIGINT, a DOUBLE, b DOUBLE")
    assert ft.scale_assembled(one, ["a", "b"]).first().scaled_features == [0.0, 0.0]
    with pytest.raises(ValueError):
        ft.scale_assembled(one.limit(0), ["a", "b"])


def test_scaled_features_have_unit_deviation_and_ignore_positive_factors(spark):
    rng = random.Random(7)
    rows = [(i, rng.uniform(-5, 50), rng.uniform(0, 3), 4.0) for i in range(200)]
    df = spark.createDataFrame(rows, "line_no BIGINT, a DOUBLE, b DOUBLE, c DOUBLE")
    p = ft.prepare(df, ["a", "b", "c"], ["line_no"])
    z = np.array([r.scaled_features for r in ft.prepared_output(p).orderBy("line_no").collect()])
    assert np.allclose(z[:, :2].std(axis=0, ddof=1), 1.0)
    assert np.all(z[:, 2] == 0.0)
    scaled = df.select("line_no", (F.col("a") * 3.5).alias("a"), "b", "c")
    z2 = np.array([r.scaled_features for r in ft.prepared_output(ft.prepare(scaled, ["a", "b", "c"], ["line_no"])).orderBy("line_no").collect()])
    assert np.allclose(z, z2)


def _brute_silhouette(points, labels, measure="squaredEuclidean"):
    pts = np.array(points, dtype=float)
    labs = np.array(labels)

    def dist(a, b):
        if measure == "cosine":
            return 1 - a.dot(b) / (np.linalg.norm(a) * np.linalg.norm(b))
        return float(((a - b) ** 2).sum())

    out = []
    for i, x in enumerate(pts):
        own = labs[i]
        mates = [j for j in range(len(pts)) if labs[j] == own and j != i]
        if not mates:
            out.append(0.0)
            continue
        a = np.mean([dist(x, pts[j]) for j in mates])
        b = min(np.mean([dist(x, pts[j]) for j in range(len(pts)) if labs[j] == o]) for o in set(labs) if o != own)
        out.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(out))


def _vectors(spark, points):
    d = len(points[0])
    return spark.createDataFrame([tuple(map(float, p)) for p in points], ", ".join(f"z{j} DOUBLE" for j in range(d)))


def test_nearest_centre_ties_go_to_lower_label(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (1.0,)], "x DOUBLE")
    got = df.select(nearest_centre([F.col("x")], [[0.0], [1.0]]).alias("p")).collect()
    assert [r.p for r in got] == [0, 0, 1]
    zero = spark.createDataFrame([(0.0, 0.0)], "a DOUBLE, b DOUBLE")
    cos = zero.select(nearest_centre([F.col("a"), F.col("b")], [[1.0, 0.0], [0.0, 1.0]], measure="cosine").alias("p"))
    assert cos.first().p is None
    missing = spark.createDataFrame([(None, 1.0)], "a DOUBLE, b DOUBLE")
    assert missing.select(nearest_centre([F.col("a"), F.col("b")], [[0.0, 0.0], [1.0, 1.0]]).alias("p")).first().p is None
