"""The nearest better product of a shared category, against a comparison of all pairs."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from conftest import data_root, odd_dir
from foodseg.plans import catalog
from foodseg.sources.tables import FEATURES


def nearest_of_all(folder: str) -> dict[str, tuple[str, float]]:
    """Grade and distance to the nearest alternative of each product that has one."""
    finite = " AND ".join(f"isfinite({c})" for c in FEATURES)
    apart = " + ".join(f"coalesce(((a.{c} - b.{c}) / nullif(s{i}, 0)) ^ 2, 0)" for i, c in enumerate(FEATURES))
    deviations = ", ".join(f"coalesce(stddev_samp({c}), 0) AS s{i}" for i, c in enumerate(FEATURES))
    spaces = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
    sql = f"""
    WITH current AS (
      SELECT *, lower({spaces.format("nutriscore_grade")}) AS grade,
             list_filter(list_transform(string_split(categories, ','), lambda x: lower({spaces.format("x")})), lambda x: x <> '') AS tags
      FROM '{folder}/food_products.parquet'
      QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, line_no DESC) = 1
    ),
    p AS (SELECT * FROM current WHERE {finite} AND grade IN ('a', 'b', 'c', 'd', 'e') AND len(tags) > 0),
    s AS (SELECT {deviations} FROM p)
    SELECT a.code, a.grade, sqrt(min({apart}))
    FROM p a JOIN p b ON b.grade < a.grade AND list_has_any(a.tags, b.tags), s
    GROUP BY a.code, a.grade
    """
    return {code: (grade, distance) for code, grade, distance in duckdb.sql(sql).fetchall()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_alternatives_are_near(spark, scale):
    folder = odd_dir() if scale == "odd" else os.path.join(data_root(), scale)
    if folder is None:
        pytest.skip("no odd copy of the tables")
    want = nearest_of_all(folder)
    got = {r["code"]: r for r in catalog.healthier_alternatives(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    near = 0
    for code, (grade, distance) in want.items():
        row = got[code]
        assert row["grade"] == grade > row["alternative_grade"]
        assert row["distance"] > distance or math.isclose(row["distance"], distance, abs_tol=1e-9)
        near += row["distance"] <= 1.2 * distance + 1e-9
    assert near >= 0.95 * len(want)


def test_a_far_alternative_isnt_missed(spark, monkeypatch):
    """Many products of the same grade stand between a product and the only better one."""
    monkeypatch.setattr(catalog, "_fp", lambda *_: lines)
    rows = [(i, f"{i:04}", 0, " E ", "Tea , x", *[float(i)] * 6) for i in range(300)]
    rows += [(300, "best", 0, "a", "TEA", *[1e6] * 6), (301, "alone", 0, "c", "soup", *[5.0] * 6)]
    columns = "line_no INT, code STRING, last_modified_t INT, nutriscore_grade STRING, categories STRING, "
    lines = spark.createDataFrame(rows, columns + ", ".join(f"{c} DOUBLE" for c in FEATURES))
    got = catalog.healthier_alternatives(spark, "").collect()
    assert len(got) == 300 and {(r["alternative_code"], r["alternative_grade"]) for r in got} == {("best", "a")}
    lines = lines.limit(0)
    assert catalog.healthier_alternatives(spark, "").count() == 0
