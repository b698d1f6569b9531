"""Estimated nutrients and readable rules, held against lines they weren't made from."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from foodseg.operators.impute import with_estimates
from foodseg.plans import model
from foodseg.sources.tables import NUTRIENTS, food_products


def test_an_estimate_ignores_the_value_it_stands_for(spark):
    rows = [(i, float(i % 50), float(2 * (i % 50))) for i in range(500)]
    rows += [(1000, 7.0, 999.0), (1010, 7.0, None), (1020, 7.0, math.inf), (1030, None, math.nan)]
    df = spark.createDataFrame(rows, "line_no INT, a DOUBLE, b DOUBLE").withColumn("c", F.lit(None).cast("double"))
    got = {r["line_no"]: r["estimates"] for r in with_estimates(df, ["a", "b", "c"], F.col("line_no") < 500).collect()}
    assert got[1000][1] == got[1010][1] == got[1020][1] == pytest.approx(14, abs=6)
    assert all(math.isfinite(x) for r in got.values() for x in r) and got[1000][2] == 0.0


@pytest.mark.parametrize("depth", [1, 3])
def test_every_line_fits_one_rule(spark, sf001, depth):
    rules = model.segment_rules(spark, sf001, depth).collect()
    assert 1 < len(rules) <= 2**depth
    lines = model.labelled_run(spark, sf001, 5).collect()
    fitting = {r["rule"]: [0, 0] for r in rules}
    for line in lines:
        values = [line[f"x{i}"] for i in range(6)]
        own = [
            r for r in rules
            if all((a is None or x > a) and (u is None or x <= u) for x, a, u in zip(values, r["above"], r["up_to"]))
        ]
        assert len(own) == 1
        fitting[own[0]["rule"]][0] += 1
        fitting[own[0]["rule"]][1] += own[0]["prediction"] == line["cluster"]
    assert {r["rule"]: [r["lines"], r["agreeing"]] for r in rules} == fitting
    if depth == 3:
        assert sum(r["agreeing"] for r in rules) >= 0.85 * len(lines)
