"""Estimate missing values of a row from its other values, with a regression tree for each column."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodseg.functions.vectors import is_finite

DEPTH, LEAST_ROWS, BINS = 11, 10, 256


def _known(c: str) -> Column:
    """A value on a scale on which errors count in proportion; -1 if it is missing, which a tree can tell apart."""
    return F.when(is_finite(c), F.log1p(F.greatest(F.col(c), F.lit(0.0)))).otherwise(F.lit(-1.0))


def with_estimates(df: DataFrame, columns: list[str], learn: Column, name: str = "estimates") -> DataFrame:
    """``df`` plus ``name``: an estimate for each of ``columns``, whether its value is missing or not.

    An estimate rests on the row's other columns alone.  Trees are fitted on the rows for which ``learn`` is true.
    NULL, NaN and infinite values count as missing.  A column without any value to learn from is estimated as 0.
    """
    kept = df.columns
    found = df.select("*", *(_known(c).alias(f"_k{i}") for i, c in enumerate(columns)), learn.alias("_learn"))
    train = found.where("_learn").select([f"_k{i}" for i in range(len(columns))]).persist()
    out = []
    for i in range(len(columns)):
        others = VectorAssembler(inputCols=[f"_k{j}" for j in range(len(columns)) if j != i], outputCol=f"_v{i}")
        rows = others.transform(train.where(f"_k{i} >= 0"))
        if rows.isEmpty():
            out.append(F.lit(0.0))
            continue
        tree = DecisionTreeRegressor(
            featuresCol=f"_v{i}", labelCol=f"_k{i}", predictionCol=f"_p{i}",
            maxDepth=DEPTH, minInstancesPerNode=LEAST_ROWS, maxBins=BINS, seed=1,
        )
        found = tree.fit(rows).transform(others.transform(found))
        out.append(F.expm1(f"_p{i}"))
    train.unpersist()
    return found.select(*kept, F.array(*out).alias(name))
