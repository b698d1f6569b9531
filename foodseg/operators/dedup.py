"""Duplicate handling: latest version per key and groups of exact copies.

Both are single ``groupBy`` shuffles whose aggregates (``max`` of a struct,
``count``, ``min``) combine map-side, so a key holding a large share of the
rows (a bulk-import account, a shared in-store code) is reduced inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, order: list[str], payload: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple, plus an optional row count.

    ``max`` over a struct compares field by field, so the winner's payload
    travels with its ordering fields and no second pass or join is needed.
    """
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in payload if c not in order]
    aggs = [F.max(F.struct(*fields)).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = df.groupBy(key).agg(*aggs)
    out = [F.col(key)] + [F.col(f"_w._o{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"_w.{c}").alias(c) for c in payload if c not in order]
    if count_as:
        out.append(F.col(count_as))
    return g.select(*out)


def copy_groups(df: DataFrame, ignore: list[str], aggs: list[Column]) -> DataFrame:
    """Groups of rows equal in every column but ``ignore``; NULL equals NULL and NaN equals NaN.

    Spark's grouping already treats NULLs as one value and normalises NaN, so
    a plain ``groupBy`` on the remaining columns is exact.
    """
    keys = [c for c in df.columns if c not in ignore]
    return df.groupBy(*keys).agg(*aggs)


def row_digest(columns: list[str], df: DataFrame) -> Column:
    """A short SHA-256 stand-in for the given columns: equal exactly if all values are.

    NULL differs from empty text, all NaNs are alike, and so are 0.0 and -0.0.
    """
    floats = {f.name for f in df.schema if f.dataType.typeName() in ("double", "float")}
    values = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if c in floats else F.col(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))
