"""Data-quality summaries of nutrient columns: counts of bad values, statistics, quantiles.

Each summary is one global aggregate over all columns at once (one scan, partial
aggregation per task); the one-row result is turned into one row per column
with ``explode``, never through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodseg.functions.vectors import INF, all_of, finite_or_null, is_missing

# Rank accuracy of percentile sketches: a returned value's rank is within
# n / QUANTILE_ACCURACY of the requested one.
QUANTILE_ACCURACY = 10_000


def per_column(agg_row: DataFrame, columns: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``{field}_{i}`` into one row per column.

    ``fields`` maps output names to the field prefixes; ``slot`` and
    ``column_name`` lead each row.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("slot"),
                F.lit(c).alias("column_name"),
                *[F.col(f"{prefix}_{i}").alias(name) for name, prefix in fields.items()],
            )
            for i, c in enumerate(columns)
        ]
    )
    extra = [c for c in agg_row.columns if not any(c.startswith(f"{p}_") for p in fields.values())]
    return agg_row.select(F.explode(rows).alias("r"), *extra).select("r.*", *extra)


def validation_counts(df: DataFrame, columns: list[str], features: list[str]) -> DataFrame:
    """Per column: lines, NULLs, NaNs, +/-infinities, finite negatives; plus lines with every feature missing."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("lines")]
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"nulls_{i}"),
            F.count(F.when(F.isnan(x), 1)).alias(f"nans_{i}"),
            F.count(F.when(x == F.lit(INF), 1)).alias(f"pinf_{i}"),
            F.count(F.when(x == F.lit(-INF), 1)).alias(f"ninf_{i}"),
            F.count(F.when(finite_or_null(x) < 0, 1)).alias(f"neg_{i}"),
        ]
    aggs.append(F.count(F.when(all_of([is_missing(c) for c in features]), 1)).alias("all_six_missing"))
    one = df.agg(*aggs)
    out = per_column(
        one,
        columns,
        {"nulls": "nulls", "nans": "nans", "pos_inf": "pinf", "neg_inf": "ninf", "negatives": "neg"},
    )
    return out.select(
        "slot", "column_name", "lines", "nulls", "nans", "pos_inf", "neg_inf", "negatives", "all_six_missing"
    )


def _finite_only(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each column's finite values, others as NULL, computed once ahead of the aggregates."""
    return df.select(*[finite_or_null(c).alias(f"_f{i}") for i, c in enumerate(columns)])


def finite_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min and max of the finite values."""
    df = _finite_only(df, columns)
    aggs: list[Column] = []
    for i, _ in enumerate(columns):
        x = F.col(f"_f{i}")
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    return per_column(
        df.agg(*aggs), columns, {"n": "n", "mean": "mean", "stddev": "sd", "min": "min", "max": "max"}
    )


def finite_quantiles(df: DataFrame, columns: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Per column: exact count of finite values and approximate quantiles of them."""
    df = _finite_only(df, columns)
    aggs: list[Column] = []
    for i, _ in enumerate(columns):
        x = F.col(f"_f{i}")
        aggs += [F.count(x).alias(f"n_{i}"), F.percentile_approx(x, probs, QUANTILE_ACCURACY).alias(f"q_{i}")]
    out = per_column(df.agg(*aggs), columns, {"n": "n", "q": "q"})
    return out.select(
        "column_name", "n", *[F.col("q")[j].alias(name) for j, name in enumerate(names)]
    )
