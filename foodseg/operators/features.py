"""Feature preparation: fill, validate, assemble and scale nutrient columns.

The scaler divides each feature by its sample standard deviation and does not
centre, so signs are kept and zero stays zero.  Its fit is one distributed
aggregate (partial per task, merged once); the fitted model is a few doubles
that enter the scaling expression as literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodseg.functions.vectors import (
    any_of,
    filled,
    is_infinite,
    is_missing,
    safe_div,
    to_array,
)
from foodseg.sources.tables import FEATURES


def check_numeric(df: DataFrame, columns: list[str]) -> None:
    """Raise if a feature column is absent or not numeric."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if c not in types:
            raise ValueError(f"feature column {c!r} is missing")
        if not isinstance(types[c], T.NumericType):
            raise TypeError(f"feature column {c!r} is {types[c].simpleString()}, not numeric")


def feature_set_columns(feature_sets: DataFrame, set_name: str) -> list[str]:
    """Column names of a named feature set, in slot order.

    ``feature_sets`` is a lookup table of a few rows per set; it is read on the
    driver like any other model parameter.
    """
    rows = feature_sets.filter(F.col("set_name") == set_name).select("slot", "column_name").collect()
    by_slot = sorted({(int(r["slot"]), r["column_name"]) for r in rows})
    if not by_slot:
        raise ValueError(f"unknown feature set {set_name!r}")
    slots = [s for s, _ in by_slot]
    if slots != list(range(len(slots))):
        raise ValueError(f"feature set {set_name!r} has slots {slots}, expected 0..{len(slots) - 1}")
    return [c for _, c in by_slot]


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace NULL and NaN with 0 in every numeric column; other columns untouched.

    Infinities and negative values stay.  The fill value is cast to each
    column's type, as ``na.fill(0)`` does.
    """
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.coalesce(F.nanvl(F.col(f.name), F.lit(0.0)), F.lit(0.0)).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def skip_invalid_rows(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Keep rows whose features are all present and not NaN; infinities are kept."""
    return df.filter(~any_of([is_missing(c) for c in features]))


def assemble_features(df: DataFrame, features: list[str] = FEATURES, output: str = "features") -> DataFrame:
    """Pack the features, in order, into one array column, skipping invalid rows."""
    check_numeric(df, features)
    return skip_invalid_rows(df, features).withColumn(output, to_array([F.col(c) for c in features]))


def has_infinite(features: list[str]) -> Column:
    return any_of([is_infinite(c) for c in features])


@dataclass
class ScalerModel:
    """Per-feature sample standard deviations (n-1) and the row count they came from."""

    features: list[str]
    stddevs: list[float]
    n: int

    def scaled(self, cols: list[Column] | None = None) -> list[Column]:
        cols = cols if cols is not None else [F.col(c) for c in self.features]
        return [safe_div(c, s) for c, s in zip(cols, self.stddevs)]


def _stddev_aggs(features: list[str]) -> list[Column]:
    return [F.count(F.lit(1)).alias("n")] + [
        F.coalesce(F.stddev_samp(F.col(c)), F.lit(0.0)).alias(f"sd_{i}") for i, c in enumerate(features)
    ]


def scaler_fit_frame(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: slot, column_name, n and its sample deviation (0.0 if constant or n = 1).

    No rows is an error, raised when the frame is evaluated.
    """
    stats = df.agg(*_stddev_aggs(features))
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("slot"),
                F.lit(c).alias("column_name"),
                F.col("n").cast("bigint").alias("n"),
                F.col(f"sd_{i}").cast("double").alias("stddev"),
            )
            for i, c in enumerate(features)
        ]
    )
    guarded = F.when(F.col("n") == 0, F.raise_error(F.lit("scaler fit on no rows"))).otherwise(rows)
    return stats.select(F.explode(guarded).alias("r")).select("r.*")


def scaler_fit(df: DataFrame, features: list[str]) -> ScalerModel:
    """Fit the scaler: one aggregate job whose one-row result comes to the driver."""
    row = df.agg(*_stddev_aggs(features)).collect()[0]
    if row["n"] == 0:
        raise ValueError("scaler fit on no rows")
    return ScalerModel(list(features), [float(row[f"sd_{i}"]) for i in range(len(features))], int(row["n"]))


@dataclass
class Prepared:
    """Filled feature columns of the kept rows plus the fitted scaler.

    ``df`` holds the carried columns and one filled double column per feature,
    named as the feature.  ``left_out`` holds the rows dropped for an infinite
    feature.
    """

    df: DataFrame
    scaler: ScalerModel
    left_out: DataFrame
    carry: list[str] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    def scaled_cols(self) -> list[Column]:
        return self.scaler.scaled()

    def scaled_frame(self, prefix: str = "z") -> DataFrame:
        """Carried columns plus scaled feature columns ``z0 .. z{d-1}``."""
        return self.df.select(
            *self.carry, *[c.alias(f"{prefix}{i}") for i, c in enumerate(self.scaled_cols())]
        )


def prepare(df: DataFrame, features: list[str], carry: list[str]) -> Prepared:
    """Drop rows with an infinite feature, fill NULL and NaN with 0, fit the scaler."""
    check_numeric(df, features)
    inf = has_infinite(features)
    kept = df.filter(~inf).select(*carry, *[filled(c).alias(c) for c in features])
    left_out = df.filter(inf).select(*carry, *features)
    scaler = scaler_fit(kept, features)
    return Prepared(kept, scaler, left_out, list(carry))


def prepared_output(p: Prepared) -> DataFrame:
    """line_no, features (filled values) and scaled_features, as arrays."""
    return p.df.select(
        F.col("line_no"),
        to_array([F.col(c) for c in p.features]).alias("features"),
        to_array(p.scaled_cols()).alias("scaled_features"),
    )


def scale_assembled(df: DataFrame, features: list[str]) -> DataFrame:
    """Scale rows already free of NULL and NaN: fit on them, then divide, not centre.

    Rows with an infinite feature are left out first, since one infinity would
    make that feature's deviation undefined for every row.
    """
    kept = df.filter(~has_infinite(features))
    scaler = scaler_fit(kept, features)
    return kept.select(F.col("line_no"), to_array(scaler.scaled()).alias("scaled_features"))
