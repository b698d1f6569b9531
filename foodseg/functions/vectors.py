"""Column expressions for feature vectors held as plain double columns.

Vectors stay as one double column per slot while rows are processed, so that
every step is a whole-stage-codegen expression; arrays are built only for
output.  Model parameters (deviations, centres) enter as literals: they are a
handful of doubles, never data-sized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_infinite(c: str | Column) -> Column:
    """+Infinity or -Infinity; false for NULL."""
    c = col(c)
    return F.coalesce((c == F.lit(INF)) | (c == F.lit(-INF)), F.lit(False))


def is_finite(c: str | Column) -> Column:
    """Present, not NaN and not infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(INF)) & (c != F.lit(-INF))


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else NULL, so that aggregates skip it."""
    return F.when(is_finite(c), col(c))


def filled(c: str | Column) -> Column:
    """NULL and NaN as 0.0; every other value, infinities included, unchanged."""
    c = col(c)
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))


def any_of(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def all_of(conds: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def safe_div(num: Column, den: float) -> Column:
    """``num / den``, or 0.0 when the divisor is 0 or undefined."""
    if den is None or den == 0.0 or den != den:
        return F.lit(0.0)
    return num / F.lit(float(den))


def sq_dist(cols: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of the vector ``cols`` to a fixed point."""
    out = None
    for c, v in zip(cols, centre):
        d = c - F.lit(float(v))
        out = d * d if out is None else out + d * d
    return out


def dot(cols: Sequence[Column], point: Sequence[float]) -> Column:
    out = None
    for c, v in zip(cols, point):
        t = c * F.lit(float(v))
        out = t if out is None else out + t
    return out


def norm(cols: Sequence[Column]) -> Column:
    out = None
    for c in cols:
        out = c * c if out is None else out + c * c
    return F.sqrt(out)


def cosine_dist(cols: Sequence[Column], centre: Sequence[float], x_norm: Column) -> Column:
    """1 minus the cosine of the angle between ``cols`` and ``centre``.

    NULL when either vector is zero, where the angle is undefined.
    """
    c_norm = sum(float(v) * float(v) for v in centre) ** 0.5
    if c_norm == 0.0:
        return F.lit(None).cast("double")
    # try_divide gives NULL for a zero vector without a conditional around
    # the distance, so the shared parts stay common subexpressions.
    return F.lit(1.0) - F.try_divide(dot(cols, centre), x_norm * F.lit(c_norm))


def argmin(dists: Sequence[Column], labels: Sequence[int] | None = None) -> Column:
    """Label of the smallest distance, ties to the earlier entry; NULL if all are NULL.

    ``array_position`` finds the first slot holding the minimum, which gives
    the tie rule, and the expression stays linear in the number of centres.
    The minimum also guards the result: it is evaluated for every row, so the
    distances stay shared subexpressions instead of being recomputed inside
    a conditional branch.
    """
    labels = list(range(len(dists))) if labels is None else list(labels)
    arr = F.array(*dists)
    best = F.array_min(arr)
    pos = F.array_position(arr, best)
    return F.when(best.isNotNull(), F.element_at(F.array(*[F.lit(lab) for lab in labels]), pos.cast("int")))


def nearest_centre(
    cols: Sequence[Column],
    centres: Sequence[Sequence[float]],
    labels: Sequence[int] | None = None,
    measure: str = "euclidean",
) -> Column:
    """Label of the nearest centre, ties to the lower label.

    ``measure`` is ``euclidean``/``squaredEuclidean`` or ``cosine``; under
    cosine a zero vector gets NULL, and a NULL feature gives NULL under both.
    """
    if measure == "cosine":
        x_norm = norm(cols)
        dists = [cosine_dist(cols, c, x_norm) for c in centres]
    else:
        dists = [sq_dist(cols, c) for c in centres]
    return argmin(dists, labels).cast("int")


def min_sq_dist(cols: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    return F.least(*[sq_dist(cols, c) for c in centres]) if len(centres) > 1 else sq_dist(cols, centres[0])


def to_array(cols: Sequence[Column]) -> Column:
    return F.array(*[c.cast("double") for c in cols])
