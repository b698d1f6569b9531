"""Merging daily change batches into the product catalog.

Every candidate version of a code (export lines and change messages) becomes
one struct whose leading fields encode precedence:

    (last_modified_t, is_change, batch_id, is_delete, line_no, exported_at, op, editor, payload...)

so the winning version per code is ``max`` of that struct.  ``max`` is
idempotent and order-free, which gives the merge its laws for free: a message
delivered twice, or batches applied in any order, give the same catalog.  The
whole merge is one ``groupBy(code)``; partial aggregation keeps a code with
many versions from concentrating rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodseg.sources.tables import NUTRIENTS

PAYLOAD = ["product_name", *NUTRIENTS]

# What tells apart messages that are equal up to here, besides their payload.
MESSAGE = {"exported_at": "timestamp", "op": "string", "editor": "string"}


def _version(lmt: Column, is_change: int, batch: Column, is_delete: Column, line_no: Column, source: str) -> Column:
    return F.struct(
        lmt.alias("last_modified_t"),
        F.lit(is_change).alias("is_change"),
        batch.cast("int").alias("batch_id"),
        is_delete.cast("int").alias("is_delete"),
        line_no.cast("bigint").alias("line_no"),
        *[(F.col(c) if is_change else F.lit(None)).cast(t).alias(c) for c, t in MESSAGE.items()],
        F.lit(source).alias("source"),
        *[F.col(c).alias(c) for c in PAYLOAD],
    )


def export_versions(catalog: DataFrame) -> DataFrame:
    """``code, v``: one candidate per export line."""
    v = _version(F.col("last_modified_t"), 0, F.lit(0), F.lit(0), F.col("line_no"), "export")
    return catalog.select("code", v.alias("v"))


def change_versions(changes: DataFrame) -> DataFrame:
    """``code, v``: one candidate per change message; deletes carry no values."""
    v = _version(
        F.col("last_modified_t"),
        1,
        F.col("batch_id"),
        (F.col("op") == "delete"),
        F.lit(None),
        "delta",
    )
    return changes.select("code", v.alias("v"))


def winners(versions: DataFrame) -> DataFrame:
    """``code, v``: the winning version per code, deletes included, so a later stale upsert cannot revive a code."""
    return versions.groupBy("code").agg(F.max("v").alias("v"))


def live(versions: DataFrame) -> DataFrame:
    """The catalog made up of winning ``versions``: ``code, last_modified_t, source`` and the payload, without deletes."""
    columns = ["last_modified_t", "source", *PAYLOAD]
    return versions.filter("v.is_delete = 0").select("code", *[F.col(f"v.{c}").alias(c) for c in columns])


def merge_versions(versions: DataFrame) -> DataFrame:
    """The catalog of the winning version per code; see :func:`live`."""
    return live(winners(versions))


def merge_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The current catalog after applying ``changes`` to the export ``catalog``."""
    return merge_versions(export_versions(catalog).unionByName(change_versions(changes)))
