"""Exact deduplication that keeps frequent texts out of the shuffle.

Texts are compared by the SHA-256 of their form in lower case (A-Z only).  A
Misra-Gries pass, which never misses a digest above the support it is given,
proposes frequent digests; one exact count verifies them.  At most ``1 /
support`` digests result, so their winners are broadcast and their rows, however
many, are settled where they are read.  All other rows are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodseg.llm.rows import keep_decided
from foodseg.session import materialize
from foodseg.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Share of all rows from which a text certainly counts as frequent.
SUPPORT = 1e-4


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 (hex) of a text with A-Z in lower case; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)  # there lower() changes A-Z alone, and is faster
    return F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), 256)


def find_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the largest ``doc_id`` stays; a null one stays only where no
    other row has the text.  Rows equal in ``doc_id`` and text can't be told
    apart and share one decision.  Other columns are ignored; an empty table
    gives an empty result.
    """
    slim = materialize(docs.select("doc_id", text_digest().alias("digest")), "exact_dedup")
    proposed = slim.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    winner = F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id")
    frequent = materialize(slim.join(F.broadcast(proposed), "digest").groupBy("digest").agg(*winner), "exact_dedup")
    settled = slim.join(F.broadcast(frequent), "digest").select("doc_id", "digest", "group_size", "keep_id")
    group = Window.partitionBy("digest")
    rest = slim.join(F.broadcast(frequent.select("digest")), "digest", "left_anti").select(
        "doc_id", "digest", *(c.over(group).alias(n) for c, n in zip(
            (F.count(F.lit(1)), F.max("doc_id")), ("group_size", "keep_id"))),
    )
    return settled.unionAll(rest).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row of each text, that with the largest ``doc_id``; all columns as they were.

    Of rows that tie for it (a repeated row, or no ``doc_id`` at all) any one stays.
    """
    return keep_decided(docs, text_digest(), find_copies(docs, support).where("group_size > 1"), "exact_dedup")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which one of its exact copies stays."""
    return find_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(t) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS t FROM documents)
WINDOW g AS (PARTITION BY t)
"""
