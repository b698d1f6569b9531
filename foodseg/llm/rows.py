"""Take rows out of a table by decisions that were made on some of its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodseg.session import materialize


def keep_decided(docs: DataFrame, digest: Column, decided: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows that ``decided`` drops; all columns as they were.

    ``decided`` has ``doc_id``, ``digest`` and ``kept``, one row for each row of
    ``docs`` it is about; other rows stay.  ``digest`` computes the same from a row
    of ``docs``, so that rows which share a ``doc_id``, or have none, are told apart by
    their text.  Of kept rows equal in both, any one stays.
    """
    groups = decided.groupBy("doc_id", "digest").agg(F.bool_or("kept").alias("_kept"), F.count(F.lit(1)).alias("_n"))
    taken = max(map(len, docs.columns)) * "_"  # longer than any column of docs, so these names are free
    own, mark, kept = f"{taken}id", f"{taken}digest", f"{taken}kept"
    listed = materialize(
        groups.where("NOT _kept OR _n > 1").select(F.col("doc_id").alias(own), F.col("digest").alias(mark), F.col("_kept").alias(kept)),
        name,
    ).hint("merge")  # it grows with the corpus, so it is never broadcast
    same = F.col("doc_id").eqNullSafe(F.col(own)) & (digest == F.col(mark))
    others = docs.join(listed, same, "left_anti")
    repeated = listed.where(F.col(kept))
    if repeated.isEmpty():
        return others
    return others.unionAll(docs.join(repeated, same).dropDuplicates([own, mark]).select(*docs.columns))


def join_uneven(rows: DataFrame, facts: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each ``key``; both should be written tables.

    The column ``size`` of ``facts`` counts the rows of each key.  Keys with over a thousandth of all rows, a
    thousand at most, are sent to all tasks, so that no task has to take in all rows of one.
    """
    limit = facts.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(facts.where(F.col(size) * 1000 > limit))
    others = rows.join(large.select(key), key, "left_anti").join(facts.where(F.col(size) * 1000 <= limit).hint("merge"), key)
    return rows.join(large, key).unionByName(others)
