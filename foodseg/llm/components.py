"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodseg.llm.rows import join_uneven
from foodseg.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link: ``root`` is the smallest node of its component.

    ``edges`` has two columns of a type with an order.  Every round links each
    node's neighbours to the smallest of them, first the larger ones, then the
    smaller ones, until nothing changes; the rounds needed grow with the
    logarithm of the longest chain.  Each round is written, so that a lost executor
    never costs more than one.
    """
    now = materialize(edges.toDF("a", "b").where("a != b"), "components")
    before = None
    while (state := now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.unionAll(now.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n")), "components")
        # One node may have most links.
        larger = join_uneven(both, least, "a", "n").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = materialize(larger, "components")
        least = materialize(larger.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "components")
        smaller = join_uneven(larger, least, "a", "n").where("b != m").select("b", "m").unionAll(least.select("a", "m"))
        now = materialize(smaller.toDF("a", "b").distinct(), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
