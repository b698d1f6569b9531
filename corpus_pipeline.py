"""Prepare a text corpus for training: clean it in stages and encode what is left.

Each stage gets the rows that its predecessor kept, as read back from Parquet, so a
lost executor never costs more than the stage at work.

Null and empty texts hold nothing toxic and no benchmark passage.  They count as copies of each other, so
one row of them is left, with no token ids.  Rows without ``doc_id``, or with one that others
have too, are judged by their own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foodseg.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from foodseg.session import materialize
from foodseg.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't hold for toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their number and digests."""
    return bpe.digests(bpe.encode_and_decode(docs), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result has the ids to train on."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
