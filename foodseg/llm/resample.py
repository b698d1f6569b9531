"""Select training text that resembles text known to be good, by importance resampling.

Two generative models give the chance of a text's n-grams, hashed to buckets whose number
grows with the corpus: one for good (target) text, one for the raw corpus.  A document's weight comes
from the ratio of both, taken for a text of common length (see ``NOMINAL_NGRAMS``).  The largest ``k`` of log
weight plus Gumbel noise are a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.text import LOWER, NOT_ALPHANUMERIC, WHITE_SPACE, mixed, slices, text_bytes, word_hashes, words
from foodseg.llm.toxicity import held_out
from foodseg.operators.ordinal import with_row_num
from foodseg.sources.tables import read_table

# Buckets of the smallest models.  The different n-grams of a corpus grow about with the square root of its size.
BUCKETS = 1 << 14
BUCKETS_PER_ROOT = 1 << 8

TARGET_ROWS = 20_000
SHARE = 0.5

# Weights are those of a text with so many n-grams like its own.  With the plain ratio, whose log grows with
# every n-gram, length alone would decide: the noise has no say, and only the longest of the good texts are selected.
NOMINAL_NGRAMS = 50


def n_buckets(rows: int) -> int:
    """A power of two for a corpus of so many documents."""
    return max(BUCKETS, 1 << int(BUCKETS_PER_ROOT * rows**0.5).bit_length())


def ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, signs and pairs of neighbours, and the text each belongs to."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    signs = ~NOT_ALPHANUMERIC | WHITE_SPACE
    runs = [words(data, offsets, between) for between in (NOT_ALPHANUMERIC, signs)]
    starts, ends = (np.concatenate([r[i] for r in runs]) for i in range(2))
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    one = word_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    within = text[1:] == text[:-1]
    two = mixed(one[:-1] * np.uint64(3) + one[1:])[within]
    buckets = np.concatenate((one, two)) % np.uint64(size)
    return buckets.astype(np.int64), np.concatenate((text, text[1:][within]))


def log_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """For each bucket, log of its share in the texts of ``target`` over that in all texts of ``docs``.

    ``target`` has the ``doc_id`` of good documents; it is broadcast, so its size must be bounded.
    """
    size = n_buckets(docs.count())
    marked = docs.join(F.broadcast(target.select("doc_id", F.lit(True).alias("good")).distinct()), "doc_id", "left")

    def count(batches):
        total = np.zeros((2, size), dtype=np.int64)
        for part in slices(batches):
            bucket, text = ngrams(part["text"], size)
            good = part["good"].fill_null(False).to_numpy(zero_copy_only=False)
            total += [np.bincount(b, minlength=size) for b in (bucket, bucket[good[text]])]
        met = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"bucket": met, "raw": total[0][met], "good": total[1][met]})

    counted = marked.select("text", "good").mapInArrow(count, "bucket bigint, raw bigint, good bigint")
    found = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow()
    counts = np.ones((2, size))
    counts[:, found["bucket"].to_numpy()] += [found["raw"].to_numpy(), found["good"].to_numpy()]
    raw, good = np.log(counts / counts.sum(axis=1, keepdims=True))
    return good - raw


def log_weight(docs: DataFrame, ratios: np.ndarray) -> Column:
    """Log weight of each whole text; 0 for a text without words or signs."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            bucket, text = ngrams(part["text"], len(shared.value))
            n = np.bincount(text, minlength=part.num_rows)
            out.append(NOMINAL_NGRAMS * np.bincount(text, shared.value[bucket], minlength=part.num_rows) / np.maximum(n, 1))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(weigh, "double")("text")


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, seed: int = 1) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``selected`` for every row of ``docs``.

    ``share`` of all rows is selected.  The noise depends on ``doc_id`` and ``seed``
    alone, so a repeat selects the same rows.  Null texts count as empty.  Without
    target rows all texts weigh nearly alike.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    weight = log_weight(docs, log_ratios(docs, target))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = docs.select("doc_id", weight.alias("log_weight")).withColumn(
        "_order", F.log(-F.log(uniform)) - F.col("log_weight")
    )
    ranked = with_row_num(weighed, ["_order", "doc_id"], name="_rank")
    return ranked.select("doc_id", "log_weight", (F.col("_rank") < round(share * docs.count())).alias("selected"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which half of the documents to train on, judged by their likeness to documents labelled good.

    About ``TARGET_ROWS`` labels outside the held-out fifth make the target model.
    """
    labels = read_table(spark, data_dir, "labels").where(~held_out() & (F.col("quality") == 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    target = labels.where(draw < TARGET_ROWS / max(1, labels.count()))
    return resample(read_table(spark, data_dir, "documents"), target).withColumn("held_out", held_out())
