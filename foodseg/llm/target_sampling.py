"""Draw documents so that together they resemble a target text, by importance resampling.

A document's features are its runs of one to three words, hashed to a bucket by their
CRC-32.  A bucket gains as much as it is more frequent in the target than in the corpus,
a document weighs the sum of its gains, and the largest weights plus Gumbel noise
are a sample without replacement in proportion to the weights.

No run of words is put together for that.  An Aho-Corasick automaton holds the different words of
a piece of text between two blanks, each with its CRC and length.  Scanning the piece
gives these for every word in turn, and the CRC of a run follows from those of its words.
"""

from __future__ import annotations

from functools import lru_cache
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.text import (
    LOWER,
    NOT_ALPHANUMERIC,
    SLICE_BYTES,
    binary_column,
    counted,
    gather,
    slices,
    text_bytes,
    words,
)
from foodseg.operators.ordinal import with_row_num
from foodseg.session import materialize
from foodseg.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42

# Longer words are rare and would fill the automaton; their CRC is computed where they stand.
LONGEST = 100

BLANK = crc32(b" ")


@lru_cache(maxsize=None)
def _moves(power: int) -> np.ndarray:
    """What ``2 ** power`` further bytes turn a CRC into: a table for each of its four bytes."""
    if power:
        half = _moves(power - 1)
        return apply_moves(half, half)
    bits = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        bits = (bits >> 1) ^ np.where(bits & 1, np.uint32(0xEDB88320), np.uint32(0))
    low = np.arange(256, dtype=np.uint32)
    return np.stack([bits, low, low << np.uint32(8), low << np.uint32(16)])


def apply_moves(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    moved = tables[0][crc & 0xFF]
    for i in (1, 2, 3):
        moved = moved ^ tables[i][(crc >> np.uint32(8 * i)) & 0xFF]
    return moved


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings joined, from those of both and the length of the right one."""
    moved, power = left.copy(), 0
    while (length >> power).any():
        odd = np.flatnonzero((length >> power) & 1)
        moved[odd] = apply_moves(_moves(power), moved[odd])
        power += 1
    return moved ^ right


def scan(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and length of every word, as an automaton of the different ones meets them."""
    crc, length = np.zeros(len(starts), np.uint32), ends - starts
    for i in np.flatnonzero(length > LONGEST):
        crc[i] = crc32(data[starts[i] : ends[i]])
    short = np.flatnonzero(length <= LONGEST)
    cuts = np.searchsorted(starts[short], np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        piece = short[a:b]
        s, n = starts[piece], length[piece]
        # Each word and one blank after it, whatever stood between them, one character for each byte.
        line = gather(np.append(data[s[0] : s[-1] + n[-1]], np.uint8(0x20)), s - s[0], n + 1)
        line[np.cumsum(n + 1) - 1] = 0x20
        text = line.tobytes().decode("latin-1")
        automaton = ahocorasick.Automaton()
        for word in set(text[:-1].split(" ")):
            automaton.add_word(f" {word} ", crc32(word.encode("latin-1")) | len(word) << 32)
        automaton.make_automaton()
        found = automaton.iter(" " + text)
        payload = np.fromiter(map(itemgetter(1), found), np.int64, len(piece))
        crc[piece], length[piece] = payload & 0xFFFFFFFF, payload >> 32
    return crc, length


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of one, two and three words that end at each word, and each text's first word.

    There are three for every word; where a text has no such run yet, the bucket is ``BUCKETS``.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, NOT_ALPHANUMERIC)
    crc, length = scan(data, starts, ends)
    buckets = np.full((len(crc), 3), BUCKETS, dtype=np.uint16)
    buckets[:, 0] = crc % BUCKETS
    within = np.arange(len(crc)) - np.repeat(first[:-1], np.diff(first))
    run = crc
    for more in (1, 2):
        n = max(0, len(crc) - more)
        run = joined_crc(run[:n], np.full(n, BLANK, np.uint32), np.ones(n, np.int64))
        run = joined_crc(run, crc[more:], length[more:])
        buckets[more:, more] = np.where(within[more:] >= more, run % BUCKETS, BUCKETS)
    return buckets, first


def with_buckets(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, and ``buckets``: those of each whole text as 16-bit numbers, three for a word."""

    def find(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.binary())]
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            buckets, first = features(part["text"])
            out.append(binary_column(buckets.reshape(-1).view(np.uint8), first * buckets[:1].nbytes))
        return pa.concat_arrays(out)

    return docs.select(*keep, F.arrow_udf(find, "binary")("text").alias("buckets"))


def bucket_counts(bucketed: DataFrame) -> np.ndarray:
    """How many runs of words of all rows fall into each bucket."""

    def count(batches):
        total = np.zeros(BUCKETS + 1, dtype=np.int64)
        for part in slices(batches, "buckets"):
            total += np.bincount(text_bytes(part["buckets"])[0].view(np.uint16), minlength=BUCKETS + 1)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total[:BUCKETS]})

    counts = np.zeros(BUCKETS, dtype=np.int64)
    parts = bucketed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = parts.toArrow()  # a row for each bucket
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of its share in the target over that in the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``; only the drawn ones have a rank.

    ``percent`` of the rows with 20 words or more are drawn, rounded down.  Null and empty
    texts have no features and weigh nothing.  The noise depends on ``doc_id`` and ``seed`` alone, so
    rows that share a ``doc_id`` get the same, and a repeat draws the same rows.  Equal scores go by ``doc_id``.
    Without a target, or without documents, rare and frequent features differ in nothing but the corpus.
    """
    bucketed = materialize(with_buckets(docs, "doc_id"), "word_buckets")  # texts are scanned once
    found = gains(bucket_counts(bucketed), bucket_counts(with_buckets(target)))
    gain = docs.sparkSession.sparkContext.broadcast(np.append(found, 0))

    def weigh(rows: pa.Array) -> pa.Array:
        out = [np.empty((2, 0), np.int64)]
        for part in slices([pa.RecordBatch.from_arrays([rows], names=["buckets"])], "buckets"):
            data, offsets = text_bytes(part["buckets"])
            out.append(np.stack([np.diff(offsets) // 6, counted(gain.value[data.view(np.uint16)], offsets // 2)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], names=["n_words", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = bucketed.select("doc_id", F.arrow_udf(weigh, "n_words long, weight long")("buckets").alias("f"))
    scored = weighed.select("doc_id", "f.*", (F.col("f.weight") + noise).alias("score"))
    # Rows that can be drawn come first, the best of them at the front.
    ordered = with_row_num(
        scored.select("*", (F.col("n_words") < MIN_WORDS).alias("_short"), (-F.col("score")).alias("_order")),
        ["_short", "_order", "doc_id"],
        name="_place",
    )
    n_drawn = percent * ordered.where("NOT _short").count() // 100
    rank = F.when(~F.col("_short") & (F.col("_place") < n_drawn), F.col("_place") + 1)
    n = F.col("n_words")
    n_features = n + F.greatest(n - 1, F.lit(0)) + F.greatest(n - 2, F.lit(0))
    return ordered.select("doc_id", n_features.alias("n_features"), "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents to train on so that the model meets text like that of the benchmark."""
    return draw(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
