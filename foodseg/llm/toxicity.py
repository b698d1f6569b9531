"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody labels a whole corpus: some documents are confirmed as toxic, and of the
rest nothing is known.  Taking the rest as clean would teach the classifier
that unfound toxic text is fine.  Non-negative positive-unlabelled learning
corrects for it: with the share ``prior`` of toxic text, the loss on clean text
is the loss on unlabelled text less ``prior`` times that on toxic text, and is
kept from falling below zero, which only overfitting can cause.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.text import LOWER, NOT_ALPHANUMERIC, slices, text_bytes, word_hashes, words
from foodseg.sources.tables import read_table

# Words are hashed to so many features.
FEATURES = 1 << 20

# About so many toxic and so many unlabelled documents are used to fit.
FIT_ROWS = 20_000

# A feature counts if toxic and unlabelled texts differ in it by so many standard errors.
MIN_Z = 4.0


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, sorted by text: which words each whole text has."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, NOT_ALPHANUMERIC)
    features = word_hashes(data, starts, ends) % np.uint64(FEATURES)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(first))
    pairs = np.unique(text * np.uint64(FEATURES) + features)
    return (pairs // np.uint64(FEATURES)).astype(np.int64), (pairs % np.uint64(FEATURES)).astype(np.int64)


def fit(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 100) -> np.ndarray:
    """Weights for all features and, last, the constant.

    ``text`` and ``feature`` are pairs as of :func:`word_features`; ``toxic``
    says for each text whether it is confirmed (else it is unlabelled).
    """
    weights = np.zeros(FEATURES + 1)
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_other or not 0 < prior < 1:
        weights[-1] = -np.inf
        return weights
    has = toxic[text]
    share_toxic = np.bincount(feature[has], minlength=FEATURES) / n_toxic
    share_other = np.bincount(feature[~has], minlength=FEATURES) / n_other
    mean = (share_toxic * n_toxic + share_other * n_other) / (n_toxic + n_other)
    error = np.sqrt(mean * (1 - mean) * (1 / n_toxic + 1 / n_other)) + 1e-12
    chosen = np.flatnonzero(np.abs(share_toxic - share_other) / error >= MIN_Z)
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    used = place[feature] >= 0
    row, col = text[used], place[feature[used]]
    # Start from naive Bayes, with shares among clean text corrected by the prior in the same way.
    rare = 0.5 / (n_toxic + n_other)
    among_toxic = np.clip(share_toxic[chosen], rare, 1 - rare)
    among_clean = np.clip((share_other[chosen] - prior * share_toxic[chosen]) / (1 - prior), rare, 1 - rare)
    absent = np.log1p(-among_toxic) - np.log1p(-among_clean)
    w = np.append(np.log(among_toxic / among_clean) - absent, np.log(prior / (1 - prior)) + absent.sum())
    mean_grad, square_grad = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        f = np.bincount(row, w[col], minlength=len(toxic)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(f, -50, 50)))  # the sigmoid loss: p on clean text, 1 - p on toxic text
        slope = p * (1 - p)
        pull = np.where(toxic, -prior * slope / n_toxic, 0)
        if p[~toxic].mean() - prior * p[toxic].mean() > 0:  # the loss on clean text, while it isn't negative
            pull += np.where(toxic, -prior * slope / n_toxic, slope / n_other)
        grad = np.append(np.bincount(col, pull[row], minlength=len(chosen)), pull.sum())
        mean_grad = 0.9 * mean_grad + 0.1 * grad
        square_grad = 0.99 * square_grad + 0.01 * grad**2
        w -= 0.01 * (mean_grad / (1 - 0.9**step)) / (np.sqrt(square_grad / (1 - 0.99**step)) + 1e-6)
    weights[chosen], weights[-1] = w[:-1], w[-1]
    return weights


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fifth of the documents, by id, whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> np.ndarray:
    """Fit on about ``fit_rows`` confirmed toxic and as many unlabelled documents outside the held-out fifth.

    The share of toxic text is that among all labels outside that fifth.  The
    unlabelled documents are drawn from all documents, whose labels are not
    looked at.  With no toxic example every score is 0.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull())
    share, n_toxic = known.agg(F.avg("toxic"), F.sum("toxic")).first()
    if not n_toxic:
        return fit(np.empty(0, int), np.empty(0, int), np.empty(0, bool), 0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    confirmed = known.where((F.col("toxic") == 1) & (draw < fit_rows / n_toxic)).select("doc_id").distinct()
    pool = docs.where(~held_out()).select("doc_id", "text")
    other = pool.where(draw < fit_rows / max(1, docs.count())).select("text", F.lit(False).alias("toxic"))
    # About fit_rows ids, so that this side is always small enough to broadcast.
    chosen = pool.join(F.broadcast(confirmed), "doc_id").select("text", F.lit(True).alias("toxic"))

    def run(batches):
        for part in slices(batches):
            text, feature = word_features(part["text"])
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
            rows = [feature[a:b].astype("<i4").tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_pydict({"toxic": part["toxic"], "features": pa.array(rows, pa.binary())})

    found = chosen.unionAll(other).mapInArrow(run, "toxic boolean, features binary").toArrow()
    features = [np.frombuffer(x, "<i4") for x in found["features"].to_pylist()]
    text = np.repeat(np.arange(len(features)), [len(x) for x in features])
    flat = np.concatenate([np.empty(0, "<i4"), *features]).astype(np.int64)
    return fit(text, flat, np.array(found["toxic"].to_pylist(), dtype=bool), float(share))


def toxic_score(docs: DataFrame, weights: np.ndarray) -> Column:
    """A score from 0 to 1 of the whole ``text`` of each row, higher for toxic text.

    Null and empty texts get the score of a text without any telling word, and
    repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scores(texts: pa.Array) -> pa.Array:
        w, out = shared.value, [np.empty(0)]
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            text, feature = word_features(part["text"])
            f = np.bincount(text, w[feature], minlength=part.num_rows) + w[-1]
            out.append(1 / (1 + np.exp(-np.clip(f, -700, 700))))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(scores, "double")("text")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; all columns as they were.

    Null and empty texts have no telling word and stay, unless most text is toxic.  Rows with equal texts
    stay or go together, whatever their ``doc_id``.
    """
    return docs.where(toxic_score(docs, learn(docs, labels)) < 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be toxic, and whether it is one that was never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = learn(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxic_score(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
