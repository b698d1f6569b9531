"""Show how filters of a text corpus interact: what each removes in every possible order.

A document fails some of the filters, and this set (its failure mask) says all about it
that matters here.  So the corpus shrinks to counts for each part and mask.
For each part they make up a decision diagram: each level asks for one filter, each
node carries the number of documents below it, and equal nodes are shared.  The path on
which every filter is passed shows what is left after each step.  Swapping
two neighbouring levels gives the diagram of another order, so all orders are reached
one swap at a time, without looking at the masks again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.text import WHITE_SPACE, counted, distinct, slices, text_bytes, word_hashes, words
from foodseg.session import materialize
from foodseg.sources.tables import read_table

# The filters by letter, in the order of the bits of a mask (A is the lowest).
FILTERS = {
    "A": "fewer than 50 words",
    "B": "fewer than 65 % of the words are different ones",
    "C": "more than 5 % of the characters are capitals from A to Z",
    "D": "holds one of # $ % & * |",
    "E": "the same text as a document with a smaller doc_id",
}
COPY = 1 << 4  # the bit of E, which a text doesn't show by itself

CAPITALS = np.array([ord("A") <= b <= ord("Z") for b in range(256)])
SIGNS = np.isin(np.arange(256), [ord(c) for c in "#$%&*|"])

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)

Node = tuple[int, int]  # places, on the next level, of the nodes for documents that pass and that fail


def failures(texts: pa.Array) -> pa.Array:
    """Mask of the filters A to D that each whole text fails."""
    out = [np.empty(0, np.int32)]
    for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
        data, offsets = text_bytes(part["text"])
        starts, ends, first = words(data, offsets, WHITE_SPACE)
        n_words = np.diff(first)
        text = np.repeat(np.arange(part.num_rows), n_words)
        n_distinct = distinct(text, word_hashes(data, starts, ends), part.num_rows)
        n_chars = counted((data & 0xC0) != 0x80, offsets)
        failed = [
            n_words < 50,
            100 * n_distinct < 65 * n_words,
            100 * counted(CAPITALS[data], offsets) > 5 * n_chars,
            counted(SIGNS[data], offsets) > 0,
        ]
        out.append(sum(f.astype(np.int32) << i for i, f in enumerate(failed)))
    return pa.array(np.concatenate(out), pa.int32())


class Diagram:
    """Decision diagram over filters; every node has a weight, the sum over the documents below it."""

    def __init__(self, weights: np.ndarray):
        """``weights`` has a row for each mask, in the order of the masks; the highest bit is asked for first."""
        places: dict[tuple, int] = {}
        below = [places.setdefault(tuple(w), len(places)) for w in weights.tolist()]
        self.levels: list[list[Node]] = []
        self.weights = [np.array(list(places))]
        while len(below) > 1:
            nodes: dict[Node, int] = {}
            below = [nodes.setdefault(pair, len(nodes)) for pair in zip(below[::2], below[1::2])]
            self.levels.insert(0, list(nodes))
            self.weights.insert(0, self._sums(self.levels[0], self.weights[0]))

    @staticmethod
    def _sums(nodes: list[Node], below: np.ndarray) -> np.ndarray:
        return below[[p for p, _ in nodes]] + below[[f for _, f in nodes]]

    def swap(self, i: int) -> None:
        """Ask for the filter of level ``i + 1`` before that of level ``i``; only these two levels change."""
        lower, nodes = self.levels[i + 1], {}

        def place(*pair: int) -> int:
            return nodes.setdefault(pair, len(nodes))

        self.levels[i] = [
            (place(lower[p][0], lower[f][0]), place(lower[p][1], lower[f][1])) for p, f in self.levels[i]
        ]
        self.levels[i + 1] = list(nodes)
        self.weights[i + 1] = self._sums(self.levels[i + 1], self.weights[i + 2])

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Weight of what is kept and what is removed at each step, along the path where all filters are passed."""
        node = 0
        for nodes, below in zip(self.levels, self.weights[1:]):
            node, failed = nodes[node]
            yield below[node], below[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places ``i`` to swap with ``i + 1``, one after the other, so that ``n`` things take every order once."""
    if n < 2:
        return
    down = True
    for inner in [*neighbour_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            yield inner + down
        down = not down


def all_orders(weights: np.ndarray) -> pd.DataFrame:
    """A row for each order of the filters and step, from the weights (documents, good, toxic) of all masks."""
    names = list(FILTERS)[::-1]  # the highest bit is the first level
    diagram, rows = Diagram(weights), []
    for swap in [None, *neighbour_swaps(len(names))]:
        if swap is not None:
            diagram.swap(swap)
            names[swap : swap + 2] = names[swap + 1], names[swap]
        order = "".join(names)
        rows += [(order, i + 1, names[i], kept[0], *removed) for i, (kept, removed) in enumerate(diagram.steps())]
    found = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
    by_filter = found.groupby("filter")["removed"]
    found["shapley"] = by_filter.transform("sum")
    # A filter removes all that fail it when it comes first, and what fails nothing else when it comes last.
    found["redundant"] = by_filter.transform("max") - found["removed"]
    found["unique_fails"] = by_filter.transform("min")
    return found


def failure_counts(docs: DataFrame, labels: DataFrame, part: str | Column = "source") -> DataFrame:
    """``part, mask, n, good, toxic``: documents by the filters they fail, and how many are labelled good and toxic.

    Null texts count as empty, and a null part as the empty string.  A row without
    ``doc_id`` is nobody's copy and has no label.  Of labels for one ``doc_id``, the largest count.
    """
    text, part = F.coalesce("text", F.lit("")), F.col(part) if isinstance(part, str) else part
    rows = docs.select(
        "doc_id",
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        F.arrow_udf(failures, "int")(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = materialize(rows, "filter_failures")  # small rows; the texts aren't needed any more
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).cast("int").alias("good"), F.max(F.col("toxic") == 1).cast("int").alias("toxic")
    )
    # All sides grow with the corpus, and a doc_id has few rows: merge joins, whatever the size.
    judged = (
        rows.where("doc_id IS NOT NULL")
        .join(first.hint("merge"), ["doc_id", "digest"], "left")
        .join(known.hint("merge"), "doc_id", "left")
        .select("part", F.when(F.col("first"), F.col("mask")).otherwise(F.col("mask") + COPY).alias("mask"), "good", "toxic")
    )
    none = F.lit(0)
    unknown = rows.where("doc_id IS NULL").select("part", "mask", none.alias("good"), none.alias("toxic"))
    return judged.unionAll(unknown).groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("good", none)).alias("good"),
        F.sum(F.coalesce("toxic", none)).alias("toxic"),
    )


def audit(docs: DataFrame, labels: DataFrame, part: str | Column = "source") -> DataFrame:
    """For every part, order of the filters and step: what is kept and removed, and what that costs.

    See :func:`failure_counts` for odd rows; without documents there are no parts and no rows.
    """

    def orders(counts: pd.DataFrame) -> pd.DataFrame:
        weights = np.zeros((1 << len(FILTERS), 3), dtype=np.int64)
        weights[counts["mask"]] = counts[["n", "good", "toxic"]]  # a part has one row for each mask at most
        return all_orders(weights).assign(part=counts["part"].iloc[0])[[c.split()[0] for c in STEPS.split(", ")]]

    return failure_counts(docs, labels, part).groupBy("part").applyInPandas(orders, STEPS)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from each source, alone, together and in any order."""
    return audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
