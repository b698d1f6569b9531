"""Find passages of benchmark items in training documents with suffix arrays.

Each task turns its slice of the documents into a suffix array over words and
looks up every suffix of the benchmark in it by binary search.  Suffixes that
leave the benchmark's word pairs before a match is long enough are not put into
the array.  A match counts if it has ``window`` words, or all words of a shorter
item.  Tasks also prepare the benchmark, in blocks of bounded size in the shared work folder, of
which a search holds one at a time.  Passages that many items share are searched once.
"""

from __future__ import annotations

import pickle
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.files import shared_file
from foodseg.llm.text import LOWER, NOT_ALPHANUMERIC, slices, sums, text_bytes, word_hashes, words
from foodseg.session import new_work_dir
from foodseg.sources.tables import read_table

WINDOW = 13

# Stands for a missing item_id.
NO_ID = np.iinfo(np.int64).min

# Benchmark words in one block, which every task holds in memory.
BLOCK_WORDS = 2_000_000


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the first word of each text (plus the number of words)."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, NOT_ALPHANUMERIC)
    return word_hashes(data, starts, ends), first


@dataclass
class Block:
    """Some benchmark items: their words as ids from 1 up, end to end, with a 0 after each item."""

    item_ids: np.ndarray
    words: np.ndarray
    item: np.ndarray  # place in item_ids, for each word
    vocabulary: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, item_ids: list, texts: list) -> Block:
        hashes, first = hashed_words(pa.array(texts, pa.string()))
        vocabulary, ids = np.unique(hashes, return_inverse=True)
        ids = np.insert(ids + 1, first[1:], 0)
        item = np.repeat(np.arange(len(texts)), np.diff(first) + 1)
        item_ids = np.array([NO_ID if i is None else i for i in item_ids], dtype=np.int64)
        return cls(item_ids, ids, item, vocabulary, np.unique(_pairs(ids)))

    def suffixes(self, window: int) -> dict[int, np.ndarray]:
        """Where a match may start, by the number of words it needs."""
        ends = np.flatnonzero(self.words == 0)
        begins = np.concatenate(([0], ends[:-1] + 1))
        left = ends[self.item] - np.arange(len(self.words))
        short = {int(n): begins[ends - begins == n] for n in np.unique(ends - begins) if 0 < n < window}
        return short | {window: np.flatnonzero(left >= window)}


def _pairs(ids: np.ndarray) -> np.ndarray:
    return (ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:].astype(np.uint64)


def _known(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, values), max(0, len(table) - 1))
    return at, (table[at] == values if len(table) else np.zeros(len(values), bool))


def _ordered(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """``length`` words from each position as byte strings that sort like the words (no zero bytes)."""
    some = ids[at[:, None] + np.arange(length)].astype(np.int64)
    digits = np.stack([some // 255**3, some // 255**2 % 255, some // 255 % 255, some % 255], axis=-1) + 1
    return np.ascontiguousarray(digits.astype(np.uint8)).reshape(len(at), -1).view(f"S{4 * length}").ravel()


def matches(hashes: np.ndarray, first: np.ndarray, block: Block, window: int):
    """For each length that a match may need: places in the documents' words, the passage at each, that length.

    With them come all places of the passages in the block's words, passage by passage, and where each passage begins there.
    """
    at, there = _known(hashes, block.vocabulary)
    ids = np.insert(np.where(there, at + 1, 0), first[1:], 0)  # a 0 ends each document
    linked = np.append(_known(_pairs(ids), block.pairs)[1] & (ids[:-1] > 0) & (ids[1:] > 0), False)
    breaks = np.flatnonzero(~linked)
    run = breaks[np.searchsorted(breaks, np.arange(len(ids)))] - np.arange(len(ids)) + (ids > 0)
    back = np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)  # zeros inserted up to each place
    for length, tests in block.suffixes(window).items():
        shard = np.flatnonzero(run >= length)
        if not len(shard) or not len(tests):
            continue
        keys = _ordered(ids, shard, length)
        order = np.argsort(keys, kind="stable")
        keys, shard = keys[order], shard[order]  # the suffix array, and what it is searched by
        wanted, passage = np.unique(_ordered(block.words, tests, length), return_inverse=True)
        low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
        n = high - low
        found = shard[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        bounds = np.searchsorted(np.sort(passage), np.arange(len(wanted) + 1))
        yield found - back[found], np.repeat(np.arange(len(wanted)), n), length, tests[np.argsort(passage, kind="stable")], bounds


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> list[str]:
    """All benchmark items in files of about ``block_words`` words each, built and written by tasks; returns their paths."""
    folder = new_work_dir(items.sparkSession, "benchmark_blocks")

    def build(batches):
        for part in slices(batches, limit=6 * block_words):  # a word and its blank take about six bytes
            block = Block.of(part["item_id"].to_pylist(), part["text"].to_pylist())
            files, root = shared_file(folder)
            files.create_dir(root, recursive=True)
            name = f"{uuid.uuid4().hex}.block"
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(pickle.dumps(block))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    built = items.select("item_id", "text").where("text IS NOT NULL").mapInArrow(build, "path string")
    return [r["path"] for r in built.collect()]  # one small row per block


@lru_cache(maxsize=1)
def _load(path: str) -> Block:
    files, name = shared_file(path)
    with files.open_input_file(name) as file:
        return pickle.loads(file.read())


def search(texts: pa.Array, blocks: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """For some texts: where each begins among their words, which words are hit, the longest match, the ids of the items met."""
    hashes, first = hashed_words(texts)
    edge = np.zeros(len(hashes) + 1, dtype=np.int64)
    longest, met = np.zeros(len(texts), dtype=np.int64), [np.empty(0, np.int64) for _ in texts]
    for path in blocks:
        block = _load(path)
        for place, passage, length, tests, bounds in matches(hashes, first, block, window):
            np.add.at(edge, place, 1)
            np.add.at(edge, place + length, -1)
            doc = np.searchsorted(first, place, "right") - 1
            np.maximum.at(longest, doc, _lengths(place, doc, passage, length, tests, bounds))
            pairs = np.unique(np.stack([doc, passage]), axis=1)
            for d, own in zip(*_grouped(*pairs)):
                items = np.concatenate([block.item[tests[bounds[p] : bounds[p + 1]]] for p in own])
                met[d] = np.union1d(met[d], block.item_ids[items])
    return first, np.cumsum(edge[:-1]) > 0, longest, met


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each of the sorted ``keys`` once, with its values."""
    found, begin = np.unique(keys, return_index=True)
    return found, np.split(values, begin[1:]) if len(found) else []


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``longest`` and ``spans``.

    ``n_hit`` words lie in a match, ``items`` has the ids of the items matched,
    ``longest`` is the number of words of the longest verbatim match, ``spans``
    lists the hit words as ``start, end`` (end exclusive).  Texts that are null or
    have no words match nothing, as do such items.  Repeated rows get equal
    results.  Other columns are ignored.  Nothing is shuffled.
    """
    blocks = item_blocks(items, block_words)

    def run(batches):
        for part in slices(batches):
            first, hit, longest, met = search(part["text"], blocks, window)
            items = np.concatenate([np.empty(0, np.int64), *met])
            change = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
            spans: list[list] = [[] for _ in range(part.num_rows)]
            for a, b in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1)):
                while a < b:  # hit words of neighbouring documents may touch
                    d = np.searchsorted(first, a, "right") - 1
                    end = min(b, first[d + 1])
                    spans[d].append({"start": int(a - first[d]), "end": int(end - first[d])})
                    a = end
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(np.diff(first)),
                    pa.array(sums(hit, first)),
                    pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, met)]).astype(np.int32), pa.array(items, mask=items == NO_ID)
                    ),
                    pa.array(longest),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "n_words", "n_hit", "items", "longest", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id bigint, n_words bigint, n_hit bigint, items array<bigint>, longest bigint,"
        " spans array<struct<start: bigint, end: bigint>>",
    )


def _lengths(
    place: np.ndarray, doc: np.ndarray, passage: np.ndarray, length: int, tests: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Words of the longest match that ends with the passage at each place, from passages that continue one another.

    A document may have a passage that thousands of items share.  So only the places in the block that go on from
    the place before are kept, and never all pairs.
    """
    order = np.argsort(place, kind="stable")
    out = np.empty(len(place), dtype=np.int64)
    last, before, run = (-2, -2), tests[:0], tests[:0]
    for i, here, own, p in zip(order.tolist(), place[order].tolist(), doc[order].tolist(), passage[order].tolist()):
        now = tests[bounds[p] : bounds[p + 1]]
        if last == (here - 1, own):
            at = np.minimum(np.searchsorted(before, now - 1), len(before) - 1)
            run = np.where(before[at] == now - 1, run[at] + 1, length)
        else:
            run = np.full(len(now), length)
        out[i], before, last = run.max(), now, (here, own)
    return out


def contaminated(n_hit, n_words):
    """Whether matches cover a twentieth of a document's words or more; takes columns or arrays."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated rows; all columns as they were.

    Each row is judged by its own text where it is read, so nothing is shuffled and rows
    that share a ``doc_id`` don't affect each other.  Null and empty texts hold no passage, so they stay.
    """
    blocks = item_blocks(items)

    def clean(texts: pa.Array) -> pa.Array:
        out = [np.empty(0, dtype=bool)]
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            first, hit, *_ = search(part["text"], blocks, window)
            out.append(~contaminated(sums(hit, first), np.diff(first)))
        return pa.array(np.concatenate(out))

    return docs.where(F.arrow_udf(clean, "boolean")("text"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "longest",
    )
