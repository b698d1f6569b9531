"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

Fingerprints within ``radius`` bits of each other are found without comparing
all of them.  Every bit position gets a non-zero code of ``radius + 1`` bits;
for each non-zero ``v`` of that length a table keeps the positions whose code
has an odd number of bits in common with ``v``.  Any ``radius`` codes leave some
``v`` orthogonal to all of them, and in that table two fingerprints that differ
at just these positions are equal.  So no pair is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.components import components
from foodseg.llm.rows import join_uneven, keep_decided
from foodseg.llm.text import LOWER, WHITE_SPACE, slices, text_bytes, words
from foodseg.session import materialize
from foodseg.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Shingles hashed at once, which bounds memory whatever the length of a text.
SHINGLES_AT_ONCE = 1 << 18

# Groups of fingerprints up to this size are compared directly; larger ones are split by further masks.
DIRECT = 32


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """The bit mask of each table; another ``turn`` gives an independent set."""
    codes = [1 + (i * (2 * turn + 1) + i // 8 * turn) % (2 ** (radius + 1) - 1) for i in range(64)]
    return [
        sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))
    ]


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of every whole text: a bit is set if it is in over half of the shingles' XXH64."""
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets, WHITE_SPACE)
    # Words end to end with one space after each: a shingle is then one range of bytes.
    size = ends - starts
    at = np.cumsum(size + 1) - size - 1
    letter = np.ones(int((size + 1).sum()), dtype=bool)
    letter[at + size] = False
    text = np.full(len(letter), 0x20, dtype=np.uint8)
    text[letter] = LOWER[data[~WHITE_SPACE[data]]]
    n_words = np.diff(first)
    n = np.where(n_words >= shingle_words, n_words - shingle_words + 1, np.minimum(n_words, 1))
    raw, digest = memoryview(text), xxhash.xxh64_intdigest
    ends_of_text = np.cumsum(n)
    set_in = np.zeros((len(n), 64), dtype=np.int32)
    for begin in range(0, int(n.sum()), SHINGLES_AT_ONCE):
        place = np.arange(begin, min(begin + SHINGLES_AT_ONCE, int(n.sum())))
        owner = np.searchsorted(ends_of_text, place, "right")
        word = first[owner] + place - (ends_of_text - n)[owner]
        last = np.minimum(word + shingle_words, first[owner + 1]) - 1
        hashes = [digest(raw[a:b], SEED) for a, b in zip(at[word].tolist(), (at + size)[last].tolist())]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        texts_here, start = np.unique(owner, return_index=True)
        set_in[texts_here] += np.add.reduceat(bits, start, axis=0, dtype=np.int32)
    return np.packbits(2 * set_in > n[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def close_pairs(group: np.ndarray, prints: np.ndarray, radius: int, turn: int = 1):
    """Places of all pairs in the same group that differ in at most ``radius`` bits.

    A group above the direct size is split by the next set of masks, which keeps
    every such pair together in some part.
    """
    order = np.lexsort((prints, group))
    group, value = group[order], prints[order]
    begin = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.empty(0, int)
    size = np.diff(np.append(begin, len(group)))
    size = np.repeat(size, size)
    limit = DIRECT << (turn - 1)
    small = np.flatnonzero((size > 1) & (size <= limit))
    for step in range(1, limit):
        small = small[small + step < len(group)]
        small = small[group[small] == group[small + step]]
        if not len(small):
            break
        near = small[np.bitwise_count(value[small] ^ value[small + step]) <= radius]
        yield order[near], order[near + step]
    large = np.flatnonzero(size > limit)
    if len(large):
        for mask in covering_masks(radius, turn):
            parts = np.stack([group[large].astype(np.uint64), value[large] & np.uint64(mask)])
            part = np.unique(parts, axis=1, return_inverse=True)[1].ravel()
            for a, b in close_pairs(part, value[large], radius, turn + 1):
                yield order[large[a]], order[large[b]]


def joined(n: int, pairs) -> np.ndarray:
    """For ``n`` places, the smallest place each one is linked to, directly or not."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            if (x == y).all():
                break
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label != label[label]).any():
                label = label[label]
    return label


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``fingerprint``, ``root``, ``component_id``, ``group_size``.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  ``group_size``
    counts the rows reachable, ``root`` is a fingerprint that names them, and
    ``digest`` is the XXH64 of the text, to find the row again.  Null,
    empty and blank texts have fingerprint 0 and are linked like any other.  A
    null ``doc_id`` only names a component in which there is no other.  Other
    columns are ignored.
    """

    def run(batches):
        for part in slices(batches):
            prints = fingerprints(part["text"], shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["digest"], pa.array(prints)], names=["doc_id", "digest", "fingerprint"]
            )

    def links(batches):
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table, key, value = (np.concatenate([b[i].to_numpy() for b in rows]) for i in range(3))
        prints, place = np.unique(value.view(np.uint64), return_inverse=True)
        group = np.unique(np.stack([table, key]), axis=1, return_inverse=True)[1].ravel()
        pairs = ((place[a], place[b]) for a, b in close_pairs(group, value.view(np.uint64), max_bits))
        root = joined(len(prints), pairs)
        linked = np.flatnonzero(root != np.arange(len(root)))
        prints = prints.view(np.int64)
        yield pa.RecordBatch.from_pydict({"a": prints[linked], "b": prints[root[linked]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    printed = materialize(
        docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(
            run, f"doc_id {kind}, digest bigint, fingerprint bigint"
        ),
        "simhash",
    )
    # Exact copies, and all else with equal fingerprints, are one row from here on.
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    signed = [m - (1 << 64) if m >> 63 else m for m in covering_masks(max_bits)]
    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))
    tabled = distinct.select("fingerprint", F.explode(tables).alias("t")).select("t.table", "t.key", "fingerprint")
    edges = tabled.repartition("table", "key").mapInArrow(links, "a bigint, b bigint")
    rooted = materialize(
        distinct.join(components(edges), F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "least", "n", F.coalesce("root", "fingerprint").alias("root")
        ),
        "simhash",
    )
    names = materialize(
        rooted.groupBy("root").agg(
            F.min("least").alias("component_id"), F.sum("n").alias("group_size"), F.count(F.lit(1)).alias("members")
        ),
        "simhash",
    )
    # One group may have most fingerprints, and one fingerprint most rows.
    found = materialize(join_uneven(rooted.drop("least"), names, "root", "members"), "simhash")
    return join_uneven(printed, found, "fingerprint", "n").select(
        "doc_id", "digest", "fingerprint", "root", "component_id", "group_size"
    )


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the first document (by ``doc_id``) of each group of near copies.

    Where several rows tie for it, one of them stays.  All columns are as they were.
    """
    found = materialize(near_copies(docs, shingle_words, max_bits).where("group_size > 1"), "simhash")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    tied = found.where(first)
    chosen = tied.groupBy("root").agg(F.min("digest").alias("chosen"))
    decided = found.where(~first).select("doc_id", "digest", F.lit(False).alias("kept")).unionAll(
        tied.join(chosen, "root").select("doc_id", "digest", (F.col("digest") == F.col("chosen")).alias("kept"))
    )
    return keep_decided(docs, F.xxhash64("text"), decided, "simhash")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its fingerprint and the group of near copies it belongs to."""
    return near_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
