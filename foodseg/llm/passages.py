"""Find passages that repeat anywhere in a corpus, without comparing or shipping all of them.

A text is a row of symbols (words or bytes), and every window of ``window``
symbols is to be removed if the same window starts earlier.  Each window is
filed under its *anchor*: of all its shorter windows ("grams"), the one whose hash
is least.  Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so a text becomes a short list of *segments*: an anchor, a hash of
all symbols in the windows filed under it, and where they are.

1. Segments are shuffled by anchor.  An anchor that occurs once settles all its
   windows.  Of equal segments all but the earliest are removed.
2. What is left is open only where unequal segments share an anchor, at the
   edges of repeated passages.  The operators settle those by their own methods.

Within a task, equal segments are settled before the shuffle, so that a passage
in a third of all documents arrives once for each slice of text, not once for
each document.  Its edges differ from document to document, though, and would all
meet under one anchor.  So the windows of such *crowded* anchors are filed one by one,
under a hash of all their symbols, which deals them out evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodseg.llm.text import SLICE_BYTES, mixed, slices

# Rows of segments worked on at once, in bytes.
GROUP_BYTES = 32 << 20

# Window starts worked on at once.
BLOCK = 1 << 19

# An anchor with more different segments than this share of all documents is crowded,
# within these bounds; a task can hold what the upper one allows.
CROWD_SHARE, CROWD_LEAST, CROWD_MOST = 0.03, 1_000, 50_000
# Segments of an anchor at the limit that a sample is to have.
CROWD_SEEN = 40

NO_ANCHORS = np.empty(0, np.uint64)

ROWS = "k bigint, c bigint, doc bigint, at bigint"
_LOW = np.uint64((1 << 24) - 1)
_C = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Found:
    """Segments as columns: anchor, content, document, and place (see :func:`packed`)."""

    k: np.ndarray
    c: np.ndarray
    doc: np.ndarray
    at: np.ndarray

    def batch(self) -> pa.RecordBatch:
        columns = [self.k.view(np.int64), self.c.view(np.int64), self.doc, self.at]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["k", "c", "doc", "at"])


def packed(start: np.ndarray, n: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """First window, number of windows (up to 127) and a tag of the text in one number that sorts by start."""
    return (start << 31) | (n << 24) | tag


def unpacked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return at >> 31, (at >> 24) & 127, at & 0xFFFFFF


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``doc`` (never null; a null ``doc_id`` comes first) and ``tag``.

    The tag tells different texts under one ``doc_id`` apart.
    """
    text = F.coalesce("text", F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    return docs.select("doc_id", text.alias("text"), doc.alias("doc"), F.xxhash64(text).bitwiseAND(0xFFFFFF).alias("tag"))


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` symbols from each place on, put together from halves."""
    size = 1
    while 2 * size <= length:
        symbols = _both(symbols[:-size], symbols[size:])
        size *= 2
    return symbols if size == length else _both(symbols[: len(symbols) - (length - size)], symbols[length - size :])


def _both(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * _C
    out += b
    out ^= out >> np.uint64(29)
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def segments(
    symbols: np.ndarray,
    first: np.ndarray,
    doc: np.ndarray,
    tag: np.ndarray,
    window: int,
    gram: int,
    crowded: np.ndarray = NO_ANCHORS,
    wanted: np.ndarray | None = None,
) -> Iterator[Found]:
    """Segments of some texts; ``first`` is each text's first symbol (plus their number).

    Under ``crowded`` anchors each window is a segment of its own, filed under its own hash.
    ``wanted`` says for each symbol whether the window from there on counts; by default all do.
    """
    for a in range(0, max(0, int(first[-1]) - window + 1), BLOCK):
        part = symbols[a : a + BLOCK + window - 1]
        grams, whole = gram_hashes(part, gram), gram_hashes(part, window)
        place = np.arange(len(grams), dtype=np.uint64)
        anchor = (_least(grams & ~_LOW | place, window - gram + 1) & _LOW).astype(np.int64)
        text = np.searchsorted(first, np.arange(a, a + len(anchor)), "right") - 1
        inside = np.arange(a, a + len(anchor)) + window <= first[text + 1]
        if wanted is not None:
            inside &= wanted[a : a + len(anchor)]
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        # A place holds up to 127 windows.  Cut at fixed distances from the anchor, equal passages are cut alike.
        away = (anchor - place.astype(np.int64)[: len(anchor)]) // 127
        new[1:] |= away[1:] != away[:-1]
        head = np.flatnonzero(new)
        alone = np.repeat(np.isin(grams[anchor[head]], crowded), np.diff(np.append(head, len(new))))
        new |= alone
        begin = np.flatnonzero(new & inside)
        ends = np.flatnonzero(np.append(new[1:], True) & inside | inside & ~np.append(inside[1:], False))
        content = _both(_both(whole[begin], whole[ends]), (ends - begin).astype(np.uint64))
        if gram == window:  # the anchor is all of the window, so tell windows apart by another hash
            content = gram_hashes(part, max(1, window // 2))[begin]
        text, alone, filed = text[begin], alone[begin], grams[anchor[begin]]
        k, c = np.where(alone, whole[begin], filed), np.where(alone, filed, content)
        yield Found(k, c, doc[text], packed(a + begin - first[text], ends - begin + 1, tag[text]))


def settle(found: Found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``found`` of segments that repeat an earlier one, of the earliest of each kind, and
    which of these share their anchor with another kind."""
    order = np.lexsort((found.at, found.doc, found.c, found.k))
    k, c, doc, at = found.k[order], found.c[order], found.doc[order], found.at[order]
    anchor = np.append(True, k[1:] != k[:-1])[: len(k)]
    kind = anchor | np.append(True, c[1:] != c[:-1])[: len(k)]
    lead = np.flatnonzero(kind)
    of = np.cumsum(kind) - 1
    same = (doc == doc[lead][of]) & (at == at[lead][of])  # the row itself, or the same row again
    group = np.cumsum(anchor)[lead] - 1
    shared = np.bincount(group, minlength=1)[group] > 1 if len(lead) else np.empty(0, bool)
    return order[~same], order[lead], shared


def joined(doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places, with single windows that follow each other put together."""
    start, n, tag = unpacked(at)
    follows = (n[1:] == 1) & (n[:-1] == 1) & (np.diff(start) == 1) & (np.diff(tag) == 0) & (doc[1:] == doc[:-1])
    follows &= start[1:] % 127 != 0  # no more than 127 fit into a place
    begin = np.flatnonzero(np.append(True, ~follows)[: len(at)])
    return doc[begin], packed(start[begin], n[begin] + np.diff(np.append(begin, len(at))) - 1, tag[begin])


def settled_rows(found: Iterable[Found]) -> Iterator[pa.RecordBatch]:
    """Rows for the shuffle by anchor.  Repeats found here pass through it with ``c`` null, dealt out evenly."""
    for some in found:
        if not len(some.k):
            continue
        repeats, earliest, _ = settle(some)
        yield Found(some.k[earliest], some.c[earliest], some.doc[earliest], some.at[earliest]).batch()
        if len(repeats):
            repeats = np.sort(repeats)
            doc, at = joined(some.doc[repeats], some.at[repeats])
            spread = mixed(doc.view(np.uint64) + at.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread), pa.nulls(len(at), pa.int64()), pa.array(doc), pa.array(at)],
                names=["k", "c", "doc", "at"],
            )


def whole_groups(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Batches sorted by ``k`` as tables of about ``limit`` bytes, none of which ends within a ``k``."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size >= limit:
            k = batch["k"].to_numpy()
            end = int(np.searchsorted(k, held[-1]["k"][-1].as_py(), "right"))
            held.append(batch.slice(0, end))
            batch = batch.slice(end)
            if not batch.num_rows:
                continue
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def resolve(rows: DataFrame, sort: bool = True) -> DataFrame:
    """``doc, at, k``: every repeated segment (``k`` null), and those still open (with their anchor).

    With ``sort``, a task holds some groups at a time, else its whole partition, which saves the disk of sorting.
    """

    def run(batches):
        for table in whole_groups(batches, GROUP_BYTES if sort else float("inf")):
            yield from settled(table.combine_chunks())

    def settled(table):
        k, doc, at = (table[n].to_numpy() for n in ("k", "doc", "at"))
        known = table["c"].is_null().to_numpy()
        c = table["c"].fill_null(0).to_numpy()
        left = np.flatnonzero(~known)
        repeats, earliest, shared = settle(Found(k[left], c[left], doc[left], at[left]))
        done, still = np.concatenate((np.flatnonzero(known), left[repeats])), left[earliest[shared]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[done]), pa.array(at[done]), pa.nulls(len(done), pa.int64())], names=["doc", "at", "k"]
        )
        yield pa.RecordBatch.from_arrays([pa.array(doc[still]), pa.array(at[still]), pa.array(k[still])], names=["doc", "at", "k"])

    dealt = rows.repartition("k")
    return (dealt.sortWithinPartitions("k") if sort else dealt).mapInArrow(run, "doc bigint, at bigint, k bigint")


def crowded_anchors(docs: DataFrame, symbols: Callable, window: int, gram: int, limit: int | None = None) -> np.ndarray:
    """Anchors that more than about ``limit`` different segments share, judged by a sample of the texts.

    What is found to repeat doesn't depend on them, only how evenly the work is dealt out.
    """
    if limit is None:
        limit = min(CROWD_MOST, max(CROWD_LEAST, int(CROWD_SHARE * docs.count())))
    share = min(1.0, CROWD_SEEN / limit)

    def run(batches):
        for part in slices(batches):
            values, first = symbols(part["text"])
            none = np.zeros(len(part), np.int64)
            for some in segments(values, first, none, none, window, gram):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (some.k, some.c)], names=["k", "c"])

    sample = docs.select("text") if share == 1 else docs.select("text").sample(share, seed=1)
    kinds = sample.mapInArrow(run, "k bigint, c bigint").distinct().groupBy("k").count()
    found = kinds.where(F.col("count") > limit * share).select("k").collect()
    return np.array([r["k"] for r in found], np.int64).view(np.uint64)


def find_segments(
    docs: DataFrame, symbols: Callable, window: int, gram: int, crowd: int | None = None, still: DataFrame | None = None
) -> DataFrame:
    """Shuffle-ready segments of all texts; ``symbols`` turns a text column into hashes and text bounds.

    ``crowd`` is the limit for :func:`crowded_anchors`.  ``still`` has the texts with the ``places``
    whose windows are to be filed; by default all are.
    """
    crowded = crowded_anchors(docs, symbols, window, gram, crowd) if gram < window else NO_ANCHORS
    chosen = still is not None

    def run(batches):
        for part in slices(batches):
            values, first = symbols(part["text"])
            doc, tag = part["doc"].to_numpy(), part["tag"].to_numpy()
            wanted = covered(part["places"], tag, first, 1) if chosen else None
            yield from settled_rows(segments(values, first, doc, tag, window, gram, crowded, wanted))

    texts = docs.select("text", "doc", "tag") if not chosen else still.select("text", "doc", "tag", "places")
    return texts.mapInArrow(run, ROWS)


def with_places(docs: DataFrame, places: DataFrame, *more: str | Column) -> DataFrame:
    """``docs`` with the list ``places`` (null if none) of the segments found in each text."""
    grouped = places.groupBy("doc").agg(F.collect_list(F.struct("at", *more) if more else F.col("at")).alias("places"))
    return docs.join(grouped, "doc", "left")


def covered(places: pa.Array, tag: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """For each symbol of some texts, whether a window in ``places`` covers it."""
    texts = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start, n, marked = unpacked(places.flatten().to_numpy(zero_copy_only=False))
    own = marked == tag[texts]
    begin = (first[texts] + start)[own]
    edge = np.bincount(begin, minlength=first[-1] + 1)[: first[-1] + 1]
    return np.cumsum(edge - np.bincount(begin + n[own] + window - 1, minlength=first[-1] + 1))[:-1] > 0
