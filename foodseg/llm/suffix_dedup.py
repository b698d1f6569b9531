"""Remove byte strings that an earlier document, or earlier text, already has.

Where :mod:`foodseg.llm.passages` leaves segments open, their bytes are brought together by
anchor and sorted as suffixes by bucket-pointer refinement: suffixes are put
into buckets by their first eight bytes, and a bucket with several of them is sorted
by the buckets of the places 8, 16, 32... bytes further on.  Each pass sorts by
the pointers that the last one refined, so the depth doubles, up to the length
at which two strings count as equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.passages import covered, find_segments, keyed, packed, resolve, unpacked, whole_groups, with_places
from foodseg.llm.text import BYTE_CODES, binary_column, gather, slices, sums, text_bytes
from foodseg.session import materialize
from foodseg.sources.tables import read_table

MIN_BYTES = 100
GRAM_BYTES = 32


def byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return BYTE_CODES[data], offsets


def suffix_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """For each place, where the bucket of its first ``depth`` bytes begins in the suffix array.

    Two places get the same number exactly if ``depth`` equal bytes follow both.
    """
    n = len(data)
    reach = min(8, depth)
    ahead = np.append(data, np.zeros(depth, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(reach):
        key = (key << np.uint64(8)) | ahead[i : n + i]
    order = np.argsort(key, kind="stable")
    bucket = np.empty(n + depth, np.int64)
    bucket[n:] = n
    new = np.append(True, key[order][1:] != key[order][:-1])[:n]
    bucket[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while reach < depth:
        step = min(reach, depth - reach)
        members = np.bincount(bucket[:n], minlength=n)
        several = np.flatnonzero(members[bucket[:n]] > 1)
        here, further = bucket[several], bucket[several + step]
        order = np.lexsort((further, here))
        here, further = here[order], further[order]
        old = np.append(True, here[1:] != here[:-1])[: len(here)]
        new = old | np.append(True, further[1:] != further[:-1])[: len(here)]
        begin = np.maximum.accumulate(np.where(old, np.arange(len(here)), 0))
        pointer = np.maximum.accumulate(np.where(new, here + np.arange(len(here)) - begin, 0))
        bucket = bucket.copy()
        bucket[several[order]] = pointer
        reach += step
    return bucket[:n]


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, gram_bytes: int = GRAM_BYTES, crowd: int | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for every row of ``docs``.

    Texts count as UTF-8 bytes.  A byte goes if it lies in a string of ``min_bytes``
    bytes of its document that also starts earlier: in a document with a smaller
    ``doc_id`` (a null one comes first) or further up in the same text.  ``n_spans``
    counts the removed runs and ``kept`` has all other bytes, which may cut characters
    apart.  Null texts are empty.  Rows with the same ``doc_id`` count as one document, so
    a repeated row removes nothing from its double.  Other columns are ignored.
    ``crowd`` only tunes how work is dealt out (see :func:`foodseg.llm.passages.crowded_anchors`).
    """
    docs = keyed(docs)
    found = materialize(resolve(find_segments(docs, byte_symbols, min_bytes, gram_bytes, crowd), sort=False), "suffix_dedup")

    def cut(batches):
        for part in slices(batches):
            places, tag, doc = part["places"], part["tag"].to_numpy(), part["doc"].to_numpy()
            data, first = text_bytes(part["text"])
            text = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at, k = (places.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
            start, n, marked = unpacked(at)
            own = marked == tag[text]
            text, at, k, start, size = text[own], at[own], k[own], start[own], (n + min_bytes - 1)[own]
            content = gather(data, first[text] + start, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(k), pa.array(doc[text]), pa.array(at), binary_column(content, np.append(0, np.cumsum(size)))],
                names=["k", "doc", "at", "content"],
            )

    def refine(batches):
        for table in whole_groups(batches):
            yield refined(table.combine_chunks())

    def refined(table):
        data, first = text_bytes(table["content"].chunk(0))
        doc = table["doc"].to_numpy()
        start, n, tag = unpacked(table["at"].to_numpy())
        segment = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(segment)) - np.repeat(np.cumsum(n) - n, n)
        bucket = suffix_buckets(data, min_bytes)[first[segment] + within]
        doc, start, tag = doc[segment], start[segment] + within, tag[segment]
        order = np.lexsort((start, doc, bucket))
        new = np.append(True, bucket[order][1:] != bucket[order][:-1])
        lead = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = order[(doc[order] != doc[lead]) | (start[order] != start[lead])]
        later = np.sort(later)
        # Neighbouring windows of a segment go back as one.
        begin = np.append(True, (np.diff(later) != 1) | (np.diff(segment[later]) != 0))[: len(later)]
        size = np.diff(np.append(np.flatnonzero(begin), len(later)))
        later = later[begin]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[later]), pa.array(packed(start[later], size, tag[later]))], names=["doc", "at"]
        )

    shared = docs.repartition("doc")  # both joins below read this one exchange
    still = with_places(shared, found.where("k IS NOT NULL"), "k")
    contents = still.select("text", "doc", "tag", "places").mapInArrow(cut, "k bigint, doc bigint, at bigint, content binary")
    edges = contents.repartition("k").sortWithinPartitions("k").mapInArrow(refine, "doc bigint, at bigint")
    repeats = found.where("k IS NULL").select("doc", "at").unionAll(edges)

    def keep(batches):
        for part in slices(batches):
            data, first = text_bytes(part["text"])
            gone = covered(part["places"], part["tag"].to_numpy(), first, min_bytes)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = first[first < len(data)]
            begins[inner] = gone[inner]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(np.diff(first)),
                    pa.array(sums(gone, first)),
                    pa.array(sums(begins, first)),
                    binary_column(data[~gone], np.append(0, np.cumsum(sums(~gone, first)))),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        with_places(shared, repeats)
        .select("doc_id", "text", "tag", "places")
        .mapInArrow(keep, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier strings, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
