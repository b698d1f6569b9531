"""Remove passages of words that an earlier document, or earlier text, already has.

Repeats are found level by level.  Passages are first filed by short windows;
only where such a window repeats, in other surroundings, are they filed again by
windows of twice the length, and so on up to the wanted length or until no
candidates survive.  Passages that repeat with their surroundings are settled at
the first level.  See :mod:`foodseg.llm.passages` for how windows are filed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.passages import covered, find_segments, keyed, resolve, with_places
from foodseg.llm.text import WHITE_SPACE, gather, slices, sums, text_bytes, word_hashes, words
from foodseg.session import materialize
from foodseg.sources.tables import read_table

MIN_WORDS = 20
# The first level has windows of at least this length, and less than twice as long.
FIRST_WORDS = 10


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets, WHITE_SPACE)
    return word_hashes(data, starts, ends), first


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, crowd: int | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` for every row of ``docs``.

    Words are what white space separates.  A word goes if it lies in a window of
    ``min_words`` words that also starts earlier: in a document with a smaller
    ``doc_id`` (a null one comes first) or further up in the same text.  ``kept`` has
    the other words, joined by one space.  Null and empty texts have no
    words.  Rows with the same ``doc_id`` count as one document, so a repeated row
    removes nothing from its double.  Other columns are ignored.
    ``crowd`` only tunes how work is dealt out (see :func:`foodseg.llm.passages.crowded_anchors`).
    """
    docs = keyed(docs)
    shared = docs.repartition("doc")  # the last level and the result read this one exchange
    length = max(1, min_words // 2)
    while length >= 2 * FIRST_WORDS:
        length //= 2
    level = materialize(resolve(find_segments(docs, word_symbols, min_words, length, crowd)), "substring_dedup")
    repeats = level.where("k IS NULL").select("doc", "at")
    while length < min_words and not (candidates := level.where("k IS NOT NULL")).isEmpty():
        length = min(2 * length, min_words)
        still = with_places(shared, candidates)
        level = resolve(find_segments(docs, word_symbols, min_words, length, crowd, still))
        if length < min_words:
            level = materialize(level, "substring_dedup")
        repeats = repeats.unionAll(level.where("k IS NULL").select("doc", "at"))

    def keep(batches):
        for part in slices(batches):
            data, offsets = text_bytes(part["text"])
            starts, ends, first = words(data, offsets, WHITE_SPACE)
            gone = covered(part["places"], part["tag"].to_numpy(), first, min_words)
            size = np.where(gone, 0, ends - starts + 1)
            text = gather(np.append(data, np.uint8(0x20)), starts[~gone], size[~gone])
            text[np.cumsum(size[~gone]) - 1] = 0x20
            stop = np.concatenate(([0], np.cumsum(sums(size, first))))
            kept = [text[a : max(a, b - 1)].tobytes().decode() for a, b in zip(stop, stop[1:])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(first)), pa.array(sums(gone, first)), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        with_places(shared, repeats)
        .select("doc_id", "text", "tag", "places")
        .mapInArrow(keep, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
