"""Encode every text to token ids and decode the ids again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.text import binary_column, slices, text_bytes
from foodseg.llm.tokens import BATCH_BYTES, text_encoder, tokenizer_file
from foodseg.sources.tables import read_table


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` of every row.

    ``tokenizer`` is the text of a tokenizer file.  A null or empty text has no
    ids and decodes to an empty string; repeated rows and null ``doc_id`` are
    kept as they are; other columns are ignored.  Nothing is shuffled.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_file())

    def run(batches):
        encoder = text_encoder(spec.value)
        for part in slices(batches, limit=BATCH_BYTES):
            ids, starts = encoder.encode(*text_bytes(part["text"]))
            decoded = [encoder.decode(ids[a:b]) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], binary_column(ids.astype("<u4").view(np.uint8), starts * 4), pa.array(decoded, pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    return digests(encode_and_decode(read_table(spark, data_dir, "documents")))


def digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Number of ids and digests of :func:`encode_and_decode`, with the columns ``more``."""
    return encoded.select(
        "doc_id",
        *more,
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
