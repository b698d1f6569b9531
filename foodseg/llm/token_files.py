"""Token-id files: fixed-size blocks of ids, split into byte planes and compressed.

The high bytes of token ids hardly vary, so each block of ids is transposed:
all lowest bytes first, then all second bytes and so on.  Each plane is
compressed with zstandard by itself.  A file is::

    TOKPLANE | planes of block 0 | planes of block 1 | ... | index | index length (8 bytes) | TOKPLANE

The index (zstandard over JSON) has the number of ids in a block, the size of
every plane and, for each document, its ``doc_id`` and number of ids.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.files import shared_file
from foodseg.llm.text import binary_column, slices, text_bytes
from foodseg.llm.tokens import BATCH_BYTES, text_encoder, tokenizer_file
from foodseg.session import new_work_dir
from foodseg.sources.tables import read_table

MAGIC = b"TOKPLANE"
BLOCK_IDS = 1 << 16


class PlaneWriter:
    """Writes ids to an open binary file, block by block."""

    def __init__(self, file, block_ids: int = BLOCK_IDS):
        self.file, self.block_ids = file, block_ids
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.rest = np.empty(0, "<u4")
        self.planes: list[list[int]] = []
        self.docs: list[tuple[int | None, int]] = []
        file.write(MAGIC)

    def add(self, doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.docs += zip(doc_ids, lengths.tolist())
        self.rest = np.concatenate((self.rest, ids.astype("<u4")))
        full = len(self.rest) // self.block_ids * self.block_ids
        for i in range(0, full, self.block_ids):
            self._write(self.rest[i : i + self.block_ids])
        self.rest = self.rest[full:]

    def _write(self, block: np.ndarray) -> None:
        planes = [self.compress(p.tobytes()) for p in block.view(np.uint8).reshape(-1, 4).T]
        self.planes.append([len(p) for p in planes])
        self.file.write(b"".join(planes))

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest)
        index = self.compress(json.dumps({"block_ids": self.block_ids, "planes": self.planes, "docs": self.docs}).encode())
        self.file.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_planes(file):
    """The documents of an open token file in order: ``(doc_id, ids)``."""
    size = file.size()
    file.seek(size - 16)
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a complete token file")
    length = int.from_bytes(tail[:8], "little")
    file.seek(size - 16 - length)
    decompress = zstandard.ZstdDecompressor().decompress
    index = json.loads(decompress(file.read(length)))
    file.seek(len(MAGIC))
    blocks, rest = iter(index["planes"]), np.empty(0, "<u4")
    for doc_id, n in index["docs"]:
        parts, have = [rest], len(rest)
        while have < n:
            planes = [np.frombuffer(decompress(file.read(k)), np.uint8) for k in next(blocks)]
            parts.append(np.stack(planes, axis=1).reshape(-1).view("<u4"))
            have += len(parts[-1])
        ids = np.concatenate(parts) if len(parts) > 1 else rest
        yield doc_id, ids[:n]
        rest = ids[n:]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids under ``folder`` in ``doc_id`` order.

    Returns the manifest, one row per file in order: ``path``, ``start`` (ids
    in all files before it) and ``n_ids``.  A task that runs twice writes two
    files, and the manifest names the one that counts.  A null text is
    empty, a null ``doc_id`` comes first, rows with the same ``doc_id`` follow
    each other in text order.  Without rows there are no files.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer or tokenizer_file())

    def run(batches):
        writer = None
        for part in slices(batches, limit=BATCH_BYTES):
            if writer is None:
                files, root = shared_file(folder)
                files.create_dir(root, recursive=True)
                name = f"{uuid.uuid4().hex}.tok"
                out = files.open_output_stream(f"{root}/{name}")
                writer, total = PlaneWriter(out, block_ids), 0
                first = part["doc_id"][0].as_py()
            ids, starts = text_encoder(spec.value).encode(*text_bytes(part["text"]))
            ids = np.insert(ids, starts[1:], end_id)
            writer.add(part["doc_id"].to_pylist(), ids, np.diff(starts) + 1)
            total += len(ids)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"first": pa.array([first], pa.int64()), "path": [f"{folder}/{name}"], "n_ids": pa.array([total], pa.int64())}
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(run, "first bigint, path string, n_ids bigint").collect()  # one small row per file
    rows, start = [], 0
    for r in sorted(written, key=lambda r: (r["first"] is not None, r["first"])):
        rows.append((r["path"], start, r["n_ids"]))
        start += r["n_ids"]
    return spark.createDataFrame(rows, "path string, start bigint, n_ids bigint")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents of all files: ``doc_id``, ``start`` (ids before it) and ``ids`` (binary, as stored)."""

    def run(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                files, name = shared_file(path)
                with files.open_input_file(name) as file:
                    rows, held = [], 0
                    for doc_id, ids in read_planes(file):
                        rows.append((doc_id, start, ids))
                        start += len(ids)
                        held += len(ids)
                        if held > 1 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    spread = manifest.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def _batch(rows: list) -> pa.RecordBatch:
    ends = np.cumsum([0, *(4 * len(ids) for _, _, ids in rows)])
    data = np.concatenate([np.empty(0, "<u4"), *(ids for _, _, ids in rows)]).view(np.uint8)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([r[0] for r in rows], pa.int64()),
            "start": pa.array([r[1] for r in rows], pa.int64()),
            "ids": binary_column(data, ends),
        }
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give position, length and checksum of each."""
    manifest = write_token_files(read_table(spark, data_dir, "documents"), new_work_dir(spark, "token_files"))
    return read_token_files(manifest).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
