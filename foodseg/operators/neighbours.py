"""Approximate nearest neighbours with a better rank within shared groups, without comparing all pairs.

Points are put in order along space-filling curves, on which neighbours in space mostly stand close together.
Several curves, each turned and shifted in its own way, make up for the places where one of them
jumps.  Each point is compared only with the next few better ones before and after it in its group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodseg.session import bounded_broadcast

CURVES = 4
REACH = 32  # better points looked at on either side
BITS = 20  # for each coordinate

# Rows compared at once.  A point near the edge of a block misses some neighbours there, but not on other curves.
BLOCK_ROWS = 50_000


def curve_key(points: np.ndarray, curve: int) -> list[bytes]:
    """Place of each point on one of the curves: the bits of all coordinates in turn (a Z-order curve).

    Large values are drawn together first, so that a few extreme ones don't use up the bits.
    """
    rng = np.random.default_rng(curve)
    turn, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    places = (np.arcsinh(30 * points) @ turn + rng.random(points.shape[1])) / 128 + 0.5
    cells = np.clip(places * (1 << BITS), 0, (1 << BITS) - 1).astype(np.uint32)
    bits = cells[:, None, :] >> np.arange(BITS - 1, -1, -1, dtype=np.uint32)[None, :, None] & 1
    return [row.tobytes() for row in np.packbits(bits.reshape(len(points), -1).astype(np.uint8), axis=1)]


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in order, in tables of between one and two times ``BLOCK_ROWS``, but for a shorter input."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 2 * BLOCK_ROWS:
            table = pa.Table.from_batches(held)
            yield table.slice(0, BLOCK_ROWS).combine_chunks()
            held = table.slice(BLOCK_ROWS).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def closest_better(points: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the points, which are in curve order, the closest one of a lower rank nearby (or -1), and its distance."""
    found, distance = np.full(len(points), -1), np.full(len(points), np.inf)
    for rank in np.unique(ranks)[1:]:
        better, own = np.flatnonzero(ranks < rank), np.flatnonzero(ranks == rank)
        for part in np.array_split(own, len(own) // 4096 + 1):
            near = np.searchsorted(better, part)[:, None] + np.arange(-REACH, REACH)
            near = better[np.clip(near, 0, len(better) - 1)]
            apart = np.sqrt(((points[near] - points[part][:, None]) ** 2).sum(axis=2))
            best = apart.argmin(axis=1)
            found[part], distance[part] = near[np.arange(len(part)), best], apart[np.arange(len(part)), best]
    return found, distance


def nearest_better(rows: DataFrame, key: str, rank: str, groups: str, coordinates: list[str]) -> DataFrame:
    """``key, nearest, distance``: for each row, about the nearest one with a lower ``rank`` that shares a group.

    ``groups`` is an array column, ``key`` is unique.  Every row that has any such neighbour gets one: if none
    is near it on the curves, the first row of the lowest rank in one of its groups.
    """
    cols = [F.col(c) for c in coordinates]

    def places(*columns: pa.Array) -> pa.Array:
        points = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
        return pa.array([list(k) for k in zip(*(curve_key(points, i) for i in range(CURVES)))], pa.list_(pa.binary()))

    member = rows.select(F.col(key).alias("key"), F.col(rank).alias("rank"), F.explode(groups).alias("group"), *cols)
    placed = rows.select(
        F.col(key).alias("key"), F.col(rank).alias("rank"), F.col(groups).alias("groups"), *cols,
        F.arrow_udf(places, "array<binary>")(*cols).alias("places"),
    )
    on_curves = placed.select("key", "rank", "groups", *coordinates, F.posexplode("places").alias("curve", "place"))
    lined_up = on_curves.select("curve", F.explode("groups").alias("group"), "place", "key", "rank", *coordinates)
    # By ranges, so that a group of any size is spread over many tasks.
    order = ["curve", "group", "place", "key"]
    lined_up = lined_up.repartitionByRange(*order).sortWithinPartitions(*order)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            points = np.stack([table[c].to_numpy() for c in coordinates], axis=1)
            ranks, curve = table["rank"].to_numpy(), table["curve"].to_numpy()
            group = table["group"].combine_chunks().dictionary_encode().indices.to_numpy()
            new = np.flatnonzero((curve[1:] != curve[:-1]) | (group[1:] != group[:-1])) + 1
            for a, b in zip([0, *new], [*new, len(points)]):
                found, distance = closest_better(points[a:b], ranks[a:b])
                has = np.flatnonzero(found >= 0)
                keys = table["key"].slice(a, b - a).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(has)), keys.take(pa.array(found[has])), pa.array(distance[has])],
                    names=["key", "nearest", "distance"],
                )

    key_type = rows.schema[key].dataType.simpleString()
    near = lined_up.mapInArrow(compare, f"key {key_type}, nearest {key_type}, distance double")

    lowest = member.groupBy("group").agg(F.min(F.struct("rank", "key", *coordinates)).alias("lowest"))
    apart = F.sqrt(reduce(lambda a, b: a + b, ((F.col(c) - F.col(f"lowest.{c}")) ** 2 for c in coordinates)))
    any_better = member.join(bounded_broadcast(lowest), "group").where("rank > lowest.rank")
    candidates = near.unionAll(any_better.select("key", "lowest.key", apart))
    best = candidates.groupBy("key").agg(F.min_by("nearest", "distance").alias("nearest"), F.min("distance").alias("distance"))
    return best.withColumnRenamed("key", key)
