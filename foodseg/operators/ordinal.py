"""Row positions and positional diffs of label snapshots.

A snapshot's only row identity may be its position, so diffs pair rows by a
0-based ordinal.  A global ``row_number()`` window would run in one task; here
the rows are range-partitioned and sorted on the ordering key, each row is
tagged with its partition and its index inside it, and the only global step is
a running sum over one small row per (partition, group), done on the driver
and broadcast back.  The tagged rows are written once so that both passes see
the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodseg.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_row_num(
    df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None, name: str = "row_num"
) -> DataFrame:
    """``df`` plus ``name``: the 0-based rank in ``order_cols`` order within ``group_cols``.

    The ordering key must be unique within a group for the result to be
    deterministic.  The result does not depend on how ``df`` is partitioned.
    """
    group_cols = list(group_cols or [])
    keys = group_cols + list(order_cols)
    mid = F.col("_mid")
    tagged = materialize(
        df.repartitionByRange(*[F.col(k) for k in keys])
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            *df.columns,
            F.shiftright(mid, _LOCAL_BITS).alias("_pid"),
            mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
        ),
        "ordinal_tagged",
    )
    counts = (
        tagged.groupBy("_pid", *group_cols)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
        .collect()
    )
    # One row per (partition, group) that holds rows: at most the number of
    # partitions plus the number of groups, so the offsets are driver-sized.
    offsets, running = [], {}
    def order(r):
        return tuple((r[g] is None, r[g]) for g in group_cols), r["_pid"]

    for r in sorted(counts, key=order):
        key = tuple(r[g] for g in group_cols)
        offsets.append((r["_pid"], *key, r["_first"], running.get(key, 0)))
        running[key] = running.get(key, 0) + r["_n"]
    schema = T.StructType(
        [T.StructField("_pid", T.LongType())]
        + [tagged.schema[g] for g in group_cols]
        + [T.StructField("_first", T.LongType()), T.StructField("_offset", T.LongType())]
    )
    table = df.sparkSession.createDataFrame(offsets, schema)
    joined = tagged.join(F.broadcast(table), ["_pid", *group_cols])
    row_num = (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint").alias(name)
    return joined.select(*df.columns, row_num)


def with_next(df: DataFrame, group_cols: list[str], order_col: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the next larger ``order_col`` of the same group, NULL for its last row.

    ``order_col`` must be unique within a group.  Rows are dealt out by ranges of both, so a group of any size is
    spread over many tasks.  Where it goes on in the next range, the first row of that range is the next one:
    one small row per partition, which is sent to all tasks.
    """
    keys = [*group_cols, order_col]
    dealt = df.repartitionByRange(*map(F.col, keys)).sortWithinPartitions(*keys)
    tagged = materialize(dealt.withColumn("_pid", F.spark_partition_id()), "next_tagged")
    first = F.struct(*keys)
    firsts = sorted(tagged.groupBy("_pid").agg(F.min(first).alias("_first")).collect(), key=lambda r: r["_pid"])
    after = [(r["_pid"], following["_first"]) for r, following in zip(firsts, firsts[1:])]
    schema = T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_after", tagged.select(first).schema[0].dataType)])
    joined = tagged.join(F.broadcast(df.sparkSession.createDataFrame(after, schema)), "_pid", "left")
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(f"_after.{c}").eqNullSafe(F.col(c))
    within = F.lead(order_col).over(Window.partitionBy("_pid", *group_cols).orderBy(order_col))
    return joined.select(*df.columns, F.coalesce(within, F.when(same, F.col(f"_after.{order_col}"))).alias(name))


def pair_by_position(
    old: DataFrame, new: DataFrame, key: str = "row_num", value: str = "prediction"
) -> DataFrame:
    """Full outer pairing on ``key``: ``key, {value}_was, {value}_now, _in_old, _in_new``."""
    a = old.select(F.col(key), F.col(value).alias(f"{value}_was"), F.lit(True).alias("_in_old"))
    b = new.select(F.col(key), F.col(value).alias(f"{value}_now"), F.lit(True).alias("_in_new"))
    j = a.join(b, key, "full")
    return j.select(
        key,
        f"{value}_was",
        f"{value}_now",
        F.coalesce("_in_old", F.lit(False)).alias("_in_old"),
        F.coalesce("_in_new", F.lit(False)).alias("_in_new"),
    )


def differs(was: str | Column, now: str | Column) -> Column:
    """True unless both labels are present and equal: NULL against NULL is a change."""
    was = F.col(was) if isinstance(was, str) else was
    now = F.col(now) if isinstance(now, str) else now
    return ~F.coalesce(was == now, F.lit(False))
