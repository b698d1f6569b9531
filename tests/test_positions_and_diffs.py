"""Ordinals, positional and keyed diffs on small snapshots built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from foodseg.operators.ordinal import differs, pair_by_position, with_next, with_row_num


def _snapshot(spark, labels, start=10, step=3):
    return spark.createDataFrame([(start + step * i, lab) for i, lab in enumerate(labels)], "pos BIGINT, prediction INT")


def _diff(old, new):
    a = with_row_num(old, ["pos"])
    b = with_row_num(new, ["pos"])
    p = pair_by_position(a, b)
    rows = p.filter(differs("prediction_was", "prediction_now")).select("row_num", "prediction_was", "prediction_now")
    return sorted(tuple(r) for r in rows.collect())


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_row_num_is_contiguous_whatever_the_partitioning(spark, parts):
    rng = random.Random(parts)
    pos = rng.sample(range(10_000), 500)
    df = spark.createDataFrame([(p, p % 4) for p in pos], "pos BIGINT, prediction INT").repartition(parts)
    got = {r.pos: r.row_num for r in with_row_num(df, ["pos"]).collect()}
    assert got == {p: i for i, p in enumerate(sorted(pos))}


def test_row_num_restarts_in_each_group(spark):
    rows = [(g, p) for g in (4, 5) for p in random.Random(g).sample(range(1000), 50)]
    df = spark.createDataFrame(rows, "run_id BIGINT, pos BIGINT").repartition(5)
    got = {(r.run_id, r.pos): r.row_num for r in with_row_num(df, ["pos"], ["run_id"]).collect()}
    for g in (4, 5):
        ordered = sorted(p for run, p in rows if run == g)
        assert [got[(g, p)] for p in ordered] == list(range(len(ordered)))


def test_diff_truth_table(spark):
    old = _snapshot(spark, [1, 1, None, 2, None])
    new = _snapshot(spark, [1, 0, 2, None, None, 1], start=0, step=7)
    assert _diff(old, new) == [(1, 1, 0), (2, None, 2), (3, 2, None), (4, None, None), (5, None, 1)]


def test_diff_swapping_sides_swaps_columns_and_self_diff_is_empty(spark):
    old = _snapshot(spark, [0, 1, 2, 1, 0, 3, 7])
    new = _snapshot(spark, [0, 2, 2, 1], start=1)
    there = _diff(old, new)
    back = _diff(new, old)
    assert sorted((r, now, was) for r, was, now in there) == back
    assert _diff(old, old) == []


def test_four_changed_rows_of_ten_thousand(spark):
    base = [1 if i % 5 else 0 for i in range(10_000)]
    new = list(base)
    for row, label in [(16, 0), (33, 0), (69, 3), (82, 7)]:
        new[row] = label
    base[69] = 0
    new[16], new[33] = 0, 0
    old_df = _snapshot(spark, base).repartition(4)
    new_df = _snapshot(spark, new).repartition(3)
    got = _diff(old_df, new_df)
    assert got == [(16, base[16], 0), (33, base[33], 0), (69, 0, 3), (82, base[82], 7)]


def test_keyed_diff_rejects_repeated_line(spark, tmp_path):
    from foodseg.plans import history

    folder = tmp_path / "tables"
    folder.mkdir()
    rows = [(4, 0, 1, 0), (4, 1, 1, 1), (5, 0, 1, 0)]
    spark.createDataFrame(rows, "run_id BIGINT, pos BIGINT, line_no BIGINT, prediction INT").write.parquet(
        str(folder / "published_labels.parquet")
    )
    with pytest.raises(Exception, match="line_no repeated"):
        history.keyed_prediction_diff(spark, str(folder)).collect()


def test_pair_by_position_pads_the_shorter_side(spark):
    a = with_row_num(_snapshot(spark, [1, 2]), ["pos"])
    b = with_row_num(_snapshot(spark, [1, 2, 3, 4]), ["pos"])
    rows = pair_by_position(a, b).orderBy("row_num").select("row_num", "prediction_was", "prediction_now")
    assert [tuple(r) for r in rows.collect()] == [(0, 1, 1), (1, 2, 2), (2, None, 3), (3, None, 4)]
    assert pair_by_position(a, b).filter(F.col("_in_old")).count() == 2


def test_the_next_value_is_found_across_partitions(spark):
    """Most rows belong to one group, which is dealt out over several tasks."""
    rows = [("hot", i * 3) for i in range(900)] + [(f"g{i % 40}", i) for i in range(200)] + [(None, 5), (None, 2)]
    df = spark.createDataFrame(rows, "k STRING, t BIGINT").repartition(5)
    after = {}
    for k in {r[0] for r in rows}:
        own = sorted(t for g, t in rows if g == k)
        after |= {(k, t): n for t, n in zip(own, [*own[1:], None])}
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = with_next(df, ["k"], "t", "after").collect()
    finally:
        spark.conf.set(name, before)
    assert len(got) == len(rows) and {(r["k"], r["t"]): r["after"] for r in got} == after
