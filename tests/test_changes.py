"""Merging change batches, in batch and as a restartable stream, on small made-up batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from foodseg.operators.deltas import merge_catalog
from foodseg.operators.runs import RunModel
from foodseg.plans.deltas import fit_by_month, version_history
from foodseg.sources.tables import NUTRIENTS
from foodseg.streaming import deltas as sd

CATALOG_SCHEMA = "line_no BIGINT, code STRING, last_modified_t BIGINT, product_name STRING, " + ", ".join(
    f"{c} DOUBLE" for c in NUTRIENTS
)
DELTA_SCHEMA = (
    "batch_id INT, exported_at TIMESTAMP, op STRING, code STRING, last_modified_t BIGINT, editor STRING, "
    "product_name STRING, " + ", ".join(f"{c} DOUBLE" for c in NUTRIENTS)
)
DAY = 86_400
T0 = 1_782_864_000  # 2026-07-01 00:00:00 UTC


def _vals(x):
    return [x, x / 2, 4 * x, x / 10, x / 20, x / 3, 1.0, 0.1]


def _catalog(spark):
    # Made-up export lines for these tests: edits of one code, a code with a
    # trailing space, and an export line dated after the change batches.
    rows = [
        (0, "20000001", T0 - 100, "old a", *_vals(10.0)),
        (1, "20000001", T0 - 50, "newer a", *_vals(11.0)),
        (2, "20000002", T0 - 10, "b", *_vals(20.0)),
        (3, "20000003", T0 - 10, "c", *_vals(30.0)),
        (4, "20000004", T0 + 5 * DAY, "d from the future", *_vals(40.0)),
        (5, "20000001 ", T0 - 10, "code with a space", *_vals(50.0)),
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def _ts(batch):
    return dt.datetime.fromtimestamp(T0 + (batch - 1) * DAY + 3600, dt.timezone.utc).replace(tzinfo=None)


def _deltas(spark):
    # Made-up change messages for these tests: a repeat, late and stale edits,
    # deletes, an infinite value and a malformed barcode.
    def msg(batch, op, code, lmt, name, x):
        vals = _vals(x) if op == "upsert" else [None] * len(NUTRIENTS)
        return (batch, _ts(batch), op, code, lmt, "ed", name if op == "upsert" else None, *vals)

    rows = [
        msg(1, "upsert", "20000002", T0 + 100, "b edited", 21.0),
        msg(1, "upsert", "20000002", T0 + 100, "b edited", 21.0),  # delivered twice
        msg(1, "delete", "20000003", T0 - 10, None, 0.0),  # same time as the export: delete wins
        msg(2, "upsert", "20000005", T0 + DAY, "new e", 5.0),
        msg(2, "upsert", "20000002", T0 - 5 * DAY, "late and stale", 99.0),
        msg(3, "upsert", "20000003", T0 + 2 * DAY, "c back", 31.0),
        msg(3, "delete", "20000005", T0 + 2 * DAY, None, 0.0),
        msg(4, "upsert", "20000004", T0 + DAY, "older than export", 1.0),
        msg(4, "upsert", "20000006", T0 + 3 * DAY, "f", float("inf")),
        msg(5, "upsert", "20000002", T0 + 100, "b edited", 21.0),  # an old message delivered again later
        msg(5, "upsert", "20000007", T0 - 9 * DAY, "very late", 7.0),
        msg(6, "upsert", "2000x008", T0 + 6 * DAY, "bad code", 8.0),
    ]
    return spark.createDataFrame(rows, DELTA_SCHEMA)


def _as_set(df):
    return sorted(
        (r.code, r.last_modified_t, r.source, r.product_name) for r in df.select("code", "last_modified_t", "source", "product_name").collect()
    )


def test_merge_rules(spark):
    got = {r.code: (r.source, r.product_name) for r in merge_catalog(_catalog(spark), _deltas(spark)).collect()}
    assert got["20000001"] == ("export", "newer a")
    assert got["20000001 "] == ("export", "code with a space")
    assert got["20000002"] == ("delta", "b edited")
    assert got["20000003"] == ("delta", "c back")
    assert got["20000004"] == ("export", "d from the future")
    assert "20000005" not in got
    assert got["20000007"] == ("delta", "very late")


def test_versions_are_valid_from_edit_to_edit(spark):
    # Made-up changes: a late edit between two export lines, a delete that a later edit undoes, and a repeat.
    changes = [
        (2, dt.datetime(2026, 7, 2), "upsert", "20000001", T0 - 70, "x", "late", *_vals(1.0)),
        (1, dt.datetime(2026, 7, 1), "delete", "20000002", T0 + 5, "x", None, *[None] * 8),
        (2, dt.datetime(2026, 7, 2), "upsert", "20000002", T0 + 9, "x", "b again", *_vals(2.0)),
        (2, dt.datetime(2026, 7, 2), "upsert", "20000002", T0 + 9, "x", "b again", *_vals(2.0)),
        (1, dt.datetime(2026, 7, 1), "delete", "20000003", T0 - 10, "x", None, *[None] * 8),
    ]
    got = version_history(_catalog(spark), spark.createDataFrame(changes, DELTA_SCHEMA)).where("code < '20000004'")
    rows = {(r["product_name"], r["valid_from"] - T0, r["valid_to"] and r["valid_to"] - T0) for r in got.collect()}
    assert got.where("code = '20000001 '").count() == 1
    assert rows - {("code with a space", -10, None)} == {
        ("old a", -100, -70), ("late", -70, -50), ("newer a", -50, None), ("b", -10, 5), ("b again", 9, None)
    }


@pytest.mark.parametrize("measure,near,far", [("squaredEuclidean", 1.0, 13.0), ("cosine", 0.0, 1 - 0.5**0.5)])
def test_fit_by_month(spark, measure, near, far):
    model = RunModel(1, ["a", "b"], [2.0, 1.0], {0: [1.0, 0.0], 1: [9.0, 0.0]}, measure, 2)
    july = T0 + 31 * DAY - 1
    rows = [(T0 - 1, 4.0, None), (T0, 6.0, 3.0), (july, float("inf"), 1.0), (july + 1, 0.0, float("nan"))]
    fit = fit_by_month(spark.createDataFrame(rows, "edited BIGINT, a DOUBLE, b DOUBLE"), model)
    got = {r["month"].month: tuple(r)[1:] for r in fit.collect()}
    assert got[6] == (1, 0, pytest.approx(near))
    assert got[7] == (2, 1, pytest.approx(far))
    assert got[8] == ((1, 0, 1.0) if measure != "cosine" else (1, 1, None))


def test_merge_is_order_free_and_idempotent(spark):
    cat, d = _catalog(spark), _deltas(spark)
    once = _as_set(merge_catalog(cat, d))
    reversed_twice = d.orderBy(F.col("batch_id").desc()).unionByName(d.filter(F.col("batch_id") == 3))
    assert _as_set(merge_catalog(cat, reversed_twice)) == once
    by_batch = None
    for b in range(1, 7):
        part = d.filter(F.col("batch_id") == b)
        by_batch = part if by_batch is None else by_batch.unionByName(part)
    assert _as_set(merge_catalog(cat, by_batch)) == once


def _stage(spark, d, folder, batches):
    for b in batches:
        d.filter(F.col("batch_id") == b).coalesce(1).write.parquet(os.path.join(folder, f"arrival={b}"))


def _stream(spark, folder, per_trigger=1):
    return sd.deltas_stream(spark, folder, DELTA_SCHEMA, per_trigger)


@pytest.mark.parametrize("compact_every", [2, 32])
def test_stream_upsert_survives_a_restart(spark, tmp_path, compact_every):
    cat, d = _catalog(spark), _deltas(spark)
    feed, state, ckpt = (str(tmp_path / n) for n in ("feed", "state", "ckpt"))
    _stage(spark, d, feed, [1, 2, 3])
    sd.stream_delta_upsert(_stream(spark, feed), cat, state, ckpt, compact_every)
    _stage(spark, d, feed, [4, 5, 6])
    final = sd.stream_delta_upsert(_stream(spark, feed), cat, state, ckpt, compact_every)
    assert _as_set(final) == _as_set(merge_catalog(cat, d))
    again = sd.stream_delta_upsert(_stream(spark, feed), cat, state, ckpt, compact_every)
    assert _as_set(again) == _as_set(final)
    if compact_every == 2:
        versions, data = (os.listdir(os.path.join(state, "base", n)) for n in ("versions", "data"))
        assert len([n for n in versions if n.isdigit()]) == 3 and len(data) == 2  # a replaced base stays for its readers
    sd.compact_streamed_catalog(cat, state, 5)
    assert _as_set(sd.read_streamed_catalog(cat, state)) == _as_set(final)


MODEL = RunModel(
    run_id=9,
    features=["energy_kcal_100g", "sugars_100g", "energy_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g"],
    scales=[10.0, 5.0, 40.0, 1.0, 0.5, 3.0],
    centres={0: [0.5, 0.5, 0.5, 0.5, 0.5, 0.5], 1: [3.0, 3.0, 3.0, 3.0, 3.0, 3.0]},
    measure="squaredEuclidean",
    k=2,
)


def test_stream_labels_are_written_once(spark, tmp_path):
    d = _deltas(spark)
    feed, out, ckpt = (str(tmp_path / n) for n in ("feed", "out", "ckpt"))
    _stage(spark, d, feed, [1, 2, 3])
    sd.stream_assign_segments(_stream(spark, feed), MODEL, out, ckpt)
    _stage(spark, d, feed, [4, 5, 6])
    sd.stream_assign_segments(_stream(spark, feed), MODEL, out, ckpt)
    got = sorted(tuple(r) for r in sd.stream_assign_segments(_stream(spark, feed), MODEL, out, ckpt).collect())
    expected = sd.label_messages(MODEL, d.filter(F.col("op") == "upsert").distinct())
    exp = sorted(tuple(r) for r in expected.select("batch_id", "code", "last_modified_t", "prediction").collect())
    assert got == exp
    assert [r for r in got if r[1] == "20000006"][0][3] is None


def _brute_counts(rows, lateness=2 * DAY):
    msgs = sorted({r for r in rows if r[2] == "upsert"}, key=lambda r: r[0])
    kept, seen = [], None
    for b in sorted({m[0] for m in msgs}):
        batch = [m for m in msgs if m[0] == b]
        kept += [m for m in batch if seen is None or m[4] >= seen - lateness]
        top = max(m[4] for m in batch)
        seen = top if seen is None else max(seen, top)
    return kept


@pytest.mark.parametrize("per_trigger", [1, 4])
def test_stream_counts_drop_late_messages(spark, tmp_path, per_trigger):
    d = _deltas(spark)
    feed, out, ckpt = (str(tmp_path / n) for n in ("feed", "out", "ckpt"))
    _stage(spark, d, feed, [1, 2, 3])
    sd.stream_segment_counts(_stream(spark, feed, per_trigger), MODEL, out, ckpt)
    _stage(spark, d, feed, [4, 5, 6])
    got = sd.stream_segment_counts(_stream(spark, feed, per_trigger), MODEL, out, ckpt)
    kept = _brute_counts([tuple(r) for r in d.collect()])
    kept_codes = sorted((m[3], m[4]) for m in kept)
    assert ("20000007", T0 - 9 * DAY) not in kept_codes
    assert sum(r.changes for r in got.collect()) == len(kept)
    days = sorted({dt.datetime.fromtimestamp(m[4], dt.timezone.utc).date() for m in kept})
    assert sorted({r.day for r in got.collect()}) == days


def test_stream_validation_quarantines_bad_messages(spark, tmp_path):
    cat, d = _catalog(spark), _deltas(spark)
    feed, out, state, ckpt = (str(tmp_path / n) for n in ("feed", "out", "state", "ckpt"))
    _stage(spark, d, feed, [1, 2, 3, 4, 5, 6])
    quarantined, current = sd.stream_validate_deltas(_stream(spark, feed, 2), cat, out, state, ckpt)
    reasons = sorted((r.code, r.reason) for r in quarantined.collect())
    assert reasons == [("20000006", "infinite_feature"), ("2000x008", "bad_code")]
    valid = d.filter(~F.col("code").isin("20000006", "2000x008"))
    assert _as_set(current) == _as_set(merge_catalog(cat, valid))


def test_a_batch_in_two_files_counts_each_message_once(spark, tmp_path):
    """Every file arrives twice, in triggers of their own: all messages are repeats the second time."""
    cat, d = _catalog(spark), _deltas(spark).filter("batch_id >= 4")
    feed = str(tmp_path / "feed")
    for b in (4, 5, 6):
        for copy in "ab":
            d.filter(F.col("batch_id") == b).coalesce(1).write.parquet(f"{feed}/arrival={b}{copy}")
    upserts = d.filter(F.col("op") == "upsert").distinct()
    labelled = sd.stream_assign_segments(
        _stream(spark, feed), MODEL, str(tmp_path / "labels"), str(tmp_path / "c1")
    )
    assert labelled.count() == upserts.count()
    counts = sd.stream_segment_counts(
        _stream(spark, feed), MODEL, str(tmp_path / "counts"), str(tmp_path / "c2")
    )
    assert sum(r.changes for r in counts.collect()) == len(_brute_counts([tuple(r) for r in d.collect()]))
    quarantined, _ = sd.stream_validate_deltas(
        _stream(spark, feed), cat, str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "c3")
    )
    assert quarantined.count() == 2


@pytest.mark.parametrize("measure", ["squaredEuclidean", "cosine"])
def test_labels_of_odd_values_share_their_distances(spark, measure):
    inf, nan, cosine = float("inf"), float("nan"), measure == "cosine"
    model = RunModel(1, ["a", "b"], [1.0, 2.0], {0: [1.0, 0.0], 1: [0.0, 1.0], 4: [9.0, 9.0]}, measure, 3)
    rows = {
        (2.0, None): 0,
        (nan, 2.0): 1,
        (8.0, 17.0): 4,
        (None, nan): None if cosine else 0,
        (inf, 1.0): None,
        (None, -inf): None,
        (-inf, inf): None,
        (inf, nan): None,
    }
    labelled = sd.label_messages(model, spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i INT, a DOUBLE, b DOUBLE"))
    assert [r.prediction for r in sorted(labelled.collect())] == list(rows.values())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = spark._jvm.PythonSQLUtils.explainString(labelled.select("i", "prediction")._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "subExpr" in code
