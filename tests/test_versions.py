"""Tables and logs with one winner per step, and what is built on them: catalog bases, lookups, label snapshots."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from foodseg.plans import deltas, model, segmentation
from foodseg.session import remove_written
from foodseg.sources import tables


def test_only_what_this_process_wrote_is_removed(spark, tmp_path):
    assert not remove_written(spark, str(tmp_path)) and tmp_path.exists()


def batches(spark, folder):
    changes = tables.product_deltas(spark, folder)
    return [changes.where(F.col("batch_id").between(a, b)) for a, b in ((61, 90), (1, 30), (31, 60))]


def rows(df):
    return Counter(str(tuple(r)) for r in df.collect())  # as text, since NaN isn't equal to itself


def test_new_products_are_labelled_by_the_published_run(spark, sf001):
    found = segmentation.publish_run_with_model(spark, sf001).collect()
    lines, changes = tables.food_products(spark, sf001), tables.product_deltas(spark, sf001)
    finite = " AND ".join(f"coalesce(abs({c}) < double('Infinity') OR isnan({c}), true)" for c in tables.FEATURES)
    new = deltas.catalog_compaction(spark, sf001).where(f"NOT deleted AND {finite}").join(lines, "code", "left_anti")
    assert sum(r["new_products"] for r in found) == new.count() > 0 and changes.count() > 0
    assert sum(r["lines"] for r in found) == lines.where(finite).count()
    assert [r["centre"] for r in found] == sorted(r["centre"] for r in found) and len({str(r["scales"]) for r in found}) == 1


def test_votes_of_several_seeds(spark, sf001):
    found = model.segment_confidence(spark, sf001, seeds=(1, 2, 3)).collect()
    assert len(found) == len({r["line_no"] for r in found}) > 0
    for r in found:
        counts = Counter(r["labels"])
        best = min(counts, key=lambda label: (-counts[label], label))
        assert (r["prediction"], r["votes"]) == (best, counts[best]) and len(r["labels"]) == 3
    assert all({r["labels"][i] for r in found} == {0, 1, 2} for i in range(3))


def test_votes_follow_the_nearest_centres_of_each_seed(spark, sf001, monkeypatch):
    seen, fit = [], model.km.fit_seeds

    def watched(z, cols, k, seeds):
        seen.append((z, fit(z, cols, k, seeds)))
        return seen[0][1]

    monkeypatch.setattr(model.km, "fit_seeds", watched)
    voted = model.segment_confidence(spark, sf001)
    # The labels come from array work in tasks, not from an expression that repeats every distance for every vote.
    assert "array_position" not in voted._jdf.queryExecution().optimizedPlan().toString()
    (z, fits), = seen
    cols = [F.col(c) for c in model.ZCOLS]
    for i, found in enumerate(fits):
        alone = z.select("line_no", model.km.assign(cols, found.centres).alias("label"))
        assert voted.join(alone, "line_no").where(F.col("labels")[i] != F.col("label")).count() == 0
