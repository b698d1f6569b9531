"""Segments over time, barcode spellings and segmentation without extreme lines."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, odd_dir
from foodseg.operators.runs import RunModel
from foodseg.plans import feed, model
from foodseg.sources import tables

JOBS = [
    (feed.segment_daily_balance, feed.SEGMENT_DAILY_BALANCE_SQL),
    (feed.unite_barcode_spellings, feed.UNITE_BARCODE_SPELLINGS_SQL),
]


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, sf001, job, sql, odd):
    folder = odd_dir() if odd else sf001
    if folder is None:
        pytest.skip("no odd copy of the tables")
    assert_same_rows(job(spark, folder), sql, folder)


NUTRIENTS = ", ".join(f"{c} DOUBLE" for c in tables.NUTRIENTS)
LINES = f"line_no BIGINT, code STRING, last_modified_t BIGINT, product_name STRING, {NUTRIENTS}"
MESSAGES = f"batch_id INT, exported_at TIMESTAMP, op STRING, code STRING, last_modified_t BIGINT, editor STRING, product_name STRING, {NUTRIENTS}"
MODEL = RunModel(1, ["sugars_100g"], [1.0], {0: [0.0], 1: [10.0]}, "squaredEuclidean", 2)


def _values(sugars):
    return [sugars if c == "sugars_100g" else None for c in tables.NUTRIENTS]


def _message(batch, code, time, sugars, op="upsert", name="x"):
    return (batch, None, op, code, time, None, name, *_values(sugars))


def test_daily_balance_of_odd_rows(spark):
    lines = [
        (1, "a", 5, "x", *_values(1.0)),
        (2, "a", 5, "x", *_values(9.0)),  # the same time: the later line wins
        (3, "b", 5, None, *_values(None)),
        (4, None, 5, "x", *_values(9.0)),
        (5, None, 4, "x", *_values(1.0)),
        (6, "c", 9, "x", *_values(float("inf"))),
        (6, "c", 9, "x", *_values(float("inf"))),
    ]
    messages = [
        _message(1, "a", 5, 9.0, name="x"),  # equal but for their values: the last name wins
        _message(1, "a", 5, 1.0, name="y"),
        _message(1, "b", 4, 9.0),  # older than the line
        _message(1, "new", 1, None),
        _message(1, "new", 1, None),
        _message(2, None, 6, None, op="delete"),
        _message(2, "a", 5, 9.0),
        _message(3, "a", 4, 1.0),
        _message(3, None, 5, 1.0),  # older than the delete
        _message(3, "c", 9, 1.0),
    ]
    got = feed.daily_balance(spark.createDataFrame(lines, LINES), spark.createDataFrame(messages, MESSAGES), MODEL)
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 0, 1, 1, 1, 0, 0, 3),
        (1, 1, 2, 0, 0, 1, 0, 1),
        (1, None, 1, 0, 0, 0, 0, 1),
        (2, 0, 3, 0, 0, 1, 0, 2),
        (2, 1, 1, 0, 1, 0, 1, 1),
        (2, None, 1, 0, 0, 0, 0, 1),
        (3, 0, 2, 0, 1, 0, 0, 3),
        (3, 1, 1, 0, 0, 0, 0, 1),
        (3, None, 1, 0, 0, 1, 0, 0),
    ]
    none = feed.daily_balance(spark.createDataFrame([], LINES), spark.createDataFrame(messages[3:4], MESSAGES), MODEL)
    assert sorted(map(tuple, none.collect()), key=str) == [(1, 0, 0, 1, 0, 0, 0, 1), (1, 1, 0, 0, 0, 0, 0, 0), (1, None, 0, 0, 0, 0, 0, 0)]


def test_lines_are_sent_once_and_without_names(spark, sf001):
    lines, messages = tables.food_products(spark, sf001), tables.product_deltas(spark, sf001)
    winners = feed.winners_by_batch(lines, messages, MODEL)
    in_time = Window.partitionBy("code").orderBy("batch")
    plan = winners.select(F.lag("w").over(in_time))._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sorted("product_name" in columns for columns in scans) == [False, True]
    assert plan.count("Exchange hashpartitioning") == 3  # one for the lines, two for the messages


def test_standard_barcodes(spark):
    forms = {
        "12345678": "12345678",
        "0000012345678": "12345678",
        "123": "00000123",
        "123456789": "0000123456789",
        " 4006381333931\t": "4006381333931",
        "  0123456789012": "0123456789012",
        "00012345678901234": "12345678901234",
        " ab 1 ": "ab 1",
        "000": "00000000",
        " ": "",
    }
    for again in (forms, {form: form for form in forms.values()}):
        rows = spark.createDataFrame([(c,) for c in again], "code STRING")
        assert dict(rows.select("code", feed.standard_barcode()).collect()) == again
