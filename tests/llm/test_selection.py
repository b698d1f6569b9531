"""Filter audits, voting rules and target sampling against plain versions of what they compute.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foodseg.llm import filter_audit, quality_votes, target_sampling, text

SCHEMA = "doc_id BIGINT, text STRING, source STRING, mask INT, n_words INT, buckets STRING, part STRING"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def corpus() -> list[tuple]:
    """Texts that fail filters and rules in many ways, and odd rows; the further columns clash with names used inside."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéfgh", k=rng.randint(1, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=12))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 150))) for _ in range(40)]
    texts += [t.upper() for t in texts[:4]] + [f"{t} & {t}" for t in texts[4:8]] + texts[8:14]
    texts += [f"{passage}\n{t}\n{passage}\n \n{passage}" for t in texts[14:18]]
    texts += [None, "", " \n\t ", "ß", "a " * 300, "b" * 3000, "x1" * 90 + " y " + "x1" * 90, "#" * 80 + " |\n|"]
    rows = [(i, t, rng.choice(["x", "x", "y", None, ""]), 1, 2, "b", "p") for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (None, texts[8], "x", None, None, None, None), (None, None, "y", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5).cache()


def test_filters_in_every_order(spark, docs):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(40)] + [(41, None, 1), (42, 1, None), (9, 1, 0), (None, 1, 1)]
    table = spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(docs, table).collect()}

    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    parts: dict[str, list] = {}
    for doc_id, whole, source, *_ in corpus():
        whole = whole or ""
        words = WORDS.findall(whole)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", whole)) > 5 * len(whole),
            "D": bool(re.search(r"[#$%&*|]", whole)),
            "E": doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == whole for r in corpus()),
        }
        parts.setdefault(source or "", []).append((doc_id, failed))
    orders = ["".join(p) for p in permutations("ABCDE")]
    want = {}
    for part, rows in parts.items():
        removed_by: Counter = Counter()
        for order in orders:
            left = rows
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if failed[f]]
                left = [r for r in left if not r[1][f]]
                removed_by[f] += len(gone)
                earlier = sum(failed[f] for _, failed in rows) - len(gone)
                only = sum(failed[f] and sum(failed.values()) == 1 for _, failed in rows)
                lost = (sum(i in good for i in gone), sum(i in toxic for i in gone))
                want[part, order, step] = (len(left), len(gone), earlier, only, *lost)
        for (p, order, step), row in want.items():
            if p == part:
                want[p, order, step] = (*row, removed_by[order[step - 1]])
    assert got == want


def test_figures_and_verdicts(docs):
    by_id = {r[0]: r[1] or "" for r in corpus() if r[0] is not None}
    rows = quality_votes.judge(docs).collect()
    assert len(rows) == len(corpus())
    for row in rows:
        if row["doc_id"] is None:
            continue
        whole = by_id[row["doc_id"]]
        words = WORDS.findall(whole)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in whole.split("\n") if WORDS.search(x)]
        signs = len(re.findall(r"[#*$%&|<>]", whole))
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_votes_tell_good_text_from_bad_without_labels(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        if i % 10 == 0:
            words = [w + rng.choice(["###", "&&&"]) for w in words]
        elif i % 10 == 1:
            words = [w.upper() + "!!" for w in words]
        elif i % 10 == 2:  # breaks one rule, but isn't bad for that
            words = [w * 3 for w in words]
        rows.append((i, " ".join(words)))
    judged = quality_votes.judge(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert {r["doc_id"] for r in judged.where("NOT kept").collect()} == {i for i in range(600) if i % 10 < 2}


def crc_buckets(whole: str | None) -> tuple[list[int], int]:
    words = RUNS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), whole or ""))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)


def test_documents_like_the_target_are_drawn(spark, docs, monkeypatch):
    monkeypatch.setattr(target_sampling, "SLICE_BYTES", 500)  # several dictionaries for a text
    target = [corpus()[3][1], "ß", None, corpus()[20][1]]
    corpus_counts = Counter(b for r in corpus() for b in crc_buckets(r[1])[0])
    target_counts = Counter(b for t in target for b in crc_buckets(t)[0])
    s, t = sum(corpus_counts.values()), sum(target_counts.values())
    want = []
    for doc_id, whole, *_ in corpus():
        buckets, n_words = crc_buckets(whole)
        weight = sum(
            math.floor(1000 * math.log((target_counts[b] + 1) * (s + 10_000) / ((corpus_counts[b] + 1) * (t + 10_000))))
            for b in buckets
        )
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((doc_id, len(buckets), weight, score, n_words))
    best = sorted((r for r in want if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = dict(enumerate(best[: 30 * len(best) // 100], 1))
    got = target_sampling.draw(docs, spark.createDataFrame([(x,) for x in target], "text STRING"), percent=30).collect()
    assert sorted((tuple(r)[:4] for r in got), key=str) == sorted((r[:4] for r in want), key=str)
    assert {r["rank"]: tuple(r)[:4] for r in got if r["rank"] is not None} == {i: r[:4] for i, r in ranks.items()}


def test_a_very_long_text():
    """Blocks of a text give the figures of the whole."""
    whole = " ".join(f"w{i % 1000}" for i in range(700_000)) + " " + "z" * 100_000 + " A B"
    figures = quality_votes.figures(pa.array([whole, "a b"])).to_pylist()
    assert (figures[0]["n_words"], figures[1]["n_words"], figures[0]["n_repeat_words"]) == (700_003, 2, 700_000)
    buckets, first = target_sampling.features(pa.array([whole, "a b"]))
    assert first.tolist() == [0, 700_003, 700_005]
    last = [zlib.crc32(x) % 10_000 for x in (b"b", b"a b", b"z" * 100_000 + b" a b")]
    assert buckets[700_002].tolist() == last
    assert buckets[700_004].tolist() == [*last[:2], 10_000]


def test_word_hashes_depend_on_the_word_alone():
    data = text.text_bytes(pa.array(["ab" * 40_000 + " x ab x " + "ab" * 40_000]))[0]
    starts, ends, _ = text.words(data, text.text_bytes(pa.array([data.tobytes()]))[1], text.WHITE_SPACE)
    hashes = text.word_hashes(data, starts, ends).tolist()
    assert hashes[0] == hashes[4] and hashes[1] == hashes[3] and len(set(hashes)) == 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    results = [filter_audit.audit(none, labels), quality_votes.judge(none), target_sampling.draw(none, none)]
    assert [df.count() for df in results] == [0, 0, 0]


def test_without_labels_nothing_good_is_lost(spark, docs):
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    lost = filter_audit.audit(docs, labels, part=F.lit("all")).agg(F.sum("good_lost"), F.sum("toxic_lost"), F.count("*"))
    assert tuple(lost.first()) == (0, 0, 600)
