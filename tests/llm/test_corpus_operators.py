"""Each corpus operator against a plain version of what it computes.

All texts, passwords and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from foodseg.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    passages,
    resample,
    secrets,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
    toxicity,
)
from foodseg.llm.components import components
from foodseg.llm.rows import join_uneven
from foodseg.llm.text import text_bytes
from foodseg.llm.tokens import TextEncoder, tokenizer_file
from foodseg.session import new_work_dir

SCHEMA = "doc_id BIGINT, text STRING, score STRING, places INT, digest STRING"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    """Texts with repeats and near repeats, and odd rows; the further columns clash with names used inside."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(80)]
    passage = " ".join(rng.choice(words) for _ in range(45))
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 120))) for _ in range(30)]
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(6)] + [passage, passage.upper(), passage + " x"]
    texts += [None, "", "  \t ", "ß", "a " * 300, "b" * 3000, texts[4], texts[4]]
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, passage, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5).cache()


def in_order() -> list[tuple]:
    """(doc_id, text) in the order that decides which passage is the earlier one; a repeated row once."""
    return sorted({(r[0], r[1]) for r in corpus()}, key=lambda r: (r[0] is not None, r[0]))


def covered(parts, n: int, seen: set) -> list[bool]:
    gone = [False] * len(parts)
    for i in range(len(parts) - n + 1):
        if (key := tuple(parts[i : i + n])) in seen:
            gone[i : i + n] = [True] * n
        seen.add(key)
    return gone


@pytest.mark.parametrize(("n", "crowd"), [(20, None), (20, 2), (41, None)])
def test_repeated_words_are_removed(docs, monkeypatch, n, crowd):
    lengths = []

    def find_segments(docs, symbols, window, gram, *more):
        lengths.append(gram)
        return passages.find_segments(docs, symbols, window, gram, *more)

    monkeypatch.setattr(substring_dedup, "find_segments", find_segments)
    seen, want = set(), {}
    for doc_id, text in in_order():
        parts = WORDS.findall(text or "")
        gone = covered(parts, n, seen)
        want[doc_id] = (len(parts), sum(gone), " ".join(p for p, g in zip(parts, gone) if not g))
    got = substring_dedup.remove_repeats(docs, n, crowd).collect()
    assert len(got) == len(corpus())
    assert all(want[r["doc_id"]] == tuple(r)[1:] for r in got)
    levels = {20: [10, 20], 41: [10, 20, 40, 41]}[n]
    assert lengths == levels or crowd and lengths == levels[:1]  # crowded anchors leave nothing to look at again


@pytest.mark.parametrize("crowd", [None, 2])
def test_repeated_bytes_are_removed(docs, crowd):
    seen, want = set(), {}
    for doc_id, text in in_order():
        data = (text or "").encode()
        gone = covered(data, 100, seen)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone)))
        want[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    got = suffix_dedup.remove_repeats(docs, crowd=crowd).collect()
    assert len(got) == len(corpus())
    assert all(want[r["doc_id"]] == (*tuple(r)[1:4], bytes(r["kept"])) for r in got)


def test_long_strings_are_removed(spark):
    """With long windows, an anchor can have more of them than one place holds."""
    rng = random.Random(7)
    passage, *around = ("".join(rng.choices("abcdefgh ", k=n)) for n in (900, 500, 500, 500))
    texts = [(i, a[:250] + passage + a[250:]) for i, a in enumerate(around)]
    seen, want = set(), {}
    for i, text in texts:
        gone = covered(text, 400, seen)
        want[i] = "".join(c for c, g in zip(text, gone) if not g).encode()
    got = suffix_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), min_bytes=400)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got.collect()} == want


def test_a_passage_in_many_surroundings_is_dealt_out(spark):
    """No key of the shuffle has a row for each document that shares the passage."""
    rng = random.Random(5)
    passage, *around = ("".join(rng.choices("abcdefgh ", k=120)) for _ in range(3001))
    texts = [(i, a[:60] + passage + a[60:]) for i, a in enumerate(around)]
    docs = passages.keyed(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"))
    rows = passages.find_segments(docs, suffix_dedup.byte_symbols, 100, 32)
    assert rows.groupBy("k").count().agg(F.max("count")).first()[0] < 300


def test_buckets_are_equal_exactly_for_equal_strings():
    data = np.frombuffer(b"abracadabra" * 9 + b"abrac", np.uint8)
    for depth in (3, 8, 20, 37):
        bucket = suffix_dedup.suffix_buckets(data, depth)
        strings = [data.tobytes()[i : i + depth] for i in range(len(data) - depth + 1)]
        assert [strings.index(s) for s in strings] == [bucket.tolist().index(b) for b in bucket[: len(strings)]]
        assert sorted(range(len(strings)), key=lambda i: (strings[i], i)) == sorted(
            range(len(strings)), key=lambda i: (bucket[i], i)
        )


def test_groups_are_kept_whole():
    k = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    batches = [pa.RecordBatch.from_pydict({"k": pa.array(k[i : i + 2], pa.int64())}) for i in range(0, len(k), 2)]
    parts = [t["k"].to_pylist() for t in suffix_dedup.whole_groups(batches, 20)]
    assert parts == [[1, 1, 2, 2, 2, 2, 2], [3, 4, 4], [5]]


def test_near_copies_are_grouped_as_by_comparing_all(docs):
    rows = corpus()
    prints = [int(x) for x in simhash.fingerprints(pa.array([r[1] for r in rows], pa.string()))]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    want = sorted(((r[0], least[g]) for r, g in zip(rows, group)), key=str)
    got = sorted(((r["doc_id"], r["component_id"]) for r in simhash.near_copies(docs).collect()), key=str)
    assert got == want


def test_masks_miss_no_pair_and_large_groups_are_split():
    rng = random.Random(1)
    base = rng.getrandbits(64)
    prints = list({base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(400)})
    values = np.array(prints, np.uint64)
    got = {
        (min(x, y), max(x, y))
        for a, b in simhash.close_pairs(np.zeros(len(values), int), values, 3)
        for x, y in zip(a.tolist(), b.tolist())
    }
    n = range(len(prints))
    assert got == {(i, j) for i in n for j in n if i < j and (prints[i] ^ prints[j]).bit_count() <= 3}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90)], "a BIGINT, b BIGINT")
    got = {tuple(r) for r in components(edges).collect()}
    assert got == {(i, 0) for i in range(41)} | {(80, 80), (90, 80)}


def test_exact_copies(docs):
    groups: dict[str, list] = {}
    for row in corpus():
        groups.setdefault(re.sub("[A-Z]+", lambda m: m[0].lower(), row[1] or ""), []).append(row[0])
    want = sorted(
        ((i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids), key=str
    )
    for support in (0.2, 1e-4):  # with hardly any, and with all texts on the frequent side
        got = exact_dedup.find_copies(docs, support).select("doc_id", "keep_id", "group_size").collect()
        assert sorted(map(tuple, got), key=str) == want
    assert {r["text"] for r in exact_dedup.drop_copies(docs).collect() if r["doc_id"] == 38} == {corpus()[38][1]}


def test_toxic_text_is_learned_from_few_confirmed_examples(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdef") for _ in range(4)) for _ in range(200)]
    rows = []
    for i in range(1500):
        toxic = i % 8 == 0
        text = " ".join(rng.choices(words, k=30) + ["vile", "nasty"] * toxic)
        rows.append((i, text, int(toxic) if i % 3 else None))
    table = spark.createDataFrame([*rows, (9999, None, None), (None, "", None)], "doc_id BIGINT, text STRING, toxic INT")
    scored = table.withColumn("score", toxicity.toxic_score(table, toxicity.learn(table, table)))
    wrong = scored.where("doc_id < 1500 AND (score >= 0.5) != (doc_id % 8 = 0)")
    assert wrong.count() == 0
    assert scored.where("score BETWEEN 0 AND 1").count() == len(rows) + 2
    assert toxicity.drop_toxic(table, table.limit(0)).count() == len(rows) + 2


def test_benchmark_passages(spark, docs):
    texts = [r[1] for r in corpus()]
    items = [(1, texts[3]), (2, texts[36]), (3, "ß"), (4, None), (5, " "), (6, texts[36].upper()), (7, texts[7])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    parts = {i: word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for i, t in items}
    got = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id BIGINT, text STRING"), block_words=50)
    by_id = {r[0]: r[1] for r in corpus()}
    for row in got.collect():
        own = word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), by_id[row["doc_id"]] or ""))
        hit, found = set(), set()
        for item, p in parts.items():
            n = min(13, len(p))
            windows = {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if p else set()
            for i in range(len(own) - n + 1) if n else ():
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item)
        assert (row["n_words"], row["n_hit"], set(row["items"])) == (len(own), len(hit), found)
        assert {w for s in row["spans"] for w in range(s["start"], s["end"])} == hit
        if row["doc_id"] == 36:
            assert row["longest"] == 45


def test_token_files_give_back_all_ids_in_order(spark, docs):
    encoder = TextEncoder(tokenizer_file())
    manifest = token_files.write_token_files(docs, new_work_dir(spark, "tokens"), block_ids=100)
    got = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in corpus()), key=lambda i: (i is not None, i))
    texts, start = {r[0]: r[1] for r in corpus()}, 0
    for row in got:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["start"] == start
        assert ids == [*encoder.tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        start += len(ids)


@pytest.mark.parametrize("leaf", [3, 7, 1000])
def test_encoding_is_the_librarys(leaf):
    encoder, rng = TextEncoder(tokenizer_file(), leaf), random.Random(leaf)
    texts = ["", " ", "Don't <|endoftext|>STOP\x85x, ½ ≠a", "É́ ΑΣ İ", "a" * 200, "=" * 99, "x.y,z!" * 30]
    for letters in ("ab", "thean", "éèàß", "a'sd1.,-", "日本語a"):
        texts += ["".join(rng.choices(letters, k=rng.randint(1, 150))) for _ in range(20)]
    ids, starts = encoder.encode(*text_bytes(pa.array(texts)))
    for text, a, b in zip(texts, starts, starts[1:]):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[a:b].tolist() == want
        assert encoder.decode(ids[a:b]) == encoder.tokenizer.decode(want, skip_special_tokens=False)


def test_encode_and_decode_every_row(docs):
    got = bpe.digests(bpe.encode_and_decode(docs))
    assert got.count() == len(corpus())
    empty = hashlib.sha256(b"").hexdigest()
    assert {tuple(r) for r in got.where("n_tokens = 0").collect()} == {(i, 0, empty, empty) for i in (39, 40, 41)}


def test_secrets(spark):
    texts = [
        "é PassWord = 'abcdef12' token:x secret=12345 api_key: \"k/e+y=123\"",
        "AKIA" + "B7" * 8 + " AKIASHORT " + "0123456789abcdef" * 2 + "G",
        "😀passwd=" + "a1" * 15 + " " + "f" * 24,
        "pass word or token",
        "",
        None,
    ]
    plain = {
        "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[1])], "doc_id INT, text STRING")
    for row in secrets.find_secrets(rows).collect():
        text = texts[1 if row["doc_id"] is None else row["doc_id"]] or ""
        for kind, (pattern, group, least) in plain.items():
            want = [m.span() for m in re.finditer(pattern, text) if len(m[group]) >= least]
            assert [tuple(s) for s in row[kind]] == want


def test_trigram_queries():
    assert secrets.trigram_query("abcd|xyz") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert secrets.trigram_query("[a-z]+ab") == [] and secrets.trigram_query("(abc)?d*") == []


def test_selected_text_resembles_the_target(spark):
    rng = random.Random(4)
    good, bad = (["".join(rng.choice(s) for _ in range(5)) for _ in range(300)] for s in ("abcde", "vwxyz"))
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=60))) for i in range(600)]
    table = spark.createDataFrame([*rows, (None, None), (601, "")], "doc_id BIGINT, text STRING")
    got = resample.resample(table, table.where("doc_id % 2 = 1 AND doc_id < 200")).cache()
    assert got.count() == len(rows) + 2 and got.where("selected").count() == round(0.5 * (len(rows) + 2))
    assert got.where("selected AND doc_id < 600 AND doc_id % 2 = 0").count() == 0


def test_log_weights_are_those_of_plain_counts(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["ab", "cd", "ef", "gh!"], k=rng.randint(0, 9))) for _ in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    size, counts = resample.n_buckets(40), []
    for group in (texts, texts[:10]):
        found = np.bincount(resample.ngrams(pa.array(group), size)[0], minlength=size) + 1
        counts.append(np.log(found / found.sum()))
    got = {r["doc_id"]: r["log_weight"] for r in resample.resample(table, table.where("doc_id < 10")).collect()}
    for i, text in enumerate(texts):
        own = resample.ngrams(pa.array([text]), size)[0]
        assert got[i] == pytest.approx(50 * (counts[1] - counts[0])[own].mean() if len(own) else 0)
    assert resample.n_buckets(4 * 10**6) == 2 * resample.n_buckets(10**6) > resample.n_buckets(10) == 1 << 14


def test_filters_judge_rows_not_ids(spark):
    """Rows without ``doc_id``, or with one that other rows have too, stay or go by their own text."""
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[1]), (1, texts[2]), (2, texts[2]), (2, texts[3])]
    rows += [(3, texts[4]), (3, texts[4]), (None, ""), (None, None)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id BIGINT, text STRING, _n STRING, kept STRING")

    def left(found):
        assert found.columns == table.columns
        return sorted(((r["doc_id"], r["text"] or "") for r in found.collect()), key=str)

    once = [(None, texts[0]), (1, texts[1]), (2, texts[3]), (3, texts[4]), (None, "")]
    assert left(exact_dedup.drop_copies(table)) == sorted([*once, (2, texts[2])], key=str)
    assert left(simhash.keep_one(table)) == sorted([*once, (1, texts[2])], key=str)
    items = spark.createDataFrame([(7, texts[1]), (8, texts[3])], "item_id BIGINT, text STRING")
    clean = [(i, t or "") for i, t in rows if t not in (texts[1], texts[3])]
    assert left(decontaminate.drop_contaminated(table, items)) == sorted(clean, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    results = [
        substring_dedup.remove_repeats(none),
        suffix_dedup.remove_repeats(none),
        simhash.keep_one(none),
        exact_dedup.drop_copies(none),
        toxicity.drop_toxic(none, none.withColumn("toxic", F.lit(1))),
        decontaminate.drop_contaminated(none, items),
        token_files.read_token_files(token_files.write_token_files(none, new_work_dir(spark, "tokens"))),
        secrets.find_secrets(none),
        resample.resample(none, none),
        bpe.encode_and_decode(none),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_a_passage_of_thousands_of_items_in_many_documents(spark):
    words = [f"w{i}" for i in range(14)]
    items = spark.createDataFrame([(i, f"i{i} " + " ".join(words)) for i in range(3000)], "item_id BIGINT, text STRING")
    rows = spark.createDataFrame([(i, " ".join(words) + f" d{i}") for i in range(300)], "doc_id BIGINT, text STRING")
    got = decontaminate.find_passages(rows, items).selectExpr("n_hit", "size(items) n", "longest").distinct().collect()
    assert [tuple(r) for r in got] == [(14, 3000, 14)]


def test_hot_groups_are_joined_without_a_hot_task(spark):
    rows = spark.createDataFrame([(i, 0 if i % 2 else i) for i in range(4000)], "id INT, k INT").cache()
    facts = rows.groupBy("k").agg(F.count("*").alias("n")).cache()
    found = join_uneven(rows, facts, "k", "n")
    want = [(k, i, 2001 if k == 0 else 1) for i, k in map(tuple, rows.collect())]
    assert sorted(map(tuple, found.select("k", "id", "n").collect())) == sorted(want)


def test_fingerprints_are_those_of_plain_simhash(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    for text, got in zip((r[1] for r in corpus()), simhash.fingerprints(pa.array([r[1] for r in corpus()], pa.string())).tolist()):
        words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert got == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_columns_may_have_any_name(spark):
    rows = [(1, "a b c d", 1, 2), (2, "a b c d", 3, 4), (3, "x", 5, 6)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, _id INT, _digest INT")
    for left in (exact_dedup.drop_copies(table), simhash.keep_one(table)):
        assert left.columns == table.columns and left.count() == 2
