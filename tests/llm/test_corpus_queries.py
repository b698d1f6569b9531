"""The corpus queries on whole tables, with all checksums, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from foodseg.llm import bpe, decontaminate, exact_dedup, secrets, simhash, substring_dedup, suffix_dedup, token_files, toxicity
from foodseg.llm.tokens import tokenizer_file

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(sf001) -> dict[int, str | None]:
    return dict(duckdb.sql(f"SELECT doc_id, text FROM '{sf001}/documents.parquet' ORDER BY doc_id").fetchall())


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    found = Tokenizer.from_str(tokenizer_file())
    found.no_truncation()
    found.no_padding()
    return found


def rows(df, *columns: str) -> dict[int, tuple]:
    found = df.select("doc_id", *columns).collect()
    assert len(found) == len({r[0] for r in found})
    return {r[0]: tuple(r)[1:] for r in found}


def without_repeats(texts, split, n: int):
    """Of each text, its parts and which of them lie in a run of ``n`` that starts earlier."""
    seen = set()
    for doc_id, text in texts.items():
        parts = split(text or "")
        gone = np.zeros(len(parts), bool)
        for i in range(len(parts) - n + 1):
            if (key := hash(tuple(parts[i : i + n]))) in seen:
                gone[i : i + n] = True
            seen.add(key)
        yield doc_id, parts, gone


def test_repeated_words(spark, sf001, texts):
    want = {}
    for doc_id, words, gone in without_repeats(texts, SPLIT.findall, 20):
        want[doc_id] = (len(words), int(gone.sum()), sha(" ".join(w for w, g in zip(words, gone) if not g)))
    assert rows(substring_dedup.repeated_words(spark, sf001), "n_words", "n_removed", "kept_sha256") == want


def test_repeated_bytes(spark, sf001, texts):
    want = {}
    for doc_id, data, gone in without_repeats(texts, str.encode, 100):
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want[doc_id] = (len(data), int(gone.sum()), runs, sha(bytes(b for b, g in zip(data, gone) if not g)))
    assert rows(suffix_dedup.repeated_bytes(spark, sf001), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def fingerprint(text: str | None) -> int:
    words = SPLIT.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    """The smallest id that each one reaches over links of at most 3 bits."""
    found = {i: i for i in prints}
    while True:
        new = {i: min(found[j] for j, q in prints.items() if (p ^ q).bit_count() <= 3) for i, p in prints.items()}
        if new == found:
            return found
        found = new


def test_near_copy_groups(spark, sf001, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    want = {i: (f"{prints[i]:016x}", root) for i, root in components(prints).items()}
    assert rows(simhash.near_copy_groups(spark, sf001), "fingerprint", "component_id") == want


def test_exact_copies(spark, sf001, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[lower(text)].append(doc_id)
    want = {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    assert rows(exact_dedup.exact_copies(spark, sf001), "keep_id", "group_size", "kept", "text_sha256") == want
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
        assert {r[0]: r[1:] for r in con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()} == want


def contaminated(texts, items) -> dict[int, tuple]:
    windows = defaultdict(set)
    for item_id, text in items:
        words = LETTERS.findall(lower(text))
        for i in range(max(1, len(words) - 12)) if words else ():
            windows[tuple(words[i : i + 13])].add(str(item_id))
    lengths, found = {len(w) for w in windows}, {}
    for doc_id, text in texts.items():
        words, hit, met = LETTERS.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    met |= own
        bad = len(hit) > 0 and 20 * len(hit) >= len(words)
        found[doc_id] = (len(words), len(hit), len(met), sha(",".join(sorted(met))), bad)
    return found


@pytest.fixture(scope="module")
def items(sf001) -> list[tuple]:
    return duckdb.sql(f"SELECT item_id, text FROM '{sf001}/benchmark.parquet'").fetchall()


def test_benchmark_passages(spark, sf001, texts, items):
    got = rows(decontaminate.benchmark_passages(spark, sf001), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == contaminated(texts, items)


def test_token_files(spark, sf001, texts, tokenizer):
    want, start = {}, 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows(token_files.token_file_digests(spark, sf001), "start", "n_tokens", "ids_crc32") == want


def test_token_digests(spark, sf001, texts, tokenizer):
    want = {}
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want[doc_id] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded))
    assert rows(bpe.token_digests(spark, sf001), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_secret_spans(spark, sf001, texts):
    name = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (name, 1, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    want = {}
    for doc_id, text in texts.items():
        spans, counts = [], []
        for order, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            own = [m.span() for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
            counts.append(len(own))
            spans += [(a, order, f"{kind}:{a}:{b}") for a, b in own]
        joined = ",".join(s for *_, s in sorted(spans))
        want[doc_id] = (*counts, sha(joined), joined)
    assert rows(secrets.secret_spans(spark, sf001), "n_assign", "n_access", "n_hex", "base_sha256", "spans") == want


def test_pipeline(spark, sf001, texts, items):
    """Each stage decides by the texts that its predecessor kept."""
    scores = rows(toxicity.toxicity_scores(spark, sf001), "score")
    left = {i: t for i, t in texts.items() if scores[i][0] < 0.5}
    last = {lower(t): i for i, t in left.items()}
    left = {i: t for i, t in left.items() if last[lower(t)] == i}
    near = components({i: fingerprint(t) for i, t in left.items()})
    left = {i: t for i, t in left.items() if near[i] == i}
    bad = contaminated(left, items)
    want = {i for i in left if not bad[i][4]}
    got = {r["doc_id"] for r in corpus_pipeline.run(spark, sf001).collect()}
    assert got == want and 0 < len(want) < len(texts)
