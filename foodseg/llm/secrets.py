"""Find secrets with regular expressions, behind a trigram index.

From each expression follows which three-letter sequences a text must have to
match it, as a Boolean query: some set of trigrams, all of them present.  An
inverted index lists the documents with each such trigram; intersecting the
lists leaves the documents worth running the expression on.  Expressions without
mandatory trigrams run on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.session import materialize, new_work_dir
from foodseg.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` in which ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # A run of hex digits is taken whole, so asking for its length here finds the same matches.
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)

# Alternative strings followed through one expression.
MOST_STRINGS = 200


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams: a match needs all trigrams of at least one set.  Empty: no such need."""
    runs: list[set[str]] = []
    _strings(re._parser.parse(pattern), runs)
    best = max(runs, key=lambda run: min(map(len, run)), default={""})
    if min(map(len, best)) < 3:
        return []
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def _strings(items, runs: list[set[str]]) -> set[str] | None:
    """All strings that ``items`` match, or None if they aren't few; ``runs`` gets those of each mandatory part."""
    whole, now = True, {""}
    for kind, value in items:
        kind = str(kind)
        found = None
        if kind == "LITERAL":
            found = {chr(value).lower()}
        elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            found = {chr(v).lower() for _, v in value}
        elif kind == "SUBPATTERN":
            found = _strings(value[3], runs)
        elif kind == "BRANCH":
            parts = [_strings(branch, []) for branch in value[1]]
            found = None if None in parts else set().union(*parts)
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = _strings(value[2], [])
            found = None if inner is None else inner | {""}
        if found is None or len(now) * len(found) > MOST_STRINGS:
            runs.append(now)
            whole, now = False, found or {""}
        else:
            now = {a + b for a, b in product(now, found)}
    runs.append(now)
    return now if whole else None


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams, ``trigram, doc_id``, written in one folder for each trigram."""
    text = F.lower("text")
    present = F.array_compact(F.array(*(F.when(text.contains(t), F.lit(t)) for t in trigrams)))
    path = new_work_dir(docs.sparkSession, "trigram_index")
    postings = docs.select("doc_id", F.explode(present).alias("trigram"))
    postings.write.partitionBy("trigram").parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id`` and ``kinds``: the documents that satisfy each rule's trigram query."""
    rows = [(kind, i, len(s), t) for kind, sets in queries.items() for i, s in enumerate(sets) for t in sorted(s)]
    wanted = index.sparkSession.createDataFrame(rows, "kind string, part int, n int, trigram string")
    met = (
        index.distinct()
        .join(F.broadcast(wanted), "trigram")  # some dozens of rows, from the rules alone
        .groupBy("doc_id", "kind", "part", "n")
        .count()
        .where("count = n")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))  # as many as there are rules


def spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in characters) of every match, in order."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("m"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("g"),
        F.split(text, rule.pattern, -1).alias("before"),
    )
    parts = F.filter(parts, lambda p: p["m"].isNotNull())  # the text after the last match comes alone
    none = F.array().cast("array<struct<start: int, end: int>>")

    def step(done, p):
        start = done["at"] + F.length(p["before"])
        end = start + F.length(p["m"])
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(F.length(p["g"]) >= rule.least, F.concat(done["found"], found)).otherwise(done["found"]).alias("found"),
        )

    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, first, step, lambda done: done["found"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and one array of spans for each rule, named by its kind, for every row of ``docs``.

    A null text is empty and has no spans.  Repeated rows get equal results; other
    columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for sets in queries.values() for s in sets for t in s})
    if trigrams:
        # Written first, so that Spark knows its size and broadcasts it only if it is small.
        chosen = materialize(candidates(trigram_index(docs, trigrams), queries), "secret_candidates")
        chosen = chosen.select(F.col("doc_id").alias("_id"), "kinds")
        docs = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    none = F.array().cast("array<struct<start: int, end: int>>")
    return docs.select(
        "doc_id",
        *(
            (
                F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule)).otherwise(none)
                if rule.kind in queries
                else spans(F.col("text"), rule)
            ).alias(rule.kind)
            for rule in rules
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the secrets of each kind in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in RULES]

    def numbered(kind: str) -> Column:
        place = F.lit(kinds.index(kind)).alias("kind")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), place, s["end"].alias("end")))

    every = F.concat(*map(numbered, kinds))
    names = F.array(*map(F.lit, kinds))
    listed = F.transform(F.array_sort(every), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    found = found.withColumn("spans", F.array_join(listed, ","))
    return found.select(
        "doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in kinds), F.sha2("spans", 256).alias("base_sha256"), "spans"
    )
