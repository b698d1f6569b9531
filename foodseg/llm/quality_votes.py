"""Decide which documents are good enough to train on by rules that vote.

A rule like "few words occur again" is right more often than not, but a document that
breaks one rule isn't bad for that.  So each rule votes for good or bad or abstains,
and nobody needs to label documents.  Expectation-maximisation finds how often each
rule votes for either side on good and on bad text, such that the votes of the whole corpus
are most likely.  A document is kept if, by its votes, it is more likely good than bad.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foodseg.llm.text import WHITE_SPACE, counted, distinct, mixed, slices, text_bytes, word_hashes, words
from foodseg.session import materialize
from foodseg.sources.tables import read_table

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
CAPITALS = np.array([ord("A") <= b <= ord("Z") for b in range(256)])
STOPS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])
LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])

FIGURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_stops long, n_letter_words long, n_plain_words long"
)


def repeated_words(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks each word in a window of 8 words that occurs in its text twice or more."""
    marks = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(hashes) >= WINDOW:
        window = hashes[: len(hashes) - WINDOW + 1] + mixed(text[: len(hashes) - WINDOW + 1].astype(np.uint64))
        for i in range(1, WINDOW):
            window = mixed(window) + hashes[i : len(hashes) - WINDOW + 1 + i]
        at = np.flatnonzero(text[WINDOW - 1 :] == text[: len(hashes) - WINDOW + 1])
        _, which, n = np.unique(window[at], return_inverse=True, return_counts=True)
        again = at[n[which] > 1]
        np.add.at(marks, again, 1)
        np.add.at(marks, again + WINDOW, -1)
    return np.cumsum(marks[:-1]) > 0


def figures(texts: pa.Array) -> pa.Array:
    """The columns :data:`FIGURES` of each whole text."""
    names = [f.split()[0] for f in FIGURES.split(", ")]
    out = [np.empty((len(names), 0), np.int64)]
    for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
        data, offsets = text_bytes(part["text"])
        n = part.num_rows
        starts, ends, first = words(data, offsets, WHITE_SPACE)
        text = np.repeat(np.arange(n), np.diff(first))
        hashes = word_hashes(data, starts, ends)
        line_starts, line_ends, _ = words(data, offsets, np.arange(256) == ord("\n"))
        has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[has_word], line_ends[has_word]
        line_text = np.searchsorted(offsets, line_starts, "right") - 1
        n_lines = np.bincount(line_text, minlength=n)
        n_dup = n_lines - distinct(line_text, word_hashes(data, line_starts, line_ends), n)
        chars = (data & 0xC0) != 0x80
        # A plain word has letters alone, or letters and one mark of punctuation at its end.
        odd = np.flatnonzero(~LETTERS[data] & ~WHITE_SPACE[data])
        word = np.searchsorted(starts, odd, "right") - 1
        plain = np.ones(len(starts), dtype=bool)
        plain[word[(odd < ends[word] - 1) | ~STOPS[data[odd]]]] = False
        out.append(
            np.stack([
                np.diff(first),
                counted(chars & ~WHITE_SPACE[data], offsets),
                counted(SYMBOLS[data], offsets),
                n_dup,
                np.bincount(text, repeated_words(text, hashes), minlength=n).astype(np.int64),
                n_lines,
                counted(CAPITALS[data], offsets),
                counted(STOPS[data], offsets),
                np.bincount(text, LETTERS[data[starts]], minlength=n).astype(np.int64),
                np.bincount(text, plain, minlength=n).astype(np.int64),
            ])
        )
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], names=names)


# For each rule, when it votes for bad and when for good; otherwise it abstains.
RULES = {
    "length": ("n_words < 20", "n_words >= 100"),
    "word length": ("word_chars < 3 * n_words OR word_chars > 10 * n_words", "word_chars BETWEEN 4 * n_words AND 7 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "n_symbols = 0"),
    "repeats": ("5 * n_repeat_words > n_words OR 10 * n_dup_lines > 3 * n_lines", "n_repeat_words + n_dup_lines = 0"),
    "capitals": ("4 * n_capitals > word_chars", "10 * n_capitals < word_chars"),
    "punctuation": ("2 * n_stops > n_words", "n_stops BETWEEN 0.03 * n_words AND 0.3 * n_words"),
    "letters": ("5 * n_letter_words < 4 * n_words", "n_letter_words > 0.95 * n_words"),
    "plain words": ("10 * n_plain_words < 7 * n_words", "10 * n_plain_words > 9 * n_words"),
}
BAD, ABSTAIN, GOOD = range(3)
PATTERNS = np.array(list(product(range(3), repeat=len(RULES))))  # all ways to vote, by their number


def votes() -> Column:
    """How the rules vote on a row with the columns :data:`FIGURES`: a number that says which row of PATTERNS."""
    number = F.lit(0)
    for bad, good in RULES.values():
        number = number * 3 + F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)
    return number


def good_chances(counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """For each pattern, how likely a document with these votes is good, given how many have each pattern.

    When a rule votes, its vote depends on whether the document is good or bad, and on nothing else.
    Abstaining says nothing, as rules abstain on short texts above all.
    At first a document is held for bad if any rule votes so, which also tells the two sides apart.
    """
    good = np.where((PATTERNS == BAD).any(axis=1), 0.1, 0.9)
    cast = np.stack([PATTERNS == BAD, PATTERNS == GOOD]).astype(float)  # vote, pattern, rule
    for _ in range(steps):
        weights = np.stack([counts * (1 - good), counts * good])
        shares = np.einsum("cp,vpr->cvr", weights, cast) + 1  # on each side, one more document for each vote
        shares /= shares.sum(axis=1, keepdims=True)
        prior = weights.sum(axis=1) + 1
        bad_log, good_log = np.einsum("cvr,vpr->cp", np.log(shares), cast) + np.log(prior)[:, None]
        before, good = good, 1 / (1 + np.exp(np.clip(bad_log - good_log, -700, 700)))
        if np.abs(good - before)[counts > 0].max(initial=0) < 1e-9:
            break
    return good


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the columns :data:`FIGURES`, ``base_failed``, ``good_chance`` and ``kept`` for every row of ``docs``.

    Texts of under 20 words, null and empty ones included, and texts of which over 30 % are
    repeated words aren't kept, whatever the votes.  Rows with equal texts are judged alike.
    """
    found = docs.select("doc_id", F.arrow_udf(figures, FIGURES)("text").alias("f")).select("doc_id", "f.*")
    found = materialize(found.select("*", votes().alias("_votes")), "quality_votes")
    counts = np.zeros(len(PATTERNS))
    for row in found.groupBy("_votes").count().collect():  # a row for each pattern at most
        counts[row["_votes"]] = row["count"]
    seen = [(int(i), float(c)) for i, c in enumerate(good_chances(counts)) if counts[i]]
    chances = F.broadcast(docs.sparkSession.createDataFrame(seen, "_votes int, good_chance double"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = found.select("*", failed.alias("base_failed")).join(chances, "_votes").drop("_votes")
    return judged.select("*", (~F.col("base_failed") & (F.col("good_chance") >= 0.5)).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, and the figures behind it."""
    return judge(read_table(spark, data_dir, "documents"))
